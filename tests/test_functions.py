"""Tests for parsing numbers, dates and CSV fields. The malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tillhouse.functions import csv_fields, dates, numbers, text
from tillhouse.sources.csv_files import parse_records


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_dataframe(spark, "text string", [(value,) for value in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_decimal_rounds_half_away_from_zero_and_nulls_invalid_input(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    valid = {
        "2.5": 3,
        "-2.5": -3,
        ".25": 0,
        "5.": 5,
        " +7 ": 7,
        "1.25E2": 125,
        "5e-1": 1,
        "0e99": 0,
    }
    valid |= {"1e-999999999": 0, "9" * 38: 10**38 - 1, "0" * 50 + "1": 1}
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "1d",
        "$9.50",
        "(3)",
        "1,200",
        "\t5",
        "5\n",
        "٣",
        None,
    ]
    overflowing = ["9" * 38 + ".5", "1e38", "1e999999999"]
    expected = valid | dict.fromkeys(invalid + overflowing)
    assert apply_to_texts(spark, numbers.read_decimal, expected) == expected


def test_amounts_preserve_scale_and_ignore_grouping_separators(spark):
    expected = {
        "1,23,400.00005": Decimal("123400.0001"),
        "-0.00005": Decimal("-0.0001"),
        "1e14": None,
    }
    parsed = apply_to_texts(
        spark,
        lambda value: numbers.read_decimal(numbers.strip_commas(value), 18, 4),
        expected,
    )
    assert parsed == expected


def test_quantities_must_fit_64_bits(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.5": 2}
    assert apply_to_texts(spark, numbers.read_bigint, expected) == expected


def test_india_dates_are_day_first(spark):
    expected = {
        "03-05-2023": date(2023, 5, 3),
        " 3-5-2023 ": date(2023, 5, 3),
        "29-2-2024": date(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        [
            "29-2-2023",
            "31-04-2025",
            "2025-04-12",
            "3-5-23",
            "3-5-2023\n",
            "0-1-2023",
            "",
            None,
        ]
    )
    assert apply_to_texts(spark, dates.read_day_first_date, expected) == expected


def test_uk_timestamps_are_month_first_in_any_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    expected = {
        "4/1/2022 9:05": datetime(2022, 4, 1, 9, 5),
        " 03/10/2024 02:30 ": datetime(2024, 3, 10, 2, 30),
    }
    expected |= dict.fromkeys(
        [
            "13/1/2022 9:05",
            "4/1/2022 24:00",
            "4/1/2022 9:5",
            "4/1/2022  9:05",
            "4/1/2022",
            "",
        ]
    )
    assert apply_to_texts(spark, dates.read_month_first_time, expected) == expected


def test_hour_truncation_ignores_session_dst_transitions(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    timestamps_df = create_dataframe(
        spark, "moment timestamp_ntz", [(datetime(2024, 3, 10, 2, 30),)]
    )
    assert timestamps_df.select(dates.hour_of("moment")).first()[0] == datetime(
        2024, 3, 10, 2
    )


def test_month_labels_parse_to_years_1970_through_2069(spark):
    expected = {
        "Apr-22": date(2022, 4, 1),
        " JAN-70 ": date(1970, 1, 1),
        "dec-69": date(2069, 12, 1),
    }
    expected |= dict.fromkeys(["April-22", "Apr-2022", "Abc-22", "Apr 22", "", None])
    assert apply_to_texts(spark, dates.read_month_label, expected) == expected


def test_names_are_normalized_to_lowercase_alphanumerics(spark):
    assert apply_to_texts(spark, text.words_of, ["Café NO.4, café!"]) == {
        "Café NO.4, café!": ["café", "no", "4"]
    }
    expected = {" Zoë-Anne ": "zoeanne", "Zoë": "zoe", "--": None}
    assert apply_to_texts(spark, text.folded, expected) == expected


def reference_split_record(record: str) -> list[str | None] | None:
    """Split a CSV record into fields character by character. Return None if its quoting is malformed."""
    fields, remaining = [], record + ","
    while remaining:
        if remaining[0] != '"':
            field, _, remaining = remaining.partition(",")
            fields.append(None if field in ("", r"\N") else field)
            continue
        field, remaining = "", remaining[1:]
        while not remaining.startswith('",'):
            if not remaining or (
                remaining[0] == '"' and not remaining.startswith('""')
            ):
                return None
            field = field + remaining[0]
            remaining = remaining[2 if remaining[0] == '"' else 1 :]
        fields.append(field)
        remaining = remaining[2:]
    return fields


def test_parse_records_matches_reference_parser(spark):
    rng = random.Random(1)
    records = [
        "".join(rng.choices(['"', ",", "a", " ", "\\", "N"], k=rng.randrange(9)))
        for _ in range(3000)
    ]
    lines_df = create_dataframe(
        spark, "line_no long, line_text string", enumerate(records, start=2)
    )
    for row in parse_records(lines_df, ["first", "second"]).collect():
        fields = reference_split_record(row.line_text)
        assert row.fault == (
            "quoting" if fields is None else "field_count" if len(fields) != 2 else None
        ), row
        assert row.fault or [row.first, row.second] == fields, row


def test_formatted_records_round_trip(spark):
    values = [None, "", " ", '"', '","', r"\N", "a,b", "end\r", 'long "' * 20_000]
    df = create_dataframe(spark, "a string, b string", zip(values, reversed(values)))
    lines_df = df.withColumns(
        {"line_no": F.lit(2), "line_text": csv_fields.format_record([df.a, df.b])}
    )
    assert [
        (row.x, row.y, row.fault)
        for row in parse_records(lines_df, ["x", "y"]).collect()
    ] == [(a, b, None) for a, b in zip(values, reversed(values))]

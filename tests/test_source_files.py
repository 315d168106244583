"""Tests for reading CSV and Parquet files from disk. The corrupt data is synthetic."""

import random
import re
from datetime import date

import pyarrow
import pytest
from pyarrow import parquet

from tests.builders import create_dataframe, write_file
from tests.comparison import assert_same_rows
from tillhouse.sources import csv_files, feeds


def write_parquet(path, columns: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pyarrow.table(columns), path)


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("a", "deeper/b"):
        write_file(
            tmp_path / f"{name}.csv",
            "".join(f"{line_no}\n" for line_no in range(1, 1001)),
        )
    lines = csv_files.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 2000
    assert all(line.line_text == str(line.line_no) for line in lines)


@pytest.mark.parametrize("cores", [(2, 7), (7, 2)])
def test_no_lines_are_lost_when_parallelism_changes_during_load(
    spark, settings, tmp_path, cores
):
    settings(
        {
            "spark.sql.leafNodeDefaultParallelism": cores[0],
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = csv_files.read_lines(
        spark, write_file(tmp_path / "a.csv", "\n".join(map(str, range(1, 5001))))
    )
    settings({"spark.sql.leafNodeDefaultParallelism": cores[1]})
    assert_same_rows(
        lines.drop("file_name"), [(line_no, str(line_no)) for line_no in range(1, 5001)]
    )


def test_multiline_merge_does_not_broadcast_continuation_lines(spark):
    lines = create_dataframe(
        spark,
        feeds.FILE_LINES_SCHEMA,
        [("a", 1, '"two'), ("a", 2, 'lines"'), ("a", 3, "one")],
    )
    records = csv_files.merge_multiline_records(lines, 1)
    assert (
        "BroadcastHashJoin [file_name"
        not in records._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(records, [("a", 1, '"two\nlines"'), ("a", 3, "one")])


@pytest.mark.parametrize("n_fields", [1, 2])
def test_multiline_merge_matches_sequential_parsing(spark, n_fields):
    field_pattern = '(?:"(?:[^"]|"")*+"|(?!")[^,\n]*)'
    record_pattern = re.compile(rf"{','.join([field_pattern] * n_fields)}(?=\n)|.*")
    rng = random.Random(n_fields)
    files = {
        name: rng.choices(
            ['"', '"', '",', ',"', '","', "a", '""', 'a"', '"a', ","], k=1500
        )
        for name in "ab"
    }
    expected = []
    for name, lines in files.items():
        text, offset = "\n".join([*lines, ""]), 0
        while offset < len(text):
            match = record_pattern.match(text, offset)
            expected.append((name, text.count("\n", 0, offset) + 1, match[0]))
            offset = match.end() + 1
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(
        csv_files.merge_multiline_records(
            create_dataframe(spark, feeds.FILE_LINES_SCHEMA, rows), n_fields
        ),
        expected,
    )


def test_invalid_bytes_are_decoded_as_replacement_characters(spark, tmp_path):
    lines = csv_files.read_decoded_lines(
        spark, write_file(tmp_path / "a.csv", b"header\ncaf\xe9\r\n")
    )
    assert_same_rows(lines.drop("file_name"), [(1, "header"), (2, "caf�\r")])

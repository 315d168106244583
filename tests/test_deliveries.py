"""Tests for loading and auditing delivered files. All malformed records are synthetic."""

from tests.builders import file_lines, create_dataframe, header, create_sales_data
from tests.comparison import assert_same_rows
from tillhouse.audits.drift import compute_delivery_drift
from tillhouse.deliveries import lateness, loads, resends
from tillhouse.sources.feeds import (
    INDIA_DETAILS_CSV,
    INDIA_ORDERS,
    INDIA_ORDERS_CSV,
    UK_ORDERS_CSV,
)


def delivered(spark, **files: list[str]):
    lines = [
        line for name, records in files.items() for line in file_lines(name, *records)
    ]
    return create_dataframe(spark, UK_ORDERS_CSV.schema, lines)


def test_only_files_with_malformed_records_are_rejected_and_reported(spark, warehouse):
    lines_df = delivered(
        spark, good=["IN-1,x,,,,"], bad=["IN-2,1,1,1,,", "IN-3,1", 'IN-4,"1']
    )
    loads.stage_delivery(lines_df, INDIA_DETAILS_CSV, warehouse)
    staged_df = loads.staged_table(warehouse, INDIA_DETAILS_CSV).rows()
    assert_same_rows(
        staged_df.select("file_name", "line_no", "order_id", "amount"),
        [("good", 2, "IN-1", "x")],
    )
    assert_same_rows(
        loads.rejected_files_table(warehouse, INDIA_DETAILS_CSV).rows(),
        [("bad", 2, 3, "field_count")],
    )


def test_every_uk_record_is_either_typed_or_quarantined(spark, warehouse):
    records = [
        "1,S,,x,,2.5,,",
        "2,S,,1,4/31/2025 9:00,1,,",
        '3,"S,�',
        '4,"S"x',
        "",
        "6,S,,1,4/1/2025 9:00,1,,\r",
    ]
    loads.load_with_quarantine(delivered(spark, a=records), UK_ORDERS_CSV, warehouse)
    typed_df = (
        loads.typed_table(warehouse, UK_ORDERS_CSV)
        .rows()
        .select("line_no", "quantity", "unit_price", "country")
    )
    assert_same_rows(typed_df, [(2, None, 3, None), (7, 1, 1, None)])
    quarantined_df = (
        loads.quarantine_table(warehouse, UK_ORDERS_CSV)
        .rows()
        .select("line_no", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [(3, "date"), (4, "encoding"), (5, "quoting"), (6, "field_count")],
    )


def test_resent_files_match_on_records_and_counts_ignoring_order(spark):
    lines_df = delivered(
        spark,
        b=["x", "y", "y"],
        a=["y\r", "x", "y"],
        c=["x", "x", "y"],
        d=["x", "y"],
        e=[],
        f=[],
    )
    assert_same_rows(
        resends.find_resent_files({UK_ORDERS_CSV: lines_df}),
        [(UK_ORDERS_CSV.name, "b", "a", 3)],
    )


def test_lateness_uses_first_delivery_and_excludes_records_already_in_feed(
    spark, tmp_path
):
    records = [
        "IN-1,3-5-2023,,North,Alpur",
        "IN-2,31-5-2023,,,",
        "IN-3,1-6-2023,,,",
        "IN-4,,,,",
    ]
    lines = file_lines("2023-06-02.csv", *records) + file_lines(
        "2023-09-01.csv", *records[:2]
    )
    sales = create_sales_data(
        spark, tmp_path, {INDIA_ORDERS: [header()], INDIA_ORDERS_CSV: lines}
    )
    expected = [(None, 1, None, None), (0, 1, 1, 0.5), (1, 1, 2, 1.0)]
    assert_same_rows(
        lateness.compute_lateness(sales.table).drop("source_table"), expected
    )


def test_date_format_change_is_detected_as_drift(spark, tmp_path):
    lines = file_lines("a.csv", "IN-2,2023/05/03,,North,", "IN-3,4-5-2023,,North,")
    sales = create_sales_data(
        spark, tmp_path, {INDIA_ORDERS: [header()], INDIA_ORDERS_CSV: lines}
    )
    drift = {
        row.column_name: row for row in compute_delivery_drift(sales.table).collect()
    }
    assert (drift["order_date"].shape_distance, drift["order_date"].new_shape) == (
        0.5,
        "9/9/9",
    )
    assert (drift["order_id"].shape_distance, drift["order_id"].unseen_share) == (0, 1)
    assert (drift["city"].known_null_share, drift["city"].delivered_null_share) == (
        0,
        1,
    )

"""Tests for data quality rules and repairs. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.builders import (
    detail,
    create_dataframe,
    header,
    create_order_lines,
    sale,
    uk_order,
    usa_order,
)
from tests.comparison import assert_same_rows
from tillhouse.plans.order_lines import select_first_headers
from tillhouse.plans.sales_data import open_sales
from tillhouse.quality import gate, orphans, repairs
from tillhouse.sources import feeds


def test_one_bad_month_fails_rule_that_passes_overall(spark):
    valid = [
        sale(order_date=datetime(2024, month, 1))
        for month in range(1, 12)
        for _ in range(10)
    ]
    bad_month = [sale(None, order_id="lost", order_date=datetime(2024, 12, 1))] * 5
    within_tolerance = [sale(order_date=datetime(2025, 1, 1), quantity=None)]
    rules = [
        gate.Rule("has_sales", "sales_amount IS NULL", 10),
        gate.Rule("has_quantity", "quantity IS NULL", 10),
        gate.Rule("for_another_feed", "true", 0, ("usa",)),
    ]
    results = gate.check_rules(
        create_order_lines(spark, valid + bad_month + within_tolerance), rules
    )
    expected = [
        ("has_sales", 5, date(2024, 12, 1), "lost", False),
        ("has_quantity", 1, date(2025, 1, 1), "1", True),
    ]
    assert_same_rows(
        results.select(
            "rule", "breach_count", "worst_month", "example_order_id", "passed"
        ),
        expected,
    )


def test_months_are_checked_regardless_of_row_count(spark):
    def create_month_sales(month: int, line_count: int, null_count: int) -> list[dict]:
        return [
            sale(None if i < null_count else 10, order_date=datetime(2024, month, 1))
            for i in range(line_count)
        ]

    lines = create_order_lines(
        spark,
        create_month_sales(1, 499, 499)
        + create_month_sales(2, 3, 3)
        + create_month_sales(3, 20, 1)
        + create_month_sales(4, 2000, 80),
    )
    rules = [
        gate.Rule("tolerant", "sales_amount IS NULL", 2),
        gate.Rule("strict", "sales_amount IS NULL", 0),
    ]
    assert_same_rows(
        gate.check_rules(lines, rules).select("rule", "failed_months"),
        [("tolerant", 3), ("strict", 4)],
    )


def test_formatted_numbers_are_parsed_and_invalid_values_stay_null(spark):
    usa = [
        usa_order(1, "$1,009.50", quantity="Two", discount="20%", profit="(3.10)"),
        usa_order(2, "n/a"),
        {},
    ]
    lines = repairs.repair_lines(
        create_dataframe(spark, feeds.USA_ORDERS.schema, usa),
        create_dataframe(spark, feeds.UK_ORDERS.schema, []),
    )
    expected = [
        (
            Decimal("1009.5"),
            2,
            Decimal("0.2"),
            Decimal("-3.1"),
            ["sales", "quantity", "discount", "profit"],
        ),
        (None, 2, None, 5, []),
        (None, None, None, None, []),
    ]
    assert_same_rows(
        lines.select("sales_amount", "quantity", "discount", "profit", "repairs"),
        expected,
    )


def test_uk_prices_are_repaired_using_typical_product_price(spark):
    uk = [
        *[uk_order("usual", unit_price="2")] * 2,
        uk_order("dearer", unit_price="20"),
        uk_order("slipped", unit_price="£300"),
        uk_order("missing", unit_price="tbc", quantity="3 pcs"),
        uk_order("unknown product", unit_price=None, stock_code="S2"),
    ]
    lines = repairs.repair_lines(
        create_dataframe(spark, feeds.USA_ORDERS.schema, []),
        create_dataframe(spark, feeds.UK_ORDERS.schema, uk),
    )
    expected = [
        *[("usual", 12, 12, [])] * 2,
        ("dearer", 120, 120, []),
        ("slipped", None, 18, ["unit_price", "slipped_point"]),
        ("missing", None, 6, ["quantity", "missing_price"]),
        ("unknown product", None, None, []),
    ]
    assert_same_rows(
        lines.select("order_id", "sales_as_sent", "sales_amount", "repairs"), expected
    )


def test_orphans_match_on_normalized_id_or_fall_back_to_previous_order_date(spark):
    headers = [
        header("in-10", "1-5-2023"),
        header("IN-12", "2-5-2023"),
        header("IN-13", None),
        {},
    ]
    details = [
        *map(detail, ["IN-10 ", "IN-12", "IN-14", "IN-14", "IN-9", "no number", None])
    ]
    recovered = orphans.recover_orphans(
        create_dataframe(spark, feeds.INDIA_ORDERS.schema, headers),
        create_dataframe(spark, feeds.INDIA_ORDER_DETAILS.schema, details),
    )
    expected = [
        ("IN-10 ", 100, "spelling", date(2023, 5, 1), "Alpur"),
        ("IN-14", 200, "number", date(2023, 5, 2), None),
        ("IN-9", 100, "nothing", None, None),
        ("no number", 100, "nothing", None, None),
    ]
    assert_same_rows(
        recovered.select("order_id", "total_sales", "matched_by", "order_date", "city"),
        expected,
    )


def test_orphan_recovery_infers_correct_month_for_holdout_orders(spark, samples):
    sales = open_sales(spark, str(samples / "sf0.01"))
    headers = sales.table(feeds.INDIA_ORDERS)
    is_holdout = F.col("order_id").endswith("7")
    recovered = orphans.recover_orphans(
        headers.filter(~is_holdout), sales.table(feeds.INDIA_ORDER_DETAILS)
    )
    expected = (
        select_first_headers(headers.filter(is_holdout))
        .selectExpr("order_id", "order_date AS true_date")
        .dropna()
    )
    is_correct = F.trunc("order_date", "month").eqNullSafe(
        F.trunc("true_date", "month")
    )
    order_count, correct_count = (
        recovered.join(expected, "order_id")
        .agg(F.count("*"), F.count_if(is_correct))
        .first()
    )
    assert order_count > 300 and correct_count >= 0.95 * order_count

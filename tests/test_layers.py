"""Tests for the raw tables, fact table and marts, using inputs small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.builders import (
    detail,
    create_dataframe,
    header,
    create_sales_data,
    target,
    uk_order,
    usa_order,
)
from tests.comparison import assert_same_rows
from tillhouse.plans import fact, marts, raw
from tillhouse.sources import feeds

FACT_SCHEMA = """
    order_date timestamp_ntz, country string, category string, product_id string, product_name string,
    quantity decimal(38,0), sales_amount decimal(38,0), profit decimal(38,0)"""


def typed(spark, table: raw.RawTable, *rows: dict, money_scale: int = 0):
    return table.typed(create_dataframe(spark, table.feed.schema, rows), money_scale)


def test_quantity_with_thousands_separator_parses_for_usa_is_null_for_uk_and_raises_for_india(
    spark,
):
    assert (
        typed(spark, raw.USA_SALES, usa_order(quantity="1,200")).first().quantity
        == 1200
    )
    assert (
        typed(spark, raw.UK_SALES, uk_order(quantity="1,200")).first().quantity is None
    )
    with pytest.raises(
        Exception, match="unreadable india_order_details.quantity: '1,200'"
    ):
        typed(spark, raw.INDIA_ORDER_DETAILS, detail(quantity="1,200")).collect()


@pytest.mark.parametrize(("money_scale", "amount"), [(0, 18), (2, Decimal("15.30"))])
def test_uk_amounts_use_rounded_unit_price(spark, money_scale, amount):
    line = fact.conform_uk(
        typed(spark, raw.UK_SALES, uk_order(), money_scale=money_scale)
    ).first()
    assert (line.sales_amount, line.profit, line.category) == (amount, None, None)


def test_fact_table_joins_india_feeds_and_deduplicates_lines(spark, tmp_path):
    tables = {
        feeds.INDIA_ORDERS: [
            header(),
            header(),
            header(city="Belpur"),
            header("no lines"),
            header(None),
        ],
        feeds.INDIA_ORDER_DETAILS: [detail(), detail("no header"), detail(None)],
        feeds.USA_ORDERS: [
            usa_order(1, "50.2", order_id="W"),
            usa_order(2, "49.9", order_id="W"),
        ],
    }
    orders = create_sales_data(spark, tmp_path, tables).raw_orders()
    order_date = datetime(2023, 5, 3)
    fact_df = fact.global_sales_order(orders).select(
        "order_id", "order_date", "country", "city", "sales_amount"
    )
    india_rows = [
        ("IN-1", order_date, "INDIA", city, 100) for city in ("Alpur", "Belpur")
    ]
    assert_same_rows(fact_df, [*india_rows, ("W", order_date, "USA", None, 50)])
    assert fact.global_sales_order(orders, merge_repeats=False).count() == 5


@pytest.mark.parametrize(
    ("feed", "bad_row"),
    [
        (feeds.INDIA_ORDERS, header(None, "31-2-2023")),
        (feeds.INDIA_ORDER_DETAILS, detail("no header", profit="")),
        (feeds.UK_ORDERS, uk_order(invoice_date="soon")),
        (feeds.INDIA_SALES_TARGETS, target("Spring", category=None)),
    ],
)
def test_strict_parse_error_fails_mart_even_when_row_is_unused(
    spark, tmp_path, feed, bad_row
):
    tables = {feeds.INDIA_ORDERS: [header()], feeds.INDIA_ORDER_DETAILS: [detail()]}
    sales = create_sales_data(
        spark, tmp_path, tables | {feed: [*tables.get(feed, []), bad_row]}
    )
    with pytest.raises(Exception, match="unreadable"):
        marts.india_sales_vs_target(sales.fact(), sales.targets()).collect()


def test_country_names_are_normalized_only_on_exact_match(spark):
    rows = [
        {"country": name, "sales_amount": 1}
        for name in ("USA", "United States", "usa", "EIRE ", "INDIA", None)
    ]
    totals_df = marts.sales_by_country(create_dataframe(spark, FACT_SCHEMA, rows))
    expected = {"United States": 2, "usa": 1, "EIRE ": 1, "INDIA": 1, None: 1}
    assert_same_rows(
        totals_df, [(country, sales, None, None) for country, sales in expected.items()]
    )


def test_margin_is_zero_without_sales_and_null_without_profit(spark):
    margins = {
        (0, 5): 0,
        (None, 5): 0,
        (10, None): None,
        (3, 2): Decimal("0.666667"),
        (-4, 1): Decimal("-0.25"),
    }
    rows = [
        {"category": str(sales), "sales_amount": sales, "profit": profit}
        for sales, profit in margins
    ]
    mart_df = marts.category_performance(create_dataframe(spark, FACT_SCHEMA, rows))
    assert {
        (row.total_sales, row.total_profit): row.profit_margin
        for row in mart_df.collect()
    } == margins


def test_target_join_keeps_unmatched_sales_and_fans_out_on_duplicate_keys(spark):
    may_sale = {
        "order_date": datetime(2023, 5, 3),
        "country": "INDIA",
        "sales_amount": 120,
    }
    fact_df = create_dataframe(
        spark,
        FACT_SCHEMA,
        [
            {**may_sale, "category": "Garden"},
            may_sale,
            {**may_sale, "country": "India"},
        ],
    )
    targets_df = typed(
        spark,
        raw.INDIA_SALES_TARGETS,
        target(),
        target("MAY-23", "130"),
        target("Jun-23"),
        {},
    )
    expected = [
        (2023, 5, "Garden", 120, 90, 30),
        (2023, 5, "Garden", 120, 130, -10),
        (2023, 5, None, 120, None, None),
    ]
    assert_same_rows(marts.india_sales_vs_target(fact_df, targets_df), expected)


@pytest.mark.parametrize(
    ("nulls_first", "order"),
    [(True, ["C", "A", "B", None, "D"]), (False, ["A", "B", None, "D", "C"])],
)
def test_products_are_ranked_by_sales_and_then_by_id(spark, nulls_first, order):
    sales = {"B": 30, None: 30, "A": 30, "C": None, "D": 10}
    fact_df = create_dataframe(
        spark,
        FACT_SCHEMA,
        [
            {"product_id": product_id, "sales_amount": amount}
            for product_id, amount in sales.items()
        ],
    )
    ranked_df = marts.top_products_by_revenue(fact_df, nulls_first).select(
        "product_rank", "product_id"
    )
    assert_same_rows(ranked_df, list(enumerate(order, start=1)))


def test_order_lines_join_single_header_and_tolerate_parse_errors(spark, tmp_path):
    tables = {
        feeds.INDIA_ORDERS: [
            header(order_date="never"),
            header(order_date="4-5-2023"),
            header(city=None),
        ],
        feeds.INDIA_ORDER_DETAILS: [detail(amount="1,234.56785", quantity="many")] * 2,
    }
    lines_df = (
        create_sales_data(spark, tmp_path, tables)
        .lines()
        .select("order_date", "city", "quantity", "sales_amount")
    )
    assert_same_rows(
        lines_df, [(datetime(2023, 5, 3), None, None, Decimal("1234.5679"))] * 2
    )

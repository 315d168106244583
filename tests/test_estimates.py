"""Tests that approximate aggregations and samples stay within their error bounds."""

import bisect
import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import create_order_lines, sale
from tests.comparison import assert_same_rows, fetch_sql_records
from tillhouse.estimates import queries, sampling, sketches
from tillhouse.estimates.sql import EXACT_DISTINCT_CUSTOMERS_SQL


def test_approx_distinct_counts_are_within_tolerance(spark, odd_data):
    exact_counts = {
        (row["feed"], row["period"]): row
        for row in fetch_sql_records(odd_data, EXACT_DISTINCT_CUSTOMERS_SQL)
    }
    estimates = {
        (row.feed, row.period): row
        for row in queries.approx_distinct_customers(spark, odd_data).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, estimate in estimates.items():
        assert estimate.line_count == exact_counts[key]["line_count"]
        for column in ("customer_count", "order_count"):
            assert estimate[column] == pytest.approx(
                exact_counts[key][column], rel=0.05, abs=2
            )


def test_quantiles_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(6)
    amounts_by_category = {
        "wide": [round(rng.lognormvariate(3, 2) - 20, 4) for _ in range(20_000)],
        "mostly equal": [0] * 900 + list(range(100)),
        "beyond doubles": [
            Decimal("99999999999999.9991") + Decimal("0.0001") * step
            for step in range(7)
        ],
        None: [5],
    }
    rows = [
        sale(amount, category=category)
        for category, amounts in amounts_by_category.items()
        for amount in [*amounts, None]
    ]
    quantiles = sketches.estimate_amount_quantiles(
        create_order_lines(spark, rows)
    ).collect()
    assert len(quantiles) == len(amounts_by_category) * len(sketches.PERCENTILES)
    for row in quantiles:
        amounts = sorted(
            Decimal(f"{amount:.4f}") for amount in amounts_by_category[row.category]
        )
        min_rank = bisect.bisect_left(amounts, row.amount) + 1
        max_rank = bisect.bisect_right(amounts, row.amount)
        tolerance = 0.002 * len(amounts) + 1
        assert row.line_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.percentile * len(amounts) / 100
            <= max_rank + tolerance
        )


def test_finds_frequent_products_in_long_tail_distribution(spark):
    product_ids = (
        ["early"] * 21
        + [f"rare{i}" for i in range(9950)]
        + ["late"] * 20
        + ["too few"] * 9
    )
    lines_df = create_order_lines(
        spark, [sale(product_id=product_id) for product_id in [*product_ids, None]]
    )
    assert_same_rows(
        sketches.find_frequent_products(lines_df),
        [("uk", "early", 21, 10_000), ("uk", "late", 20, 10_000)],
    )


def test_stratified_sample_takes_fixed_fraction_of_whole_orders_regardless_of_row_order(
    spark,
):
    strata = {"big": 20_001, "exact": 100, None: 1}
    rows = [
        sale(country=country, order_id=f"{i:05}")
        for country, size in strata.items()
        for i in range(size)
    ]
    lines_df = create_order_lines(spark, [*rows, *rows, sale(order_id=None)])
    sampled_orders = sampling.sample_orders(lines_df).collect()
    assert Counter(order.country for order in sampled_orders) == {
        country: math.ceil(size / 100) for country, size in strata.items()
    }
    for order in sampled_orders:
        assert (order.line_count, order.order_value, order.stratum_orders) == (
            2,
            20,
            strata[order.country],
        )
    assert (
        70
        <= sum(
            order.order_id < "10000"
            for order in sampled_orders
            if order.country == "big"
        )
        <= 130
    )
    assert_same_rows(sampling.sample_orders(lines_df.repartition(5)), sampled_orders)

"""Tests for the reports, using small synthetic datasets with known results."""

from datetime import datetime, timedelta

import numpy
import pytest

from tests.builders import (
    detail,
    header,
    create_order_lines,
    sale,
    create_sales_data,
    target,
)
from tests.comparison import assert_same_rows
from tillhouse.reports import demand, movers, targets, trends
from tillhouse.sources import feeds


def test_price_index_tracks_prices_and_ignores_product_mix_and_outliers(spark):
    def create_sale(month: int, product: str, price: float, units: int) -> dict:
        return sale(
            price * units,
            order_date=datetime(2024, month, 1),
            product_id=product,
            quantity=units,
        )

    january = [
        create_sale(1, "cheap", 1, 100),
        create_sale(1, "dear", 50, 1),
        create_sale(1, "mistyped", 2, 10),
    ]
    new_mix = [
        create_sale(2, "cheap", 1, 1),
        create_sale(2, "dear", 50, 100),
        create_sale(2, "mistyped", 200, 10),
    ]
    higher_prices = [create_sale(3, "cheap", 1.1, 7), create_sale(3, "dear", 55, 3)]
    index = trends.price_index(
        create_order_lines(
            spark,
            [*january, *new_mix, *higher_prices, create_sale(6, "dear", 60, 1), {}],
        )
    )
    assert [
        row.price_index for row in index.orderBy("month_start").collect()
    ] == pytest.approx([100, 100, 110, 110])


def test_price_index_returns_to_baseline_after_deep_discount_and_gradual_recovery(
    spark,
):
    lines = [
        sale(price, order_date=datetime(2024, month, 1))
        for month, price in enumerate([10, 4, 7, 10], start=1)
    ]
    index = trends.price_index(create_order_lines(spark, lines)).orderBy("month_start")
    assert [row.price_index for row in index.collect()] == pytest.approx(
        [100, 40, 70, 100]
    )


@pytest.mark.parametrize("uplift", [0, 0.6])
def test_estimates_promotion_uplift_from_sparse_sales(spark, uplift):
    rng = numpy.random.default_rng(1)
    start = datetime(2024, 1, 1)
    promo_flags = [100 <= day < 120 for day in range(160)]
    lines = [
        sale(
            product_id=f"{rate} {i}",
            order_date=start + timedelta(day),
            quantity=units,
            unit_price=10 - 3 * is_promo,
        )
        for rate in (0.03, 0.4, 1.5)
        for i in range(150)
        for day, is_promo in enumerate(promo_flags)
        if (units := int(rng.poisson(rate * (1 + uplift * is_promo))))
    ]
    promotions = demand.compute_promotion_uplift(
        create_order_lines(spark, lines)
    ).collect()
    measured = [row for row in promotions if row.unit_uplift is not None]
    assert 290 <= len(measured) <= 300 < len(promotions)
    assert numpy.mean([row.unit_uplift for row in measured]) == pytest.approx(
        uplift, abs=0.12
    )


def test_extreme_discount_is_flagged_as_suspect(spark):
    prices = enumerate([10, 2, 10, 1, 10], start=1)
    lines = [
        sale(order_date=datetime(2024, 1, day), unit_price=price)
        for day, price in prices
    ]
    actual = demand.compute_promotion_uplift(create_order_lines(spark, lines))
    assert_same_rows(
        actual.select("promotion_price", "is_suspect", "unit_uplift"),
        [(2, False, None), (1, True, None)],
    )


def test_state_targets_are_integers_and_sum_to_national_target(spark, tmp_path):
    amounts = {"East": "10", "North": "10", None: "10", "Returns": "-5"}
    tables = {
        feeds.INDIA_ORDERS: [
            header(f"IN-{state}", "3-4-2023", state=state) for state in amounts
        ],
        feeds.INDIA_ORDER_DETAILS: [
            detail(f"IN-{state}", amount) for state, amount in amounts.items()
        ],
        feeds.INDIA_SALES_TARGETS: [
            target("May-23", "100"),
            target("May-23", "100"),
            target(category="Unsold"),
        ],
    }
    sales = create_sales_data(spark, tmp_path, tables)
    allocations = targets.allocate_to_states(sales.fact(), sales.targets()).select(
        "state", "state_target"
    )
    assert_same_rows(
        allocations,
        [(None, 33), ("East", 33), ("North", 34), ("Returns", 0), (None, None)],
    )


def test_large_segment_growing_at_overall_rate_is_not_a_top_mover(spark):
    yearly_sales = {"steady": (1000, 2000), "rising": (10, 120), "flat": (100, 100)}
    lines = [
        sale(amount, product_id=product, order_date=datetime(year, 6, 1))
        for product, amounts in yearly_sales.items()
        for year, amount in zip((2023, 2024), amounts)
    ]
    actual = movers.find_top_movers(
        create_order_lines(spark, [*lines, {"feed": "usa"}]), [("product_id",)]
    )
    expected = [("ahead", "rising", 100.0), ("behind", "flat", -100.0)]
    assert_same_rows(actual.select("direction", "segment", "excess_sales"), expected)

"""Tests that models recover known patterns in small synthetic datasets and beat baselines on held-out sample data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy
import pytest

from tests.builders import create_dataframe, create_order_lines, sale
from tests.comparison import assert_same_rows, fetch_sql_records
from tillhouse.models import (
    categories,
    churn,
    customer_value,
    forecast,
    profit,
    queries,
    recommendations,
    segments,
    unusual_orders,
)
from tillhouse.models.sql import (
    MONTHLY_SALES_SQL,
    RECENT_SPENDING_SQL,
    UK_PURCHASES_SQL,
)

EDGE_CASE_LINES = [
    {"feed": "uk"},
    sale(None, order_id=None, customer_id=None, product_id=None, order_date=None),
]


def area_under_roc(scores) -> float:
    churned = numpy.array([row.churn_score for row in scores if row.churned])
    retained = numpy.array([row.churn_score for row in scores if not row.churned])
    return (numpy.sign(churned[:, None] - retained).mean() + 1) / 2


def test_categories_are_predicted_from_case_insensitive_name_tokens(spark):
    names = {"Garden": "Oak Spade", "Kitchen": "Oak Straßenkettle"}
    labeled = [
        ("usa", f"{category}{i}", name, category)
        for category, name in names.items()
        for i in range(20)
    ]
    unlabeled = [
        ("uk", "1", "RUSTY SPADE", None),
        ("uk", "2", "STRASSENKETTLE", None),
        ("uk", "3", "?", None),
    ]
    schema = "feed string, product_id string, product_name string, category string"
    rows = categories.predict_categories(
        create_dataframe(spark, schema, [*labeled, *unlabeled, ("uk", "4", None, None)])
    ).collect()
    assert {row.split for row in rows if row.feed == "usa"} == {"train", "test"}
    assert all(
        row.predicted_category == row.known_category
        for row in rows
        if row.feed == "usa"
    )
    predictions = {
        row.product_id: row.predicted_category for row in rows if row.split == "score"
    }
    assert (predictions.pop("1"), predictions.pop("2")) == ("Garden", "Kitchen")
    assert predictions.pop("3") in names and not predictions
    untrained_df = categories.predict_categories(
        create_dataframe(spark, schema, unlabeled)
    )
    assert_same_rows(untrained_df.select("predicted_category"), [(None,)] * 3)


def test_category_accuracy_meets_threshold_on_held_out_products(spark, samples):
    held_out = (
        queries.uk_category_prediction(spark, str(samples / "sf0.01"))
        .where("split = 'test'")
        .collect()
    )
    assert len(held_out) >= 100
    assert sum(
        row.predicted_category == row.known_category for row in held_out
    ) >= 0.6 * len(held_out)


def test_profit_is_recovered_from_cost_and_discount(spark):
    def create_line(sub_category, cost, discount, **overrides) -> dict:
        amount = 100 * (1 - discount)
        return (
            sale(
                amount,
                sub_category=sub_category,
                discount=discount,
                profit=amount - cost,
            )
            | overrides
        )

    costs = {"Mugs": 60, None: 90}
    training = [
        create_line(name, cost, discount)
        for name, cost in costs.items()
        for discount in (0, 0.2, 0.5)
    ] * 200
    to_predict = [
        create_line("Mugs", 60, 0.4, profit=None),
        create_line(None, 90, 0.1, order_date=datetime(2025, 1, 1), profit=1e9),
    ]
    outliers = [
        create_line("Unseen", 0, 0, profit=None) | {"discount": discount}
        for discount in (None, 1, -5)
    ]
    estimates = profit.estimate_profit(
        create_order_lines(spark, [*training, *to_predict, *outliers, *EDGE_CASE_LINES])
    ).collect()
    assert len(estimates) == len(training) + 5 and all(
        math.isfinite(row.predicted_profit) for row in estimates
    )
    predicted = {
        (row.split, row.sales_amount): row.predicted_profit for row in estimates
    }
    assert (predicted["score", 60], predicted["test", 90]) == pytest.approx(
        (0, 0), abs=0.5
    )
    assert {
        row.predicted_profit
        for row in profit.estimate_profit(
            create_order_lines(spark, to_predict)
        ).collect()
    } == {0}


def test_held_out_profit_mae_beats_global_margin_baseline(spark, samples):
    lines_pdf = queries.usa_profit_estimation(spark, str(samples / "sf0.01")).toPandas()
    lines_pdf = lines_pdf.astype({"sales_amount": float, "profit": float})
    train, test = (
        lines_pdf[lines_pdf["split"] == split] for split in ("train", "test")
    )
    baseline = test.sales_amount * train.profit.sum() / train.sales_amount.sum()
    assert (test.predicted_profit - test.profit).abs().mean() <= 0.7 * (
        baseline - test.profit
    ).abs().mean()


def test_backtest_reproduces_seasonality_without_data_leakage(spark):
    history = [
        sale(10 * month, order_date=datetime(year, month, 9))
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    spikes = [
        sale(9999, order_date=datetime(2024, 6, 30), country=country)
        for country in (None, "New")
    ]
    rows = forecast.forecast_sales(
        create_order_lines(spark, [*history, *spikes, *EDGE_CASE_LINES])
    ).collect()
    assert len(rows) == 24 and all(math.isfinite(row.forecast_sales) for row in rows)
    backtest = sorted(
        tuple(row)[2:] for row in rows if row.kind == "backtest" and row.country is None
    )
    expected = [
        (date(2024, month, 1), "backtest", 9999 * (month == 6), 10.0 * month)
        for month in range(1, 7)
    ]
    assert_same_rows(backtest, expected)
    assert {row.month_start.month for row in rows if row.actual_sales is None} == set(
        range(7, 13)
    )


def test_backtest_beats_prior_year_mean_baseline_in_every_feed(spark, samples):
    data_path = str(samples / "sf0.1")
    backtest = (
        queries.monthly_sales_forecast(spark, data_path)
        .where("kind = 'backtest'")
        .collect()
    )
    start = min(row.month_start for row in backtest)
    means = Counter()
    errors = Counter()
    baseline_errors = Counter()
    for row in fetch_sql_records(data_path, MONTHLY_SALES_SQL):
        if start.replace(year=start.year - 1) <= row["month"] < start:
            means[row["feed"], row["country"]] += (row["sales"] or 0) / 12
    for row in backtest:
        errors[row.feed] += abs(row.forecast_sales - float(row.actual_sales))
        baseline_errors[row.feed] += abs(
            means[row.feed, row.country] - float(row.actual_sales)
        )
    assert all(errors[feed] < baseline_errors[feed] for feed in ("india", "usa", "uk"))


def test_identical_customers_share_segment_with_few_distinct_profiles(spark):
    lines = [
        sale(10**profile, customer_id=f"{profile}-{i}")
        for profile in range(3)
        for i in range(4)
    ]
    segments_df = segments.segment_customers(
        create_order_lines(spark, [*lines, sale(feed="usa"), *EDGE_CASE_LINES])
    )
    expected = [("uk", 1, 1), ("uk", 10, 2), ("uk", 100, 3)] * 4 + [("usa", 10, 1)]
    assert_same_rows(segments_df.select("feed", "monetary", "segment"), expected)


def test_segmentation_converges_to_compact_clusters(spark, samples):
    for _, customers_pdf in (
        queries.customer_segments(spark, str(samples / "sf0.01"))
        .toPandas()
        .groupby("feed")
    ):
        features = numpy.log1p(customers_pdf[list(segments.MEASURES)].to_numpy(float))
        points, labels = (features - features.mean(axis=0)) / features.std(
            axis=0
        ), customers_pdf.segment.to_numpy() - 1
        centroids = numpy.array(
            [points[labels == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            distances[numpy.arange(len(labels)), labels].sum()
            <= 0.4 * (points**2).sum()
        )


def test_churn_scores_identify_churned_customers_without_data_leakage(spark):
    rng = random.Random(8)
    start = datetime(2022, 4, 1)
    lines = [
        sale(customer_id=f"C{customer}", order_date=start + timedelta(day))
        for customer in range(150)
        for day in range(
            rng.randrange(300), rng.randrange(300, 1600), rng.randrange(20, 50)
        )
    ]
    history = [line for line in lines if line["order_date"].date() < churn.CUT_OFF]
    scores = churn.predict_churn(
        create_order_lines(spark, [*lines, sale(feed="usa"), *EDGE_CASE_LINES])
    ).collect()
    assert area_under_roc(scores) > 0.85 and all(
        0 <= row.churn_score <= 1 for row in scores
    )
    history_scores_df = churn.predict_churn(
        create_order_lines(spark, [*history, sale(feed="usa")])
    ).drop("churned")
    assert_same_rows(
        history_scores_df,
        [(row.feed, row.customer_id, row.churn_score) for row in scores],
    )


def test_churn_scores_meet_auc_and_calibration_thresholds_on_held_out_months(
    spark, samples
):
    scores = queries.customer_churn_scores(spark, str(samples / "sf0.01")).collect()
    assert area_under_roc(scores) >= 0.75
    assert numpy.mean(
        [row.churn_score - row.churned for row in scores]
    ) == pytest.approx(0, abs=0.1)


def test_expected_sales_distinguish_active_from_churned_customers(spark):
    def create_monthly_sales(customer_id: str, num_months: int) -> list[dict]:
        order_dates = (
            datetime(2022 + month // 12, month % 12 + 1, 15)
            for month in range(num_months)
        )
        return [
            sale(100, customer_id=customer_id, order_date=order_date)
            for order_date in order_dates
        ]

    lines = [
        line
        for i in range(50)
        for line in create_monthly_sales(f"regular {i}", 33)
        + create_monthly_sales(f"left {i}", 3)
    ]
    held_out = [
        sale(10**6, customer_id=name, order_date=datetime(2025, 3, 31))
        for name in ("left 0", "newcomer")
    ]
    rows = customer_value.expected_sales(
        create_order_lines(spark, [*lines, *held_out, *EDGE_CASE_LINES])
    ).collect()
    backtest = {
        row.customer_id: row.expected_sales for row in rows if row.kind == "backtest"
    }
    assert len(backtest) == 100 and backtest["regular 0"] == pytest.approx(
        600, rel=0.05
    )
    assert backtest["left 0"] == backtest["left 1"] < 10

    future = {row.customer_id: row for row in rows if row.kind == "future"}
    assert len(future) == 101 and future["newcomer"].expected_sales > 0
    assert {(row.as_of, row.actual_sales) for row in future.values()} == {
        (date(2025, 4, 1), None)
    }


def test_expected_sales_beat_trailing_six_month_baseline(spark, samples):
    data_path = str(samples / "sf0.1")
    recent_sales = {
        (row["feed"], row["customer_id"]): row["sales"]
        for row in fetch_sql_records(data_path, RECENT_SPENDING_SQL)
    }
    errors, baseline_errors = Counter(), Counter()
    for row in (
        queries.customer_value_forecast(spark, data_path)
        .where("kind = 'backtest'")
        .collect()
    ):
        errors[row.feed] += abs(row.expected_sales - float(row.actual_sales))
        baseline_errors[row.feed] += abs(
            recent_sales.get((row.feed, row.customer_id), 0) - float(row.actual_sales)
        )
    assert all(errors[feed] < baseline_errors[feed] for feed in ("usa", "uk"))


def test_recommendations_exclude_purchased_products_and_rank_related_products_first(
    spark,
):
    def create_purchases(customer_id: str, *products: str, **overrides) -> list[dict]:
        return [
            sale(
                customer_id=customer_id,
                product_id=name,
                product_name=name.upper(),
                **overrides,
            )
            for name in products
        ]

    oak = [f"oak {i}" for i in range(4)]
    pine = [f"pine {i}" for i in range(12)]
    history = (
        create_purchases("reseller", *oak, *pine)
        + create_purchases("most", *oak, *pine[2:])
        + create_purchases("oak", *oak[:3])
    )
    held_out = create_purchases("oak", "elm", oak[3], order_date=datetime(2025, 1, 1))
    recommended = defaultdict(list)
    for row in sorted(
        recommendations.recommend_products(
            create_order_lines(spark, history + held_out + EDGE_CASE_LINES)
        ).collect()
    ):
        recommended[row.customer_id].append(row.product_id)
    assert recommended == {"most": pine[:2], "oak": [oak[3], *sorted(pine[2:])[:9]]}


def test_recommendations_have_more_hits_than_best_seller_baseline(spark, samples):
    data_path = str(samples / "sf0.1")
    history = defaultdict(set)
    held_out = defaultdict(set)
    for row in fetch_sql_records(data_path, UK_PURCHASES_SQL):
        (history if row["is_history"] else held_out)[row["customer_id"]].add(
            row["product_id"]
        )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            held_out[customer].intersection(
                [product for product in best_sellers if product not in products][:10]
            )
        )
        for customer, products in history.items()
    )
    recommended = queries.uk_product_recommendations(spark, data_path).collect()
    assert not any(row.product_id in history[row.customer_id] for row in recommended)
    assert (
        sum(row.product_id in held_out[row.customer_id] for row in recommended)
        > baseline_hits
    )


def test_injected_anomalies_outrank_routine_reseller_bulk_orders(spark):
    rng = random.Random(9)

    def create_order(
        order_id: str, customer_id: str, units: int, price: float = 2, hour: int = 10
    ) -> dict:
        order_date = datetime(2024, 1, 1, hour) + timedelta(weeks=rng.randrange(50))
        amount = units * price * rng.uniform(0.9, 1.1)
        return sale(
            amount,
            order_id=order_id,
            customer_id=customer_id,
            quantity=units,
            order_date=order_date,
        )

    normal = [
        create_order(f"usual {i}", f"C{i % 30}", rng.randint(2, 6)) for i in range(300)
    ]
    bulk = [
        create_order(f"bulk {i}", "reseller", rng.randint(400, 600)) for i in range(20)
    ]
    anomalies = [
        create_order("size", "C1", 500),
        create_order("price", "C2", 4, price=200),
        create_order("night", "C3", 4, hour=3),
    ]
    lines_df = create_order_lines(
        spark,
        [
            *normal,
            *bulk,
            *anomalies,
            *EDGE_CASE_LINES,
            {"feed": "india", "order_id": "bare"},
        ],
    )
    ranked = unusual_orders.rank_unusual_orders(lines_df).collect()
    assert len(ranked) == 324 and all(
        math.isfinite(row.unusual_score) for row in ranked
    )
    reasons = {
        row.order_id: row.main_reason
        for row in ranked
        if row.feed == "uk" and row.review_rank <= 3
    }
    assert reasons.pop("size") in ("value", "units")
    assert reasons == {"price": "prices", "night": "timing"}

"""Tests that candidate pruning does not change the recommendations. The purchases are synthetic."""

import random
from collections import Counter

from tests.builders import create_dataframe, create_order_lines, sale
from tests.comparison import assert_same_rows
from tillhouse.models import recommendations


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(1)
    products = [f"{category}{i:02}" for category in "abcdef" for i in range(25)]
    weights = [1 / (1 + int(product[1:])) for product in products]
    purchases = {
        f"C{i}": set(rng.choices(products, weights, k=1 + i * i // 4))
        for i in range(40)
    }
    buyers = Counter(
        product for purchased in purchases.values() for product in purchased
    )
    category_totals = Counter(product[0] for product in buyers.elements())
    expected = []
    for customer, purchased in purchases.items():
        interest = Counter(product[0] for product in purchased)
        scores = (
            (
                -max(
                    5 * (count / buyers.total()),
                    interest[product[0]] * (count / category_totals[product[0]]),
                ),
                product,
            )
            for product, count in buyers.items()
            if product not in purchased
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(sorted(scores)[:3], start=1)
        ]
    sales = (
        sale(
            customer_id=customer,
            product_id=product,
            product_name=f"{product[0] * 4} jug",
        )
        for customer, purchased in purchases.items()
        for product in purchased
    )
    assert_same_rows(
        recommendations.recommend_products(create_order_lines(spark, sales), count=3),
        expected,
    )


def test_prunes_categories_that_cannot_reach_top_n(spark):
    interests = create_dataframe(
        spark,
        "customer_id string, shelf string, owned long",
        [("C1", "liked", 20), ("C1", "tried", 1)],
    )
    rows = [
        (category, rank, f"{category}{rank}", 1 / 40)
        for category in ("liked", "tried")
        for rank in range(1, 41)
    ]
    ranked_products = create_dataframe(
        spark, "shelf string, place long, product_id string, share double", rows
    )
    candidates = recommendations._generate_candidates(
        interests, ranked_products, 3
    ).select("product_id")
    assert_same_rows(candidates, [(f"liked{rank}",) for rank in range(1, 24)])

"""Evaluate entity resolution and anomaly detection against synthetic ground truth, as real data has no labels."""

import random
from collections import Counter
from datetime import datetime, timedelta
from math import comb

from tests.builders import create_dataframe, header, create_order_lines, sale
from tillhouse.dimensions.india_customers import resolve_customers
from tillhouse.models.unusual_orders import rank_unusual_orders
from tillhouse.sources.feeds import INDIA_ORDERS


def test_customers_are_resolved_with_high_pairwise_precision_and_recall(spark):
    """Some synthetic customers share a name. Their orders occasionally have a misspelt name or a different city."""
    rng = random.Random(1)
    cities = [f"City{letter}" for letter in "abcdefghijklmnopqrst"]
    syllables = [consonant + vowel for consonant in "bdkmnprstv" for vowel in "aeiu"]
    names = [
        "".join(rng.choices(syllables, k=rng.randint(3, 4))).title() for _ in range(500)
    ]
    orders = []
    for customer in range(600):
        name = rng.choice(names)
        home_city = rng.choice(cities)
        for order_number in range(rng.randint(1, 12)):
            typo_pos = rng.randrange(1, len(name) - 1)
            spellings = {
                name: 85,
                f"{name.upper()} ": 8,
                name[:typo_pos] + name[typo_pos + 1 :]: 5,
                f"{name[:-1]}y": 2,
            }
            (spelling,) = rng.choices(list(spellings), list(spellings.values()))
            city = home_city if rng.random() < 0.96 else rng.choice(cities)
            orders.append(
                header(f"{customer}-{order_number}", customer_name=spelling, city=city)
            )

    resolved = resolve_customers(
        create_dataframe(spark, INDIA_ORDERS.schema, orders)
    ).collect()
    truth = [row.order_id.partition("-")[0] for row in resolved]
    predicted = [row.customer_key for row in resolved]

    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    assert count_pairs(zip(truth, predicted)) / count_pairs(predicted) > 0.9
    assert count_pairs(zip(truth, predicted)) / count_pairs(truth) > 0.9


def test_injected_anomalies_rank_highest_for_review(spark):
    """Synthetic customers vary widely in order size, and 1% of orders have a single injected anomaly."""
    rng, lines = random.Random(1), []
    prices, order_sizes = (
        [rng.lognormvariate(1, 0.8) for _ in range(count)] for count in (40, 100)
    )
    anomalies = [{"units": 100}, {"price": 100}, {"hour": 3}]
    for order_number in range(3000):
        anomaly = anomalies[order_number % 3] if order_number < 30 else {}
        customer = rng.randrange(len(order_sizes))
        hour = anomaly.get("hour", rng.randint(9, 16))
        order_date = datetime(2024, 1, 1, hour) + timedelta(
            weeks=rng.randrange(50), days=rng.randrange(5)
        )
        for product in rng.sample(range(len(prices)), rng.randint(1, 5)):
            units = (
                1 + int(order_sizes[customer] * rng.uniform(0.5, 1.5))
            ) * anomaly.get("units", 1)
            amount = (
                units
                * prices[product]
                * rng.uniform(0.9, 1.1)
                * anomaly.get("price", 1)
            )
            ids = {
                "order_id": str(order_number),
                "customer_id": str(customer),
                "product_id": str(product),
            }
            lines.append(sale(amount, quantity=units, order_date=order_date, **ids))

    top_orders = (
        rank_unusual_orders(create_order_lines(spark, lines))
        .filter("review_rank <= 45")
        .collect()
    )
    assert sum(int(row.order_id) < 30 for row in top_orders) >= 27

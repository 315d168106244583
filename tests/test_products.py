"""Tests for market basket analysis, checked against brute-force combination counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.builders import create_dataframe, create_order_lines, sale
from tests.comparison import assert_same_rows
from tillhouse.products import affinity, bundles


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    """Generate many small baskets and six large ones that contain most of the products."""
    rng = random.Random(7)
    products = ["", "é", *"ABCDEFGHIJ"]
    return [
        sorted(rng.sample(products, size))
        for size in [12, 12, 11, 10, 9, 9, *[1, 2, 3] * 12]
    ]


@pytest.fixture(scope="module")
def lines(spark, baskets):
    sales = [
        sale(order_id=str(index), product_id=name)
        for index, basket in enumerate(baskets)
        for name in basket
    ]
    ignored = [
        sale(order_id=None),
        sale(product_id=None),
        sale(-1, product_id="A", order_id="returned", quantity=-1),
    ]
    return create_order_lines(spark, [*sales, *sales[:20], *ignored])


def counted(baskets, size: int, min_orders: int) -> dict:
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize(("min_orders", "block_size"), [(1, 256), (5, 3), (3, 1)])
def test_pair_counts_are_exact_for_any_block_size(
    lines, baskets, min_orders, block_size
):
    order_counts = Counter(name for basket in baskets for name in basket)
    expected = [
        (
            a,
            b,
            count,
            count / order_counts[a],
            count * len(baskets) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), count in counted(baskets, 2, min_orders).items()
    ]
    pairs = affinity.pair_affinity(lines, min_orders, block_size)
    assert_same_rows(
        pairs.select("product_a", "product_b", "pair_orders", "confidence_a", "lift"),
        expected,
    )


def test_large_baskets_with_low_overlap_are_not_expanded(spark, monkeypatch):
    # Every product is frequent: it appears in one large basket, and in four small ones with the adjacent product.
    large = [[f"{basket}-{index}" for index in range(300)] for basket in range(10)]
    small = [basket[i : i + 2] for basket in large for i in range(0, 300, 2)] * 4
    baskets = [sorted([*basket, "bag", "box"]) for basket in large] + list(
        map(sorted, small)
    )
    captured, original_fn = [], affinity._basket_pairs
    monkeypatch.setattr(
        affinity,
        "_basket_pairs",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    sales = [
        sale(order_id=str(index), product_id=name)
        for index, basket in enumerate(baskets)
        for name in basket
    ]
    pairs = affinity.pair_affinity(create_order_lines(spark, sales)).select(
        "product_a", "product_b", "pair_orders"
    )
    assert_same_rows(
        pairs, [(*pair, count) for pair, count in counted(baskets, 2, 5).items()]
    )
    assert Counter(pair.weight for pair in captured[0].collect()) == {
        4: len(small) // 4,
        6: 1,
    }


def test_one_large_basket_does_not_trigger_lookups_for_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(
        affinity,
        "_counted_sparing_largest",
        lambda *_: pytest.fail("every pair was looked up"),
    )
    baskets = [list("abcde"), *map(list, combinations("abcdefg", 4))]
    sales = [
        sale(order_id=str(index), product_id=name)
        for index, basket in enumerate(baskets)
        for name in basket
    ]
    pairs = affinity.pair_affinity(create_order_lines(spark, sales), 5, 4).select(
        "product_a", "product_b", "pair_orders"
    )
    assert_same_rows(
        pairs, [(*pair, count) for pair, count in counted(baskets, 2, 5).items()]
    )


def test_duplicate_large_baskets_are_expanded_once(spark):
    items = [("uk", str(order), code, 30) for order in range(50) for code in range(30)]
    pairs = affinity._basket_pairs(
        create_dataframe(
            spark, "feed string, order_id string, code long, size long", items
        ),
        8,
    )
    assert_same_rows(pairs, [("uk", *pair, 50) for pair in combinations(range(30), 2)])


def test_finds_frequent_itemsets_of_all_sizes(lines, baskets):
    expected = {
        itemset: count
        for size in range(2, 13)
        for itemset, count in counted(baskets, size, 6).items()
    }
    actual = bundles.find_frequent_itemsets(
        lines, min_orders=2, min_support=Fraction(1, 7)
    ).collect()
    assert max(map(len, expected)) > 3
    assert sorted(
        (tuple(row.product_ids), row.order_count) for row in actual
    ) == sorted(expected.items())


def test_copurchase_scores_satisfy_pagerank_equation(lines, baskets):
    weights = {
        edge: count
        for pair, count in counted(baskets, 2, 5).items()
        for edge in (pair, pair[::-1])
    }
    totals = Counter()
    for (name, _), weight in weights.items():
        totals[name] += weight
    scores = {
        row.product_id: row.score for row in affinity.copurchase_rank(lines).collect()
    }
    assert scores.keys() == totals.keys()
    for name, score in scores.items():
        incoming_score = sum(
            scores[source] * weights.get((source, name), 0) / totals[source]
            for source in scores
        )
        assert score == pytest.approx(
            0.15 / len(scores) + 0.85 * incoming_score, rel=1e-7
        )

"""Frequent itemset mining over order baskets.

Frequent products are encoded as integers, and itemsets are extended one product at a time, in code order.
Each basket is projected to a frequent prefix and a suffix of products that could still extend it. The suffix
shrinks on every iteration, and identical projections are merged. Regardless of its original size, a basket's
number of frequent products is bounded by the feed's mean basket size divided by the minimum support.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.products.affinity import BASKET, PRODUCT, basket_items
from tillhouse.runtime import checkpoint_dataframe, written

_PREFIX_KEYS = ["feed", "prefix"]


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_orders`` and ``min_support`` within a feed."""
    items = basket_items(lines)
    baskets_per_feed = checkpoint_dataframe(
        items.groupBy("feed").agg(F.count_distinct("order_id").alias("baskets"))
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        order_count = F.col("order_count")
        has_support = (
            order_count * min_support.denominator
            >= F.col("baskets") * min_support.numerator
        )
        return counts.join(F.broadcast(baskets_per_feed), "feed").filter(
            (order_count >= min_orders) & has_support
        )

    frequent_products = filter_frequent(
        items.groupBy(*PRODUCT).agg(F.count("*").alias("order_count"))
    )
    products = written(
        frequent_products.select(
            *PRODUCT, F.monotonically_increasing_id().alias("code")
        )
    )
    baskets = _merge_identical_baskets(
        skew_aware_join(items, products, PRODUCT)
        .groupBy(*BASKET)
        .agg(F.sort_array(F.collect_list("code")).alias("rest"))
        .selectExpr(
            "feed", "CAST(array() AS ARRAY<BIGINT>) AS prefix", "rest", "1L AS weight"
        )
    )
    levels = []
    while True:
        projections = _grow_prefixes(baskets)
        counts = projections.select(
            *_PREFIX_KEYS, "weight", F.explode("rest").alias("last")
        ).groupBy(*_PREFIX_KEYS, "last")
        levels.append(
            written(filter_frequent(counts.agg(F.sum("weight").alias("order_count"))))
        )
        # A larger itemset requires two frequent itemsets that differ only in their last product.
        extensions = (
            levels[-1]
            .groupBy(*_PREFIX_KEYS)
            .agg(F.collect_list("last").alias("lasts"))
            .filter("size(lasts) > 1")
        )
        if extensions.isEmpty():
            break
        baskets = _merge_identical_baskets(
            skew_aware_join(projections, extensions, _PREFIX_KEYS).withColumn(
                "rest", F.array_intersect("rest", "lasts")
            )
        )
    itemsets = union_all(levels)
    members = itemsets.withColumn(
        "code", F.explode(F.array_append("prefix", F.col("last")))
    )
    products_by_itemset = skew_aware_join(
        members, products.drop("feed"), ["code"]
    ).groupBy(*itemsets.columns)
    return products_by_itemset.agg(
        F.sort_array(F.collect_list("product_id")).alias("product_ids")
    ).selectExpr(
        "feed",
        "product_ids",
        "size(product_ids) AS set_size",
        "order_count",
        "order_count / baskets AS support",
    )


def _merge_identical_baskets(baskets: DataFrame) -> DataFrame:
    """Keep baskets that can still be extended and merge duplicates, summing their ``weight``."""
    return written(
        baskets.filter("size(rest) > 1")
        .groupBy(*_PREFIX_KEYS, "rest")
        .agg(F.sum("weight").alias("weight"))
    )


def _grow_prefixes(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix product except the last, keeping the later products as the new suffix."""
    return (
        baskets.selectExpr("*", "posexplode(rest) AS (place, code)")
        .filter("place + 1 < size(rest)")
        .selectExpr(
            "feed",
            "array_append(prefix, code) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "weight",
        )
    )

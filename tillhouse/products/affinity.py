"""Exact co-purchase counts for product pairs, over baskets of any size.

A basket of n products generates n(n-1)/2 pairs, so three optimizations limit the cost of large baskets:

* Support pruning: a product in too few baskets cannot be in a frequent pair, so it is filtered out first.
* Prefix filtering: a pair in at least k baskets must co-occur outside the k-1 largest baskets of either product.
  Each product is therefore excluded from its k-1 largest baskets during candidate generation, if they exceed
  the block size, and only candidates that could still be frequent are looked up in those deferred baskets.
  Very large baskets with little overlap then generate few pairs. This is applied only when large baskets
  account for enough of the pairs to offset the cost of the lookups.
* Tiling: the rest of a large basket is split into blocks, and each pair of blocks (a tile) is an independent,
  bounded unit of work. Identical tiles, such as those from repeated orders, are exploded once and weighted.
  Pairs are partially aggregated on the map side, so only counts are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.graph import page_rank
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.spreading import spread
from tillhouse.plans.order_lines import IS_SALE, filter_lines
from tillhouse.runtime import run_concurrently, written

BASKET = ["feed", "order_id"]
PRODUCT = ["feed", "product_id"]
MIN_ORDERS = 5
BLOCK_SIZE = 256


class PairCounts(NamedTuple):
    """Result of ``count_pairs``.

    ``products`` includes ``code`` and ``orders``; ``pairs`` has product codes ``a`` and ``b``, and ``pair_orders``.
    """

    baskets: DataFrame
    products: DataFrame
    pairs: DataFrame


def basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct products sold in each order."""
    condition = f"order_id IS NOT NULL AND product_id IS NOT NULL AND {IS_SALE}"
    sale_lines = filter_lines(
        lines, condition, *BASKET, "product_id", "quantity", "sales_amount"
    )
    return written(sale_lines.select(*BASKET, "product_id").distinct())


def count_pairs(
    items: DataFrame, min_orders: int = MIN_ORDERS, block_size: int = BLOCK_SIZE
) -> PairCounts:
    """Count co-occurrences of product pairs that appear in at least ``min_orders`` baskets."""
    frequent_products = (
        items.groupBy(*PRODUCT)
        .agg(F.count("*").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    baskets, products = run_concurrently(
        items.sparkSession,
        lambda: written(_basket_sizes(items)),
        lambda: written(
            frequent_products.withColumn("code", F.monotonically_increasing_id())
        ),
    )
    members = skew_aware_join(
        skew_aware_join(items, products, PRODUCT), baskets, BASKET
    ).select(*BASKET, "code", "size")
    if _should_defer_large_baskets(baskets, min_orders, block_size):
        pairs = _counted_sparing_largest(written(members), min_orders, block_size)
    else:
        pairs = _sum_pair_weights(_basket_pairs(members, block_size))
    return PairCounts(
        baskets, products, pairs.filter(F.col("pair_orders") >= min_orders)
    )


def _basket_sizes(items: DataFrame) -> DataFrame:
    return items.groupBy(*BASKET).agg(F.count("*").alias("size"))


def _should_defer_large_baskets(
    baskets: DataFrame, min_orders: int, block_size: int
) -> bool:
    """Estimate whether deferring large baskets reduces the total work.

    Deferring saves at most the large baskets' pairs, and can cost every other pair one lookup per deferred basket.
    """
    size = F.col("size").cast("double")
    lookups_per_pair = 2 * (min_orders - 1)
    net_savings = (
        size * (size - 1) * F.when(size > block_size, 1).otherwise(-lookups_per_pair)
    )
    return baskets.agg(sum_or_zero(net_savings)).first()[0] > 0


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("pair_orders"))


def _counted_sparing_largest(
    members: DataFrame, min_orders: int, block_size: int
) -> DataFrame:
    """Return exact counts for all pairs that reach ``min_orders``. May include pairs below the threshold."""
    large_basket_items = members.filter(F.col("size") > block_size)
    # Filtering on the rank immediately lets each task keep only a product's top-k baskets before the window shuffle.
    size_rank = F.row_number().over(
        Window.partitionBy("code").orderBy(F.desc("size"), "order_id")
    )
    deferred_items = written(
        large_basket_items.withColumn("place", size_rank)
        .filter(F.col("place") < min_orders)
        .select("order_id", "code")
    )
    remaining_items = written(
        members.join(deferred_items, ["order_id", "code"], "left_anti").drop("size")
    )
    candidates = _sum_pair_weights(
        _basket_pairs(
            skew_aware_join(remaining_items, _basket_sizes(remaining_items), BASKET),
            block_size,
        )
    )
    for side in ("a", "b"):
        deferred_orders = deferred_items.groupBy(F.col("code").alias(side)).agg(
            F.collect_list("order_id").alias(f"spared_{side}")
        )
        candidates = skew_aware_join(candidates, deferred_orders, [side], "left")
    unchecked_expr = "array_union(coalesce(spared_a, array()), coalesce(spared_b, array())) AS unchecked"
    viable_candidates = written(
        candidates.selectExpr("a", "b", "pair_orders", unchecked_expr).filter(
            F.col("pair_orders") + F.size("unchecked") >= min_orders
        )
    )
    deferred_matches = viable_candidates.selectExpr(
        "a", "b", "1L AS pair_orders", "explode(unchecked) AS order_id"
    )
    for side in ("a", "b"):
        deferred_matches = skew_aware_join(
            deferred_matches,
            large_basket_items.withColumnRenamed("code", side),
            ["order_id", side],
            "left_semi",
        )
    partial_counts = viable_candidates.drop("unchecked").union(
        deferred_matches.drop("order_id")
    )
    return partial_counts.groupBy("a", "b").agg(
        F.sum("pair_orders").alias("pair_orders")
    )


def _basket_pairs(members: DataFrame, block_size: int) -> DataFrame:
    tile_keys = [*BASKET, "low", "high"]
    tiles = (
        members.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .selectExpr(
            *BASKET,
            "code",
            "pmod(xxhash64(code), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *BASKET,
            "code",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own <= other AS is_low",
        )
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.expr("sort_array(collect_list(code) FILTER (WHERE is_low)) AS lows"),
            F.expr("sort_array(collect_list(code) FILTER (WHERE NOT is_low)) AS highs"),
        )
        .filter("size(lows) + size(highs) > 1")
        .groupBy("feed", F.expr("low = high AS is_diagonal"), "lows", "highs")
        .agg(F.count("*").alias("weight"))
    )
    return (
        # Tiles are small but expensive to explode, so they must not be coalesced into a few partitions.
        spread(tiles, ["lows", "highs"])
        .selectExpr("*", "posexplode(lows) AS (place, one)")
        .selectExpr(
            "feed",
            "weight",
            "one",
            "explode(if(is_diagonal, slice(lows, 1, place), highs)) AS other",
        )
        .selectExpr(
            "feed", "least(one, other) AS a", "greatest(one, other) AS b", "weight"
        )
    )


def pair_affinity(
    lines: DataFrame, min_orders: int = MIN_ORDERS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute lift and confidence in both directions for each feed's pairs in at least ``min_orders`` baskets."""
    baskets, products, pairs = count_pairs(basket_items(lines), min_orders, block_size)
    for side in ("a", "b"):
        product_details = products.select(
            F.col("code").alias(side),
            F.struct(*PRODUCT, "orders").alias(f"about_{side}"),
        )
        pairs = pairs.join(product_details, side)
    baskets_per_feed = baskets.groupBy("feed").agg(F.count("*").alias("baskets"))
    return (
        pairs.withColumn("feed", F.col("about_a.feed"))
        .join(F.broadcast(baskets_per_feed), "feed")
        .withColumns(
            {
                "first": F.least("about_a", "about_b"),
                "second": F.greatest("about_a", "about_b"),
            }
        )
        .selectExpr(
            "feed",
            "first.product_id AS product_a",
            "second.product_id AS product_b",
            "pair_orders",
            "first.orders AS orders_a",
            "second.orders AS orders_b",
            "pair_orders / first.orders AS confidence_a",
            "pair_orders / second.orders AS confidence_b",
            "double(pair_orders) * baskets / (double(first.orders) * second.orders) AS lift",
        )
    )


def copurchase_rank(lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Compute each product's PageRank in its feed's graph of frequent pairs, weighted by co-purchase count."""
    _, products, pairs = count_pairs(basket_items(lines), min_orders)
    edges = skew_aware_join(
        pairs, products.selectExpr("code AS a", "feed AS graph"), ["a"]
    )
    ranks = page_rank(
        written(edges.selectExpr("graph", "a", "b", "pair_orders AS weight"))
    )
    return products.join(ranks.withColumnRenamed("node", "code"), "code").select(
        *PRODUCT, "partners", "score"
    )

"""Product recommendations based on each customer's affinity for product ranges.

Each product belongs to two groups (the ``shelf`` column): its range, which is the first word of its name, and
the global group. Its score is the customer's affinity for a group times its share of that group's buyers. If a
customer has purchased n products in a group, their top k new products are among its n + k most popular, so the
cost of an exact top k scales with purchases rather than customers times products. Candidates are pruned
before the shuffle using a lower bound on each customer's k-th best score.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.text import words_of
from tillhouse.operators.joins import skew_aware_join, never_broadcast, union_all
from tillhouse.operators.ordering import SortedGroups, group_sum, row_number
from tillhouse.plans.order_lines import purchases
from tillhouse.runtime import written

HISTORY_END_DATE = date(2025, 1, 1)

_GLOBAL_GROUP = ""
# Fixed affinity for the global group. Affinity for a range is the number of its products the customer purchased.
_GLOBAL_GROUP_WEIGHT = 5.0
_RANKS_PER_BUCKET = 16


def recommend_products(
    lines: DataFrame, cutoff_date: date = HISTORY_END_DATE, count: int = 10
) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer with purchases before ``cutoff_date``."""
    history_df = written(
        purchases(lines, "product_id", "product_name")
        .filter(f"product_id IS NOT NULL AND order_date < DATE '{cutoff_date}'")
        .select("customer_id", "product_id", "product_name")
        .distinct()
    )
    purchased_df = history_df.select("customer_id", "product_id").distinct()
    rankings_df = written(_rank_products_by_group(history_df))
    affinity_df = (
        skew_aware_join(purchased_df, rankings_df, ["product_id"])
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    candidates_df = _generate_candidates(written(affinity_df), rankings_df, count)
    # Add purchased products with a null score, so one shuffle both deduplicates candidates and excludes purchases.
    unpurchased_df = (
        union_all([candidates_df, history_df.select("customer_id", "product_id")])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter("NOT is_owned")
    )
    # The rank filter runs in each task before the shuffle, so no single task receives all of a reseller's candidates.
    item_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return unpurchased_df.select(
        "customer_id", item_rank.alias("item_rank"), "product_id"
    ).filter(F.col("item_rank") <= count)


def _rank_products_by_group(history_df: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) and ``share`` of buyers in each of its groups."""
    first_word = F.get(words_of(F.col("product_name")), 0)
    products_df = (
        history_df.groupBy("product_id", "product_name")
        .count()
        .groupBy("product_id")
        .agg(
            most_frequent(first_word, F.col("count")).alias("range"),
            F.sum("count").alias("buyers"),
        )
    )
    buyers = F.col("buyers")
    product_group = F.explode(F.array("range", F.lit(_GLOBAL_GROUP))).alias("shelf")
    product_groups_df = products_df.select("product_id", buyers, product_group).dropna()
    by_popularity = SortedGroups.of(
        product_groups_df, ["shelf"], [buyers.desc(), "product_id"]
    )
    ranked_df = by_popularity.with_columns(
        place=row_number(), shelf_buyers=group_sum(buyers)
    ).rows
    return ranked_df.selectExpr(
        "shelf", "place", "product_id", "buyers / shelf_buyers AS share"
    )


def _generate_candidates(
    affinity_df: DataFrame, rankings_df: DataFrame, count: int
) -> DataFrame:
    """Return products ranked 1 to ``owned + count`` in a customer's groups that meet their score lower bound.

    Rankings are joined in fixed-size buckets, so ranks are exploded after the shuffle and arrays stay small.
    """
    buckets_df = rankings_df.groupBy(
        "shelf", F.expr(f"(place - 1) DIV {_RANKS_PER_BUCKET} AS page")
    ).agg(F.collect_list(F.struct("place", "product_id", "share")).alias("products"))
    with_bounds_df = skew_aware_join(
        affinity_df,
        never_broadcast(_compute_score_lower_bounds(affinity_df, rankings_df, count)),
        ["customer_id"],
        "left",
    )
    customer_buckets_df = with_bounds_df.withColumn(
        "page",
        F.expr(f"explode(sequence(0L, (owned + {count} - 1) DIV {_RANKS_PER_BUCKET}))"),
    )
    return (
        skew_aware_join(
            customer_buckets_df, never_broadcast(buckets_df), ["shelf", "page"]
        )
        .select(*with_bounds_df.columns, F.inline("products"))
        .withColumn("score", _score())
        .filter(f"place <= owned + {count} AND score >= coalesce(sure_score, 0)")
        .select("customer_id", "product_id", "score")
    )


def _compute_score_lower_bounds(
    affinity_df: DataFrame, rankings_df: DataFrame, count: int
) -> DataFrame:
    """Compute a per-customer lower bound (``sure_score``) that at least ``count`` unpurchased products meet.

    The top ``owned + n`` ranks of a group contain at least n unpurchased products. The bound can therefore come
    from one group supplying all of them, or from ``count`` ranges, which are disjoint, supplying one each.
    """
    target_ranks_df = affinity_df.withColumn(
        "new", F.explode(F.lit(sorted({1, count})))
    ).withColumn("place", F.expr("owned + new"))
    scored_df = skew_aware_join(
        target_ranks_df, never_broadcast(rankings_df), ["shelf", "place"]
    ).withColumn("score", _score())
    score_rank = F.row_number().over(
        Window.partitionBy("customer_id", "new").orderBy(F.desc("score"))
    )
    ranked_df = scored_df.filter(
        (F.col("new") == count) | (F.col("shelf") != _GLOBAL_GROUP)
    ).withColumn("rank", score_rank)
    bounds_df = ranked_df.filter(F.col("rank") <= count).filter(
        f"new = {count} OR rank = {count}"
    )
    return bounds_df.groupBy("customer_id").agg(F.max("score").alias("sure_score"))


def _score() -> Column:
    return F.when(F.col("shelf") == _GLOBAL_GROUP, _GLOBAL_GROUP_WEIGHT).otherwise(
        F.col("owned")
    ) * F.col("share")

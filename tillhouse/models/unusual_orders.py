"""Anomaly detection for orders.

Each order has six features, and each feature gets two z-scores: one against the feed's orders and one
against the same customer's other orders. A reseller's routine bulk order is an outlier for the feed but
not for the customer, so it ranks below an order that is an outlier for both.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import with_rank
from tillhouse.plans.order_lines import TOTAL_TYPE, filter_lines
from tillhouse.runtime import written

# Maps each feature to the SQL expression that derives it from the order aggregates.
FEATURES = {
    "value": "log1p(abs(order_value))",
    "lines": "ln(line_count)",
    "units": "log1p(units / line_count)",
    "prices": "price_gap",
    "discount": "discount",
    "timing": "-ln(slot_share)",
}

# Weight of the feed-level prior in each customer's statistics, expressed as a number of orders.
_PRIOR_ORDERS = 3
_OUTPUT_COLUMNS = [
    "feed",
    "order_id",
    "customer_id",
    "order_date",
    "line_count",
    "order_value",
]


def rank_unusual_orders(lines: DataFrame) -> DataFrame:
    """Rank orders within each feed by descending anomaly score, and report the top contributing feature.

    ``feed_score`` and ``customer_score`` are root mean squares of the z-scores, so about 1 is typical,
    and ``unusual_score`` is their geometric mean. Without customer history, the two scores are equal.
    """
    orders_df = _with_customer_deviations(
        _standardize_by_feed(written(_aggregate_orders(lines)))
    )
    feed_score = _root_mean_square([F.col(feature) for feature in FEATURES])
    customer_score = _root_mean_square(
        [F.col(f"own_{feature}") for feature in FEATURES]
    )
    contributions = (
        F.expr(
            f"struct(abs({feature} * own_{feature}) AS weight, '{feature}' AS trait)"
        )
        for feature in FEATURES
    )
    scored_df = orders_df.select(
        *_OUTPUT_COLUMNS,
        feed_score.alias("feed_score"),
        customer_score.alias("customer_score"),
        F.sqrt(feed_score * customer_score).alias("unusual_score"),
        F.greatest(*contributions)["trait"].alias("main_reason"),
    )
    return with_rank(
        written(scored_df),
        "review_rank",
        ["feed"],
        [F.desc("unusual_score"), "order_id"],
    )


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order. ``price_gap`` is the largest absolute deviation from an item's mean log price."""
    columns = (
        "feed",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "sub_category",
    )
    priced_lines_df = written(
        filter_lines(
            lines,
            "order_id IS NOT NULL",
            *columns,
            "quantity",
            "discount",
            "sales_amount",
        )
        .withColumn("item", F.coalesce("product_id", "sub_category"))
        .withColumn(
            "log_price", F.log(safe_divide(F.col("sales_amount"), F.col("quantity")))
        )
        .drop("product_id", "sub_category")
    )
    mean_prices_df = priced_lines_df.groupBy("feed", "item").agg(
        F.avg("log_price").alias("usual_log_price")
    )
    return (
        skew_aware_join(priced_lines_df, mean_prices_df, ["feed", "item"], "left")
        .groupBy("feed", "order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_count"),
            F.sum("sales_amount").cast(TOTAL_TYPE).alias("order_value"),
            F.expr("sum(abs(double(quantity))) AS units"),
            F.expr("max(abs(log_price - usual_log_price)) AS price_gap"),
            F.expr("avg(double(discount)) AS discount"),
        )
        .withColumn("slot", F.expr("weekday(order_date) * 24 + hour(order_date)"))
    )


def _standardize_by_feed(orders_df: DataFrame) -> DataFrame:
    """Compute each feature's z-score within its feed, using 0 for null or constant features."""
    slot_counts_df = (
        orders_df.filter("slot IS NOT NULL").groupBy("feed", "slot").count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("feed"))
    slot_shares_df = slot_counts_df.select("feed", "slot", share.alias("slot_share"))
    features_df = orders_df.join(
        F.broadcast(slot_shares_df), ["feed", "slot"], "left"
    ).selectExpr(
        *_OUTPUT_COLUMNS,
        *(f"{formula} AS {feature}" for feature, formula in FEATURES.items()),
    )
    feed_stats_df = features_df.groupBy("feed").agg(
        *(
            F.expr(
                f"struct(avg({feature}) AS mean, stddev_pop({feature}) AS deviation) AS feed_{feature}"
            )
            for feature in FEATURES
        )
    )

    def standardize(feature: str) -> Column:
        mean = F.col(f"feed_{feature}.mean")
        stddev = F.col(f"feed_{feature}.deviation")
        return F.coalesce(
            F.when(stddev > 1e-9, (F.col(feature) - mean) / stddev), F.lit(0.0)
        ).alias(feature)

    return features_df.join(F.broadcast(feed_stats_df), "feed").select(
        *_OUTPUT_COLUMNS, *map(standardize, FEATURES)
    )


def _with_customer_deviations(orders_df: DataFrame) -> DataFrame:
    """Add ``own_`` columns with leave-one-out z-scores against the customer's other orders."""
    customer_keys = ["feed", "customer_id"]
    customer_stats_df = orders_df.groupBy(*customer_keys).agg(
        (F.count("*") - 1 + _PRIOR_ORDERS).alias("weight"),
        *(F.sum(feature).alias(f"sum_{feature}") for feature in FEATURES),
        *(
            F.sum(F.col(feature) ** 2).alias(f"squares_{feature}")
            for feature in FEATURES
        ),
    )

    def compute_z_score(feature: str) -> Column:
        mean = f"((sum_{feature} - {feature}) / weight)"
        mean_square = (
            f"(squares_{feature} - {feature} * {feature} + {_PRIOR_ORDERS}) / weight"
        )
        return F.expr(
            f"coalesce(({feature} - {mean}) / sqrt(greatest({mean_square} - {mean} * {mean}, 0.1)), {feature})"
        )

    return skew_aware_join(
        orders_df, customer_stats_df, customer_keys, "left"
    ).withColumns({f"own_{feature}": compute_z_score(feature) for feature in FEATURES})


def _root_mean_square(values: list[Column]) -> Column:
    return F.sqrt(sum(value * value for value in values) / len(values))

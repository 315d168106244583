"""Customer value and retention reports. Purchases are aggregated by customer and day or month before windowing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, month_of, months_apart
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.ordering import cumulative_histogram, exact_percentile
from tillhouse.plans.order_lines import TOTAL_TYPE, purchases
from tillhouse.runtime import checkpoint_dataframe

_QUINTILES = (20, 40, 60, 80)


def compute_rfm_metrics(lines: DataFrame) -> DataFrame:
    """Compute recency (days before the feed's latest purchase), order count and spend per feed and customer."""
    customers = checkpoint_dataframe(
        purchases(lines, "order_id")
        .groupBy("feed", "customer_id")
        .agg(
            F.max(day_of("order_date")).alias("last_day"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum("sales_amount").cast(TOTAL_TYPE).alias("monetary"),
        )
    )
    last_day_by_feed = customers.groupBy("feed").agg(
        F.max("last_day").alias("feed_last_day")
    )
    return customers.join(F.broadcast(last_day_by_feed), "feed").selectExpr(
        "feed",
        "customer_id",
        "datediff(feed_last_day, last_day) AS recency_days",
        "frequency",
        "monetary",
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Return the RFM metrics with a score from 1 to 5 for each. Ties get the same score.

    A score is 1 plus the number of full quintiles of the feed's customers with strictly worse values. This
    equals 1 plus the number of exact quintile boundaries exceeded, which avoids ranking the customers.
    """
    customers = compute_rfm_metrics(lines)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metrics_df = customers.select(
        "feed",
        *(metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()),
    )
    histogram = cumulative_histogram(
        metrics_df.unpivot("feed", list(metrics), "score", "merit"),
        ["feed", "score"],
        "merit",
    )
    quintiles = F.array(
        *(exact_percentile("merit", percentile) for percentile in _QUINTILES)
    )
    quintiles_by_feed = (
        histogram.groupBy("feed", "score")
        .agg(quintiles.alias("quintiles"))
        .groupBy("feed")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("score", "quintiles"))).alias(
                "quintiles"
            )
        )
    )

    def compute_score(name: str, metric: Column) -> Column:
        return 1 + sum(
            (metric > F.col("quintiles")[name][index]).cast("int")
            for index in range(len(_QUINTILES))
        )

    scores = {name: compute_score(name, metric) for name, metric in metrics.items()}
    return (
        customers.join(F.broadcast(quintiles_by_feed), "feed")
        .withColumns(scores)
        .drop("quintiles")
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, sales and retention for cohorts defined by first purchase month."""
    customer_months = (
        purchases(lines)
        .groupBy("feed", "customer_id", month_of("order_date").alias("month_start"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy("feed", "customer_id")),
        )
    )
    cohort_keys = ["feed", "cohort_month"]
    cohort_months = (
        customer_months.groupBy(*cohort_keys, "month_start")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("sales").cast(TOTAL_TYPE).alias("total_sales"),
        )
        .withColumn("last_month", F.max("month_start").over(Window.partitionBy("feed")))
    )
    measures = ["active_customers", "total_sales"]
    cohort_size = F.first("active_customers").over(
        Window.partitionBy(*cohort_keys).orderBy("month_start")
    )
    return fill_gaps(
        cohort_months,
        cohort_keys,
        "month_start",
        "month",
        measures,
        until=F.col("last_month"),
    ).select(
        *cohort_keys,
        months_apart("cohort_month", "month_start").alias("months_since"),
        cohort_size.alias("cohort_size"),
        *measures,
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
    )


def compute_rolling_active_customers(
    lines: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute exact distinct customers and sales per feed, daily and over the trailing ``window_days``.

    Each purchase starts an active interval that ends on expiry or at the customer's next purchase. The rolling
    count is a running sum of starts minus ends, which avoids exploding each purchase into one row per day.
    """
    next_purchase = F.lead("order_day").over(
        Window.partitionBy("feed", "customer_id").orderBy("order_day")
    )
    active_intervals = (
        purchases(lines)
        .groupBy("feed", "customer_id", day_of("order_date").alias("order_day"))
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn(
            "ends_on", F.least(next_purchase, F.date_add("order_day", window_days))
        )
    )
    events = active_intervals.unpivot(
        ["feed", "sales"], ["order_day", "ends_on"], "event", "day"
    )
    is_start = F.col("event") == "order_day"
    last_purchase = F.max(F.when(F.col("day_customers") > 0, F.col("order_day"))).over(
        Window.partitionBy("feed")
    )
    daily_df = (
        events.groupBy("feed", F.col("day").alias("order_day"))
        .agg(
            F.count_if(is_start).alias("day_customers"),
            sum_or_zero(F.when(is_start, F.col("sales")))
            .cast(TOTAL_TYPE)
            .alias("day_sales"),
            F.count_if(~is_start).alias("ended"),
        )
        .withColumn("last_day", last_purchase)
        .filter("order_day <= last_day")
    )
    feed_window = Window.partitionBy("feed").orderBy("order_day")
    return fill_gaps(
        daily_df, ["feed"], "order_day", "day", ["day_customers", "day_sales", "ended"]
    ).select(
        "feed",
        "order_day",
        "day_customers",
        "day_sales",
        F.sum(F.col("day_customers") - F.col("ended"))
        .over(feed_window)
        .alias(f"customers_{window_days}d"),
        F.sum("day_sales")
        .over(feed_window.rowsBetween(1 - window_days, 0))
        .alias(f"sales_{window_days}d"),
    )

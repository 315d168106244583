"""Anomaly detection for well-formed but implausible values and row volumes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import cumulative_histogram, exact_percentile
from tillhouse.plans.marts import TARGET_KEYS, actuals_beside_targets
from tillhouse.plans.order_lines import filter_lines


def find_target_coverage_issues(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the India month/category pairs that have no sales or do not have exactly one usable target."""
    problem_expr = """CASE
        WHEN target_rows = 0 THEN 'no_target'
        WHEN fact_rows = 0 THEN 'no_sales'
        WHEN target_rows > 1 THEN 'repeated_target'
        WHEN max_target IS NULL THEN 'null_target'
    END"""
    metrics = ("fact_rows", "target_rows", "actual_sales", "min_target", "max_target")
    flagged_df = actuals_beside_targets(fact, targets).selectExpr(
        *TARGET_KEYS, f"{problem_expr} AS problem", *metrics
    )
    return flagged_df.filter("problem IS NOT NULL")


def find_price_outliers(
    lines: DataFrame, factor: int = 10, min_lines: int = 10
) -> DataFrame:
    """Return the order lines priced more than ``factor`` times above or below their product's median price.

    Products with fewer than ``min_lines`` priced lines are skipped because their median is unreliable.
    """
    is_priced = "product_id IS NOT NULL AND unit_price > 0"
    prices = filter_lines(lines, is_priced, "product_id", "unit_price")
    medians = (
        cumulative_histogram(prices, ["product_id"], "unit_price")
        .filter(F.col("group_rows") >= min_lines)
        .groupBy("product_id")
        .agg(exact_percentile("unit_price", 50).alias("median_price"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    priced_df = filter_lines(
        lines,
        is_priced,
        "order_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
    )
    flagged_df = skew_aware_join(priced_df, medians, ["product_id"]).withColumn(
        "direction", direction
    )
    return flagged_df.filter("direction IS NOT NULL")


def detect_volume_anomalies(
    lines: DataFrame, weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Compare each feed's daily line count with the mean for the same weekday over the previous ``weeks`` weeks.

    A day is flagged as a ``spike`` or ``drop`` if it is more than ``factor`` times above or below that baseline.
    Days with no lines are included, since an outage is the most important drop to detect.
    """
    dated_df = filter_lines(lines, "order_date IS NOT NULL", "feed", "order_date")
    counts = dated_df.groupBy("feed", day_of("order_date").alias("order_day")).agg(
        F.count("*").alias("line_count")
    )
    feed_window = Window.partitionBy("feed").orderBy("order_day")
    count = F.col("line_count")
    baseline = F.col("baseline")
    status = (
        F.when(count > baseline * factor, "spike")
        .when(count * factor < baseline, "drop")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        fill_gaps(counts, ["feed"], "order_day", "day", ["line_count"])
        .withColumn(
            "baseline",
            sum(
                F.lag(count, 7 * week).over(feed_window) for week in range(1, weeks + 1)
            )
            / weeks,
        )
        .withColumn("verdict", status)
    )

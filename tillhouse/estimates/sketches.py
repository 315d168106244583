"""Approximate aggregations using bounded-size sketches, which are built per task and are cheap to merge."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_and_month
from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.operators.ordering import cumulative_histogram, exact_percentile
from tillhouse.plans.order_lines import AMOUNT_TYPE, RETAIL_REGIONS, filter_lines
from tillhouse.runtime import checkpoint_dataframe

SKETCH_TABLE = "monthly_distinct_sketches"
PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2^15 registers give a 32 KB sketch with a standard error of 0.6%.
_REGISTER_BITS = 15
# Spark's quantile sketch stores doubles, which preserve four decimal places only below this limit.
_DOUBLE_PRECISION_LIMIT = 10**11


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return the exact line count and HyperLogLog sketches of customers and orders per feed and month."""

    def build_sketch(col_name: str) -> Column:
        # Hash the ids first: sketches ignore empty strings, which are valid ids here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _REGISTER_BITS
        )

    return (
        filter_lines(
            lines,
            "order_date IS NOT NULL",
            "feed",
            "order_date",
            "customer_id",
            "order_id",
        )
        .withColumns(year_and_month("order_date"))
        .groupBy("feed", "year", "month")
        .agg(
            F.count("*").alias("line_count"),
            build_sketch("customer_id").alias("customers"),
            build_sketch("order_id").alias("orders"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers and orders per month, per year and overall."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("feed", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_count"),
        )
    )


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate line amount percentiles per feed and category, with relative rank error at most 1 / ``accuracy``.

    Each result is an actual line amount. Groups with amounts too large for the sketch fall back to exact percentiles.
    """
    group_cols = ["feed", "category"]
    amounts = filter_lines(
        lines, "sales_amount IS NOT NULL", *group_cols, "sales_amount"
    )
    fractions = [percent / 100 for percent in percentiles]
    estimates = F.percentile_approx(
        F.col("sales_amount").cast("double"), fractions, accuracy
    )
    approx_df = checkpoint_dataframe(
        amounts.groupBy(*group_cols).agg(
            F.count("*").alias("line_count"), estimates.alias("amounts")
        )
    )
    within_limit = F.forall(
        "amounts", lambda amount: F.abs(amount) < _DOUBLE_PRECISION_LIMIT
    )
    result_df = approx_df.filter(within_limit).withColumn(
        "amounts", F.col("amounts").cast(f"array<{AMOUNT_TYPE}>")
    )
    if not approx_df.filter(~within_limit).isEmpty():
        fallback_amounts = join_null_safe(
            amounts, approx_df.filter(~within_limit), group_cols, "left_semi"
        )
        exact_values = F.array(
            *(exact_percentile("sales_amount", percent) for percent in percentiles)
        )
        histogram = cumulative_histogram(fallback_amounts, group_cols, "sales_amount")
        exact_df = histogram.groupBy(*group_cols).agg(
            F.sum("value_rows").alias("line_count"), exact_values.alias("amounts")
        )
        result_df = result_df.unionByName(exact_df)
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    ).alias("percentile", "amount")
    return result_df.select(*group_cols, "line_count", by_percentile).select(
        *group_cols, "percentile", "line_count", "amount"
    )


def find_frequent_products(lines: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return the products on at least 1 / ``inverse_support`` of their feed's lines, with their line counts.

    The first pass finds candidates using a fixed number of counters, with no false negatives regardless
    of row order. The second counts only the candidates, so neither pass keeps a count for every product.
    """
    product_lines = lines.filter("product_id IS NOT NULL").select("feed", "product_id")
    num_counters = 2 * inverse_support
    candidates = union_all(
        product_lines.filter(F.col("feed") == region)
        .freqItems(["product_id"], support=1 / num_counters)
        .select(
            F.lit(region).alias("feed"),
            F.explode("product_id_freqItems").alias("product_id"),
        )
        for region in RETAIL_REGIONS
    )
    return (
        product_lines.join(
            F.broadcast(candidates.withColumn("candidate", F.col("product_id"))),
            ["feed", "product_id"],
            "left",
        )
        .groupBy("feed", F.col("candidate").alias("product_id"))
        .agg(F.count("*").alias("estimated_lines"))
        .withColumn(
            "feed_lines", F.sum("estimated_lines").over(Window.partitionBy("feed"))
        )
        .filter(
            f"product_id IS NOT NULL AND estimated_lines * {inverse_support} >= feed_lines"
        )
    )

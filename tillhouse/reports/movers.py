"""Identify the segments that drive a feed's sales growth or decline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import months_apart
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.plans.order_lines import TOTAL_TYPE, filter_lines
from tillhouse.runtime import checkpoint_dataframe

# Dimension combinations used to segment sales.
BREAKDOWNS = (
    ("country",),
    ("state",),
    ("category",),
    ("sub_category",),
    ("product_id",),
    ("customer_id",),
    ("state", "category"),
    ("country", "product_id"),
)


def find_top_movers(
    lines: DataFrame, breakdowns: Sequence[Sequence[str]] = BREAKDOWNS, top_n: int = 10
) -> DataFrame:
    """Return each feed's ``top_n`` outperforming and underperforming segments over its last twelve months.

    ``excess_sales`` is a segment's current sales minus its prior twelve-month sales scaled by the feed's growth
    factor, so a segment growing at the feed's rate has no excess regardless of size. Segments from different
    breakdowns overlap, so their excess sales are not additive.
    """
    segments = checkpoint_dataframe(
        _aggregate_two_years_by_segment(lines, [("feed",), *breakdowns])
    )
    current = F.col("current_sales")
    prior = F.col("prior_sales")
    excess = F.col("excess_sales")
    feed_growth = segments.filter("breakdown = 'feed' AND prior_sales > 0").select(
        "feed", safe_divide(current, prior).alias("feed_factor")
    )
    # Filtering on rank directly after this window lets each task shuffle only its local top N rows.
    rank_window = Window.partitionBy("feed", "direction").orderBy(
        F.abs(excess).desc(), "breakdown", "segment"
    )
    return (
        segments.join(F.broadcast(feed_growth), "feed")
        .withColumn("excess_sales", current - prior * F.col("feed_factor"))
        .filter(F.abs(excess) >= 1)
        .withColumn("direction", F.when(excess > 0, "ahead").otherwise("behind"))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select(
            "feed",
            "direction",
            "mover_rank",
            "breakdown",
            "segment",
            prior,
            current,
            excess,
        )
    )


def _aggregate_two_years_by_segment(
    lines: DataFrame, breakdowns: Sequence[Sequence[str]]
) -> DataFrame:
    """Sum prior and current sales for all breakdowns in one scan. Each breakdown excludes lines with a null key."""
    dimension_cols = dict.fromkeys(
        name for breakdown in breakdowns for name in breakdown
    )
    last_order_by_feed = lines.groupBy("feed").agg(
        F.max("order_date").alias("last_order")
    )
    age_months = months_apart("order_date", "last_order")
    amount = F.col("sales_amount")
    return (
        filter_lines(
            lines,
            "sales_amount IS NOT NULL",
            *dimension_cols,
            "order_date",
            "sales_amount"
        )
        .join(F.broadcast(last_order_by_feed), "feed")
        .filter(age_months < 24)
        .withColumn("is_current", age_months < 12)
        .select(
            "feed",
            "is_current",
            amount,
            F.inline(F.array(*map(_segment_struct, breakdowns))),
        )
        .filter("segment IS NOT NULL")
        .groupBy("feed", "breakdown", "segment")
        .agg(
            sum_or_zero(F.when(~F.col("is_current"), amount))
            .cast(TOTAL_TYPE)
            .alias("prior_sales"),
            sum_or_zero(F.when(F.col("is_current"), amount))
            .cast(TOTAL_TYPE)
            .alias("current_sales"),
        )
    )


def _segment_struct(breakdown: Sequence[str]) -> Column:
    label = F.expr(" || ' / ' || ".join(breakdown))
    return F.struct(
        F.lit(" / ".join(breakdown)).alias("breakdown"), label.alias("segment")
    )

"""Data drift detection between newly delivered records and the existing feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.sources.csv_files import parse_records
from tillhouse.sources.feeds import DELIVERIES, Delivery, InputTable

_COLUMN_KEY = ["table_name", "column_name"]


def compute_delivery_drift(read_table: Callable[[InputTable], DataFrame]) -> DataFrame:
    """Compare each column of the well-formed delivered records with the same column of its feed.

    ``unseen_share`` is the fraction of delivered values absent from the feed; these are expected for IDs and dates
    but not for categories. A value's shape is its format pattern, with 9 for each run of digits and A for each run
    of words, so ``1,646.00`` becomes ``9,9.9``. ``shape_distance`` is the total variation distance between the two
    pattern distributions, and ``new_shape`` is the most frequent pattern absent from the feed.
    """
    known = F.col("known")
    delivered = F.col("delivered")
    pattern = F.col("shape")
    pattern_counts = checkpoint_dataframe(
        union_all(_value_counts(read_table, delivery) for delivery in DELIVERIES)
        .groupBy(*_COLUMN_KEY, _format_pattern(F.col("value")).alias("shape"))
        .agg(
            F.sum(known).alias("known"),
            F.sum(delivered).alias("delivered"),
            sum_or_zero(F.when((known == 0) & F.isnotnull("value"), delivered)).alias(
                "unseen"
            ),
        )
    )
    column_totals = pattern_counts.groupBy(*_COLUMN_KEY).agg(
        F.sum(known).alias("known_rows"), F.sum(delivered).alias("delivered_rows")
    )
    known_rows = F.col("known_rows")
    delivered_rows = F.col("delivered_rows")
    return (
        pattern_counts.join(F.broadcast(column_totals), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY, known_rows, delivered_rows)
        .agg(
            safe_divide(sum_or_zero(F.when(pattern.isNull(), known)), known_rows).alias(
                "known_null_share"
            ),
            safe_divide(
                sum_or_zero(F.when(pattern.isNull(), delivered)), delivered_rows
            ).alias("delivered_null_share"),
            safe_divide(F.sum("unseen"), delivered_rows).alias("unseen_share"),
            (
                F.sum(
                    F.abs(
                        safe_divide(known, known_rows)
                        - safe_divide(delivered, delivered_rows)
                    )
                )
                / 2
            ).alias("shape_distance"),
            most_frequent(F.when(known == 0, pattern), delivered).alias("new_shape"),
        )
    )


def _value_counts(
    read_table: Callable[[InputTable], DataFrame], delivery: Delivery
) -> DataFrame:
    feed = delivery.feed
    new_df = parse_records(read_table(delivery), feed.columns).filter("fault IS NULL")
    combined_df = (
        read_table(feed)
        .selectExpr("*", "false AS is_new")
        .union(new_df.selectExpr(*feed.columns, "true"))
    )
    return (
        combined_df.unpivot("is_new", feed.columns, "column_name", "value")
        .groupBy(F.lit(feed.name).alias("table_name"), "column_name", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("known"),
            F.count_if("is_new").alias("delivered"),
        )
    )


def _format_pattern(value: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(value, r"\p{L}(?:[\p{L} ]*\p{L})?", "A"), "[0-9]+", "9"
    )

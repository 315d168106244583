"""Column profiling for the source feeds before type conversion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.plans.raw import RawTable


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every string column for nulls, blanks, padding, exact cardinality and the most frequent value.

    Each table is scanned once to compute value counts, and all metrics are derived from those counts.
    """
    value, row_count = F.col("value"), F.col("rows")
    is_blank = F.trim(value) == ""
    is_padded = ~is_blank & (F.trim(value) != value)
    counts = union_all(_value_counts(name, df) for name, df in tables.items())
    return counts.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(F.when(value.isNull(), row_count)).alias("null_count"),
        sum_or_zero(F.when(is_blank, row_count)).alias("blank_count"),
        sum_or_zero(F.when(is_padded, row_count)).alias("padded_count"),
        F.count(value).alias("distinct_count"),
        # collect_set makes Spark keep one aggregation buffer per column instead of sorting all values by column.
        F.array_max(F.collect_set(F.length(value))).alias("max_length"),
        most_frequent(value, row_count).alias("top_value"),
        F.max(F.when(value.isNull(), 0).otherwise(row_count)).alias("top_count"),
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and value, adding a zero count per column so that empty tables are still reported."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    indexed_df = (
        df.select(F.posexplode(F.array(*string_columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    counts = indexed_df.select(
        F.get(F.lit(string_columns), F.col("place")).alias("column_name"),
        "value",
        "count",
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(string_columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        union_all([counts, zero_counts])
        .withColumnRenamed("count", "rows")
        .withColumn("table_name", F.lit(table_name))
    )


def find_failed_conversions(table: RawTable, staged_df: DataFrame) -> DataFrame:
    """Return each source value that the table's non-strict conversions turn into null, with its row count."""
    lenient_columns = [
        name for name, conversion in table.conversions.items() if not conversion.strict
    ]
    failed_df = staged_df.select(
        *(
            F.when(table.loses(name), F.col(name)).alias(name)
            for name in lenient_columns
        )
    )
    return (
        failed_df.unpivot([], lenient_columns, "column_name", "source_text")
        .filter("source_text IS NOT NULL")
        .groupBy(
            F.lit(table.feed.name).alias("table_name"), "column_name", "source_text"
        )
        .agg(F.count("*").alias("row_count"))
    )

"""Check that each USA row ID uniquely identifies an order line, as the change log assumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.usa_changes import LINE_VALUES
from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import written


def find_row_id_issues(usa_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Find row IDs that don't identify exactly one row with unique content.

    ``problem`` is the first match among ``null_id``, ``shared_id`` (one ID for different lines), ``several_ids``
    (the same line under ``other_ids`` other IDs) and ``repeated_row``. A change replaces exactly the rows with
    its ID, so ``is_changed`` flags IDs where the change log collapses lines or misses a duplicate.
    Lines are compared by SHA-256 hash to reduce shuffle size.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct(*LINE_VALUES)), 256)).alias(
        "content"
    )
    line_counts = written(usa_orders.groupBy("row_id", content_hash).count())
    duplicate_content = (
        line_counts.groupBy("content")
        .agg((F.count("row_id") - 1).alias("other_ids"))
        .filter("other_ids > 0")
    )
    problem_expr = """CASE
        WHEN row_id IS NULL THEN 'null_id'
        WHEN distinct_lines > 1 THEN 'shared_id'
        WHEN other_ids > 0 THEN 'several_ids'
        WHEN row_count > 1 THEN 'repeated_row'
    END"""
    metric_columns = ("row_count", "distinct_lines", "other_ids")
    issues = (
        skew_aware_join(line_counts, duplicate_content, ["content"], "left")
        .groupBy("row_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_lines"),
            F.coalesce(F.max("other_ids"), F.lit(0)).alias("other_ids"),
        )
        .selectExpr("row_id", f"{problem_expr} AS problem", *metric_columns)
        .filter("problem IS NOT NULL")
    )
    changed_ids = changes.selectExpr("row_id", "true AS is_changed").distinct()
    return issues.join(changed_ids, "row_id", "left").fillna(False, "is_changed")

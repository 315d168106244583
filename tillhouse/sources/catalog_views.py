"""Catalog views over a set of Parquet folders. View replacement is atomic, so readers never see a partial update."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField


def create_or_replace_view(
    spark: SparkSession,
    view_name: str,
    location: str,
    paths: Sequence[str],
    columns: Sequence[StructField],
) -> None:
    """Create or replace the schema-qualified view ``view_name`` over ``paths``, relative to ``location``."""
    if paths:
        # Schema merging opens every file, so enable it only across separate writes, where schemas can differ.
        merge_schema = len({path.partition("/")[0] for path in paths}) > 1
        source = f"parquet.`{location}/{{{','.join(paths)}}}` WITH (recursiveFileLookup true, mergeSchema {merge_schema})"
        select_sql = (
            f"SELECT {', '.join(column.name for column in columns)} FROM {source}"
        )
    else:
        null_columns = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in columns
        )
        select_sql = f"SELECT {', '.join(null_columns)} LIMIT 0"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {view_name.rpartition('.')[0]}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} COMMENT {location!r} AS {select_sql}"
    )


def get_view_location(spark: SparkSession, view_name: str) -> str | None:
    """Return the data location of a view created by ``create_or_replace_view``, or None if it does not exist."""
    return (
        spark.catalog.getTable(view_name).description
        if spark.catalog.tableExists(view_name)
        else None
    )

"""Checks that make a lenient type conversion strict."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_failed_conversion(converted: Column, source: Column) -> Column:
    """Return whether a conversion produced null from a non-null value."""
    return source.isNotNull() & converted.isNull()


def require_conversion(converted: Column, source: Column, label: str) -> Column:
    """Return ``converted``, or fail the job with the offending value if conversion failed. Null inputs stay null."""
    message = F.concat(
        F.lit(f"unreadable {label}: '"), source.cast("string"), F.lit("'")
    )
    return F.coalesce(converted, F.when(source.isNotNull(), F.raise_error(message)))

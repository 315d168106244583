"""Aggregates that select one value per group. Unlike windows, they allow partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null ``value`` with the highest ``count``. Ties go to the lowest value."""
    sort_key = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def min_struct_nulls_last(*columns: str) -> Column:
    """Return a struct containing ``columns`` from the first row when sorted by them, nulls last."""
    sort_keys = [
        expr for name in columns for expr in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    return F.min(F.struct(*sort_keys))

"""Functional dependency checks for denormalized attributes that should have one value per key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.operators.joins import union_all
from tillhouse.operators.spreading import spread
from tillhouse.sources import feeds

Dependencies = Mapping[feeds.Feed, Sequence[tuple[str, str]]]

# (key column, dependent column) pairs for each feed. The dependent column should have one value per key.
DEPENDENCIES: Dependencies = {
    feeds.INDIA_ORDERS: [
        ("order_id", "order_date"),
        ("order_id", "city"),
        ("city", "state"),
    ],
    feeds.INDIA_ORDER_DETAILS: [("sub_category", "category")],
    feeds.USA_ORDERS: [
        ("order_id", "customer_id"),
        ("order_id", "order_date"),
        ("postal_code", "state"),
        ("state", "region"),
        ("product_id", "category"),
        ("sub_category", "category"),
    ],
    feeds.UK_ORDERS: [
        ("invoice_no", "customer_id"),
        ("invoice_no", "country"),
        ("stock_code", "description"),
    ],
}


def find_attribute_conflicts(
    read_table: Callable[[feeds.Feed], DataFrame],
    dependencies: Dependencies = DEPENDENCIES,
) -> DataFrame:
    """Return keys with multiple values for an attribute, with the most frequent value and the conflicting row count.

    Values are compared without normalization, and nulls are ignored. Each feed is scanned once.
    The counts have a row for nearly every order, so they store a dependency index; only conflicts get the names.
    """
    names = [
        (feed.name, *pair) for feed, pairs in dependencies.items() for pair in pairs
    ]
    group_keys = ["dependency", "key_value"]
    row_count = F.col("count")
    values = union_all(
        _unpivot_dependencies(feed, read_table(feed), pairs, names)
        for feed, pairs in dependencies.items()
    )
    counts = values.groupBy(*group_keys, "value").count()
    conflicts = (
        # Repartition so that the sort for the most frequent value does not run in the few tasks that summed the counts.
        spread(counts, counts.columns)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("value_count"),
            most_frequent(F.col("value"), row_count).alias("usual_value"),
            F.sum(row_count).alias("row_count"),
            (F.sum(row_count) - F.max(row_count)).alias("conflicting_rows"),
        )
        .filter("value_count > 1")
    )
    lookups = zip(("table_name", "key_column", "value_column"), zip(*names))
    label_columns = (
        F.get(F.lit(list(labels)), F.col("dependency")).alias(alias)
        for alias, labels in lookups
    )
    return conflicts.select(*label_columns, *conflicts.drop("dependency").columns)


def _unpivot_dependencies(
    feed: feeds.Feed,
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    names: Sequence[tuple[str, str, str]],
) -> DataFrame:
    stack_args = (
        f"{names.index((feed.name, key, value))}, string({key}), string({value})"
        for key, value in pairs
    )
    return df.selectExpr(
        f"stack({len(pairs)}, {', '.join(stack_args)}) AS (dependency, key_value, value)"
    ).dropna()

"""Load the order lines into a star schema with stable surrogate keys.

A member's surrogate key is a hash of its natural key, so keys are computed per row and the fact table is
written without shuffle joins to the three dimensions. Rare hash collisions are resolved by rehashing,
and only the rehashed members need a lookup.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    never_broadcast,
    union_all,
)
from tillhouse.plans.order_lines import TOTAL_TYPE
from tillhouse.runtime import checkpoint_dataframe, map_concurrently
from tillhouse.sources.warehouse import CURATED, Table, Warehouse, with_load_time

LINE_TABLE = "star_order_line"

_MAX_ATTEMPTS = 32


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct ``natural_key``. Null is treated as a regular value."""

    name: str
    natural_key: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def hashed_key(self, key_bits: int, attempt: int = 0) -> Column:
        """Return the candidate surrogate key. ``xxhash64`` skips nulls, so null indicators are hashed too."""
        hash_inputs = (
            expr for name in self.natural_key for expr in (F.isnull(name), F.col(name))
        )
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(attempt), *hash_inputs), 64 - key_bits
        )

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(CURATED, f"star_{self.name}")


DIMENSIONS = (
    Dimension("product", ("feed", "product_id")),
    Dimension("customer", ("feed", "customer_id")),
    Dimension("place", ("country", "state", "city")),
)


def load_star_schema(
    lines: DataFrame, warehouse: Warehouse, key_bits: int = 53
) -> None:
    """Append new members to the three dimensions and overwrite the fact table.

    Dimensions are append-only, so the keys and fact table from an earlier load stay valid. Keys of
    up to 53 bits stay exact in dashboard tools that store every number as a double.
    """

    def load_and_get_rehashed(dimension: Dimension) -> DataFrame:
        table = dimension.table(warehouse)
        _add_members(lines, dimension, table, key_bits)
        return broadcast_if_small(
            table.rows().filter(F.col(dimension.key) != dimension.hashed_key(key_bits))
        )

    facts = lines
    for dimension, rehashed in zip(
        DIMENSIONS, map_concurrently(warehouse.spark, load_and_get_rehashed, DIMENSIONS)
    ):
        key = F.coalesce(dimension.key, dimension.hashed_key(key_bits))
        facts = join_null_safe(
            facts, rehashed, dimension.natural_key, "left"
        ).withColumn(dimension.key, key)
    natural_keys = {name for dimension in DIMENSIONS for name in dimension.natural_key}
    warehouse.store(CURATED, LINE_TABLE, facts.drop(*natural_keys))


def _add_members(
    lines: DataFrame, dimension: Dimension, table: Table, key_bits: int
) -> None:
    """Insert new members, rehashing on collision. Existing members take priority, then the lowest natural key."""
    pending = lines.select(*dimension.natural_key).distinct()
    table.create_if_absent(
        with_load_time(
            pending.withColumn(dimension.key, dimension.hashed_key(key_bits))
        ).schema
    )
    existing = never_broadcast(table.rows())
    pending = join_null_safe(pending, existing, dimension.natural_key, "left").filter(
        F.isnull(dimension.key)
    )
    key_window = Window.partitionBy(dimension.key).orderBy(
        "is_new", *dimension.natural_key
    )
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumns(
            {
                dimension.key: dimension.hashed_key(key_bits, attempt),
                "is_new": F.lit(True),
            }
        )
        combined = candidates.unionByName(
            table.rows().withColumn("is_new", F.lit(False))
        )
        ranked = checkpoint_dataframe(
            combined.withColumn("wins", F.row_number().over(key_window) == 1).filter(
                "is_new"
            )
        )
        table.append(with_load_time(ranked.filter("wins").drop("is_new", "wins")))
        pending = ranked.filter("NOT wins").drop("wins")
        if pending.isEmpty():
            return
    raise OverflowError(
        f"the {dimension.name} dimension has outgrown keys of {key_bits} bits"
    )


def compute_member_totals(warehouse: Warehouse) -> DataFrame:
    """Return the line count and total sales in the fact table for every member of every dimension."""
    lines = warehouse.table(CURATED, LINE_TABLE).read()

    def compute_dimension_totals(dimension: Dimension) -> DataFrame:
        totals = lines.groupBy(dimension.key).agg(
            F.count("*").alias("lines"), F.sum("sales_amount").alias("sales")
        )
        key_exprs = [*dimension.natural_key, "CAST(NULL AS STRING)"][:3]
        return (
            dimension.table(warehouse)
            .read()
            .join(never_broadcast(totals), dimension.key, "left")
            .selectExpr(
                f"'{dimension.name}' AS dimension",
                *(
                    f"{expr} AS key_{index}"
                    for index, expr in enumerate(key_exprs, start=1)
                ),
                f"{dimension.key} AS member_key",
                "coalesce(lines, 0) AS line_count",
                f"CAST(sales AS {TOTAL_TYPE}) AS total_sales",
            )
        )

    return union_all(map(compute_dimension_totals, DIMENSIONS))

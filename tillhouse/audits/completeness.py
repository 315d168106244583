"""Completeness checks that detect missing orders from gaps in each feed's order numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.text import serial_number
from tillhouse.operators.ordering import SortedGroups, lead


def find_order_number_gaps(orders: DataFrame) -> DataFrame:
    """Return each gap in a feed's order number sequence, with the order dates before and after it.

    ``orders`` must have ``feed``, ``order_id`` and ``order_date`` columns and may have multiple rows per order.
    Each feed has one sequence regardless of ID prefix: UK sales, returns and adjustments share the same one.
    """
    order_numbers = (
        orders.groupBy("feed", serial_number(F.col("order_id")).alias("number"))
        .agg(F.min(day_of("order_date")).alias("day"))
        .filter("number IS NOT NULL")
    )
    sequenced = SortedGroups.of(order_numbers, ["feed"], ["number"]).with_columns(
        next=lead(F.struct("number", "day"))
    )
    return sequenced.rows.filter("next.number > number + 1").selectExpr(
        "feed",
        "number + 1 AS first_missing",
        "next.number - 1 AS last_missing",
        "next.number - number - 1 AS missing_orders",
        "day AS day_before",
        "next.day AS day_after",
    )

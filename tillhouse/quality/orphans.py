"""Recovery of orphaned India order lines, which have no header and are excluded from the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import serial_number
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.ordering import SortedGroups, running_max
from tillhouse.plans.order_lines import (
    TOTAL_TYPE,
    select_first_headers,
    parse_india_amounts,
)
from tillhouse.runtime import checkpoint_dataframe, written


def recover_orphans(
    india_orders: DataFrame, india_order_details: DataFrame
) -> DataFrame:
    """Match each order that has lines but no header to a header that can supply its date.

    ``matched_by`` is ``spelling`` when a header has the same id ignoring case and surrounding spaces; this
    match also supplies the state and city. Order numbers are sequential, so the fallback is ``number``, which
    estimates the date from the nearest dated header numbered at or below the order. If neither matches,
    it is ``nothing``.
    """
    headers = written(select_first_headers(india_orders))
    orphans = (
        parse_india_amounts(india_order_details.filter("order_id IS NOT NULL"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sales_amount").cast(TOTAL_TYPE).alias("total_sales"),
        )
        .join(headers, "order_id", "left_anti")
    )
    normalized_id = F.upper(F.trim("order_id"))
    header_lookup = headers.groupBy(normalized_id.alias("plain_id")).agg(
        F.min(F.struct(*headers.columns)).alias("twin")
    )
    with_preceding_header = _join_preceding_header(
        checkpoint_dataframe(orphans), headers
    ).withColumn("plain_id", normalized_id)
    matched_by = (
        F.when(F.isnotnull("twin"), "spelling")
        .when(F.isnotnull("before"), "number")
        .otherwise("nothing")
    )
    return skew_aware_join(
        with_preceding_header, header_lookup, ["plain_id"], "left"
    ).select(
        *orphans.columns,
        matched_by.alias("matched_by"),
        F.coalesce("twin.order_id", "before.order_id").alias("header_id"),
        F.nvl2("twin", "twin.order_date", "before.order_date").alias("order_date"),
        "twin.state",
        "twin.city",
    )


def _join_preceding_header(orphans: DataFrame, headers: DataFrame) -> DataFrame:
    """As-of join orphans to headers on order number by sorting their union and forward-filling the headers."""
    combined = union_all(
        [orphans, headers.select("order_id", "order_date").dropna()]
    ).withColumns(
        {
            "number": serial_number(F.col("order_id")),
            "is_orphan": F.isnull("order_date"),
        }
    )
    eligible_rows = combined.withColumn("has_number", F.isnotnull("number")).filter(
        "has_number OR is_orphan"
    )
    header = F.when(~F.col("is_orphan"), F.struct("number", "order_id", "order_date"))
    sorted_groups = SortedGroups.of(
        eligible_rows, ["has_number"], ["number", "is_orphan", "order_id"]
    )
    return sorted_groups.with_columns(before=running_max(header)).rows.filter(
        "is_orphan"
    )

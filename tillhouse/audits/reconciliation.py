"""Trace where rows and revenue are dropped, duplicated or deduplicated between the feeds and the fact table.

India headers and lines are pre-aggregated and their counts multiplied, so these audits measure
join fan-out without materializing it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.differences import keyed_differences
from tillhouse.operators.joins import union_all
from tillhouse.operators.repeats import aggregate_by_keys
from tillhouse.plans import fact, marts, raw
from tillhouse.plans.fact import FACT_COLUMNS, HEADER_COLUMNS, RawOrders
from tillhouse.plans.order_lines import TOTAL_TYPE, exact_sales_amount
from tillhouse.runtime import map_concurrently, written
from tillhouse.sources.feeds import Feed

STAGES = ("source", "typed", "joined", "merged")


def find_india_join_issues(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Find India orders in the source feeds that don't have exactly one header and at least one line."""
    header_counts = (
        headers.groupBy(*headers.columns)
        .agg(F.count("*").alias("copies"))
        .select("order_id", "copies")
    )
    order_counts = (
        union_all([header_counts, details.selectExpr("order_id", "1 AS line")])
        .groupBy("order_id")
        .agg(
            sum_or_zero("copies").alias("header_rows"),
            F.count("copies").alias("distinct_headers"),
            F.count("line").alias("line_rows"),
        )
    )
    problem_expr = """CASE
        WHEN order_id IS NULL THEN 'null_id'
        WHEN header_rows = 0 THEN 'no_header'
        WHEN line_rows = 0 THEN 'no_lines'
        WHEN distinct_headers > 1 THEN 'conflicting_headers'
        WHEN header_rows > 1 THEN 'repeated_header'
    END"""
    return order_counts.selectExpr(
        "order_id",
        f"{problem_expr} AS problem",
        "header_rows",
        "distinct_headers",
        "line_rows",
        "if(order_id IS NULL, 0, header_rows * line_rows) AS joined_rows",
    ).filter("problem IS NOT NULL")


def find_merged_lines(orders: RawOrders) -> DataFrame:
    """Find fact rows with duplicate source lines, with the line count and the sales removed by deduplication."""
    header_counts = orders.india_headers.groupBy(*HEADER_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    regional_lines = [
        fact.conform_india(
            fact.join_india_order_lines(header_counts, orders.india_details), "copies"
        ),
        fact.conform_usa(orders.usa, "1L AS copies"),
        fact.conform_uk(orders.uk, "1L AS copies"),
    ]
    duplicates = (
        union_all(regional_lines)
        .groupBy(*FACT_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    return duplicates.withColumn("removed_sales", F.expr("sales_amount * (copies - 1)"))


def compute_rounding_impact(
    read_staged: Callable[[Feed], DataFrame], money_scale: int = 2
) -> DataFrame:
    """Find products whose sales or rank would change if amounts kept ``money_scale`` decimals instead of zero."""

    def rank_products(scale: int) -> DataFrame:
        orders = RawOrders.read(
            lambda table: table.typed(read_staged(table.feed), scale)
        ).checked()
        materialized_orders = orders._replace(
            usa=written(orders.usa, "zstd"), uk=written(orders.uk, "zstd")
        )
        products = marts.top_products_by_revenue(
            fact.global_sales_order(materialized_orders, stored=True)
        )
        total_sales = F.col("total_sales").cast(f"decimal(38,{money_scale})")
        return products.select(*marts.PRODUCT_KEYS, total_sales, "product_rank")

    rounded_df, exact_df = map_concurrently(
        read_staged(raw.UK_SALES.feed).sparkSession, rank_products, (0, money_scale)
    )
    return keyed_differences(rounded_df, exact_df, marts.PRODUCT_KEYS).drop("change")


def sales_by_stage(read_staged: Callable[[Feed], DataFrame]) -> DataFrame:
    """Compute each region's row count and sales at four stages, with the change from the previous stage.

    ``source`` has amounts with four decimals, ``typed`` has them rounded as in the raw layer, ``joined``
    follows India's header join, and ``merged`` has the region's deduplicated fact rows.
    """

    def read_typed(table: raw.RawTable, region: str) -> DataFrame:
        return table.typed(
            read_staged(table.feed).withColumn("exact", exact_sales_amount(region))
        )

    headers = raw.INDIA_ORDERS.typed(read_staged(raw.INDIA_ORDERS.feed))
    contributions = {
        "india": _india_order_contributions(
            headers, read_typed(raw.INDIA_ORDER_DETAILS, "india")
        ),
        "usa": _line_contributions(
            fact.conform_usa(read_typed(raw.USA_SALES, "usa"), "exact")
        ),
        "uk": _line_contributions(
            fact.conform_uk(read_typed(raw.UK_SALES, "uk"), "exact")
        ),
    }
    stage_totals = union_all(
        _stage_totals(region, df) for region, df in contributions.items()
    )
    stage_window = Window.partitionBy("feed").orderBy("step")

    def diff_from_previous(name: str) -> Column:
        return F.col(name) - F.lag(name).over(stage_window)

    deltas = {
        "row_change": diff_from_previous("row_count"),
        "sales_change": diff_from_previous("total_sales").cast(TOTAL_TYPE),
    }
    return stage_totals.withColumns(deltas).drop("step")


def _line_contributions(lines: DataFrame) -> DataFrame:
    """Compute each distinct line's contribution to the stage totals, assuming a single header.

    Duplicates are rare, so map-side aggregation would only make each task buffer all of its input lines.
    """
    group_keys = [name for name in lines.columns if name != "exact"]
    return aggregate_by_keys(
        lines,
        group_keys,
        F.count("*").alias("lines"),
        F.sum("exact").alias("exact_sales"),
    ).selectExpr(
        "order_id",
        "lines",
        "exact_sales",
        "sales_amount * lines AS rounded_sales",
        "1L AS distinct_lines",
        "sales_amount AS distinct_sales",
        "1L AS headers",
        "1L AS distinct_headers",
    )


def _india_order_contributions(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Compute each India order's contribution to the stage totals, using its actual header counts."""
    lines = _line_contributions(
        details.withColumnRenamed("amount", "sales_amount")
    ).drop("headers", "distinct_headers")
    header_counts = (
        headers.groupBy(*HEADER_COLUMNS)
        .count()
        .selectExpr(
            "order_id",
            "nvl2(order_id, count, 0) AS headers",
            "nvl2(order_id, 1L, 0) AS distinct_headers",
        )
    )
    combined_df = union_all([lines, header_counts])
    return combined_df.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in combined_df.columns if name != "order_id")
    )


def _stage_totals(region: str, contributions: DataFrame) -> DataFrame:
    row_count_exprs = (
        "lines",
        "lines",
        "lines * headers",
        "distinct_lines * distinct_headers",
    )
    sales_exprs = (
        "exact_sales",
        "rounded_sales",
        "rounded_sales * headers",
        "distinct_sales * distinct_headers",
    )
    stage_structs = (
        F.struct(
            F.lit(stage).alias("stage"),
            sum_or_zero(F.expr(row_count_expr)).alias("row_count"),
            sum_or_zero(F.expr(sales_expr)).cast(TOTAL_TYPE).alias("total_sales"),
        )
        for stage, row_count_expr, sales_expr in zip(
            STAGES, row_count_exprs, sales_exprs, strict=True
        )
    )
    exploded_df = contributions.agg(F.array(*stage_structs).alias("stages")).select(
        F.posexplode("stages").alias("step", "totals")
    )
    return exploded_df.select(F.lit(region).alias("feed"), "step", "totals.*")

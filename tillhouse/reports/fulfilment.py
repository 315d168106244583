"""Discount profitability and order fulfilment reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.ordering import exact_percentile
from tillhouse.plans.order_lines import TOTAL_TYPE, exact_sales_amount, filter_lines
from tillhouse.runtime import checkpoint_dataframe


def compute_discount_profitability(lines: DataFrame) -> DataFrame:
    """Compute total and loss-making line counts and profit margin per sub-category and discount."""
    keys = ["category", "sub_category", "discount"]
    valid_df = filter_lines(
        lines,
        "sales_amount IS NOT NULL AND profit IS NOT NULL",
        *keys,
        "sales_amount",
        "profit",
    )
    totals_df = valid_df.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
        F.sum("sales_amount").cast(TOTAL_TYPE).alias("total_sales"),
        F.sum("profit").cast(TOTAL_TYPE).alias("total_profit"),
    )
    margin = safe_divide(F.col("total_profit"), F.col("total_sales"))
    return totals_df.withColumn("profit_margin", F.coalesce(margin, F.lit(0.0)))


def compute_shipping_times(usa_orders: DataFrame) -> DataFrame:
    """Compute order-to-ship lead time in days per region and ship mode, with an exact median and 95th percentile.

    Shipped lines are invalid if the order date is null or after the ship date. Window functions run on a
    histogram with one row per distinct lead time.
    """
    keys = ["region", "ship_mode"]
    lead_time = F.when(
        F.col("order_date") <= F.col("ship_date"), F.datediff("ship_date", "order_date")
    )
    histogram = usa_orders.groupBy(
        *keys, F.isnull("ship_date").alias("is_unshipped"), lead_time.alias("days")
    ).count()
    line_count = F.col("count")
    days = F.col("days")
    is_unshipped = F.col("is_unshipped")
    shipped_count = F.when(days.isNotNull(), line_count)
    window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "rows_so_far": F.sum(shipped_count).over(window.orderBy(days)),
            "group_rows": F.sum(shipped_count).over(window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        sum_or_zero(F.when(is_unshipped, line_count)).alias("unshipped_lines"),
        sum_or_zero(F.when(~is_unshipped & days.isNull(), line_count)).alias(
            "invalid_lines"
        ),
        sum_or_zero(shipped_count).alias("shipped_lines"),
        safe_divide(F.sum(days * line_count), F.sum(shipped_count)).alias("mean_days"),
        exact_percentile("days", 50).alias("median_days"),
        exact_percentile("days", 95).alias("p95_days"),
        F.max(days).alias("max_days"),
    )


def compute_order_milestones(usa_orders: DataFrame) -> DataFrame:
    """Return one row per order with its order, first shipment and completion dates, and its open lines and sales.

    ``status`` is ``open``, ``partly_shipped`` or ``complete``. ``shipments`` counts distinct ship dates.
    """
    line_count = F.col("lines")
    is_open = F.isnull("ship_date")
    orders = (
        usa_orders.filter("order_id IS NOT NULL")
        .groupBy("order_id", "ship_date")
        .agg(
            F.count("*").alias("lines"),
            F.min("order_date").alias("order_date"),
            F.sum(exact_sales_amount("usa")).alias("sales"),
        )
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("ordered_on"),
            F.min("ship_date").alias("first_shipped_on"),
            F.when(~F.bool_or(is_open), F.max("ship_date")).alias("completed_on"),
            F.count("ship_date").alias("shipments"),
            F.sum(line_count).alias("line_count"),
            sum_or_zero(F.when(is_open, line_count)).alias("open_lines"),
            sum_or_zero(F.when(is_open, F.col("sales")))
            .cast(TOTAL_TYPE)
            .alias("open_sales"),
        )
    )
    status = "CASE WHEN open_lines = 0 THEN 'complete' WHEN shipments > 0 THEN 'partly_shipped' ELSE 'open' END"
    return orders.selectExpr(
        "*",
        f"{status} AS status",
        "datediff(completed_on, ordered_on) AS days_to_complete",
    )


def compute_open_line_backlog(usa_orders: DataFrame) -> DataFrame:
    """Count ordered, shipped and open lines per region for every day from the first order date to the last.

    The backlog is a running sum of ordered minus shipped lines, which avoids generating a row per line per open day.
    """
    intervals = checkpoint_dataframe(
        usa_orders.filter(
            "order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date)"
        )
        .groupBy("region", "order_date", "ship_date")
        .count()
    )
    first_day, last_day = (
        intervals.select(agg_fn("order_date")).scalar() for agg_fn in (F.min, F.max)
    )
    line_count = F.col("count")
    zero = F.lit(0).cast("bigint")
    events = F.array(
        _backlog_event(F.col("first_day"), zero, zero),
        _backlog_event(F.col("order_date"), line_count, zero),
        _backlog_event(F.col("ship_date"), zero, line_count),
    )
    count_cols = ["ordered_lines", "shipped_lines"]
    daily_df = (
        intervals.select("*", first_day.alias("first_day"), last_day.alias("last_day"))
        .select("region", "last_day", F.inline(events))
        .filter("backlog_day <= last_day")
        .groupBy("region", "backlog_day", "last_day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    cumulative_window = Window.partitionBy("region").orderBy("backlog_day")
    open_lines = F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(
        cumulative_window
    )
    filled_df = fill_gaps(
        daily_df, ["region"], "backlog_day", "day", count_cols, until=F.col("last_day")
    )
    return filled_df.select(
        "region", "backlog_day", *count_cols, open_lines.alias("open_lines")
    )


def _backlog_event(day: Column, ordered: Column, shipped: Column) -> Column:
    return F.struct(
        day.alias("backlog_day"),
        ordered.alias("ordered_lines"),
        shipped.alias("shipped_lines"),
    )

"""Streaming jobs that maintain aggregate tables. Late-arriving lines update their event-time period, with no cutoff."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import hour_of, year_and_month
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.incremental.mart_updates import MONTHLY_SALES_TREND, build_mart
from tillhouse.incremental.months import (
    MONTH_COLUMNS,
    collect_months,
    read_months,
    with_month,
)
from tillhouse.operators.joins import (
    find_missing_keys,
    key_filter,
    skew_aware_join,
    union_all,
)
from tillhouse.operators.repeats import deduplicate_rows
from tillhouse.plans import marts, order_lines
from tillhouse.plans.fact import (
    FACT_TABLE,
    RawOrders,
    conform_india,
    join_india_order_lines,
    deduplicate_headers,
)
from tillhouse.plans.marts import TARGET_KEYS
from tillhouse.plans.order_lines import TOTAL_TYPE
from tillhouse.runtime import temporary_scratch, written
from tillhouse.sources.feeds import Feed
from tillhouse.sources.warehouse import CURATED, TRANSFORMED, with_load_time
from tillhouse.streaming.loads import load_fact
from tillhouse.streaming.sinks import MicroBatch, StreamRunner, create_empty_table

MONTHLY_TABLE = MONTHLY_SALES_TREND.name
HOURLY_TABLE = "uk_hourly_sales"
PROGRESS_TABLE = "india_target_progress"


def track_monthly_sales(
    streams: Mapping[Feed, DataFrame],
    read_static_orders: Callable[[], RawOrders],
    runner: StreamRunner,
) -> StreamingQuery:
    """Incrementally update the fact table and monthly mart from the USA and UK streams.

    Only rows newly added to the fact table are applied to the mart, which prevents double counting. If the fact table
    does not exist, it is initialized with the India rows from ``read_static_orders``.
    """
    fact_table = runner.warehouse.table(TRANSFORMED, FACT_TABLE)
    if not fact_table.exists():
        headers, details, _, _ = deduplicate_headers(read_static_orders().checked())
        with temporary_scratch(runner.warehouse.spark):
            lines = written(
                conform_india(join_india_order_lines(headers, details)),
                compression="zstd",
            )
            fact_table.replace(
                with_load_time(with_month(deduplicate_rows(lines))), MONTH_COLUMNS
            )
    if not runner.warehouse.table(CURATED, MONTHLY_TABLE).exists():
        build_mart(runner.warehouse, MONTHLY_SALES_TREND)
    return load_fact(streams, runner, MONTHLY_TABLE)


def track_hourly_sales(uk_orders: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain line counts, exact distinct invoice counts, sales and returns by hour and country for the UK feed.

    An invoice may span batches, so the invoices seen in each hour are persisted to deduplicate across batches.
    """
    group_keys = ["hour_start", "country"]
    invoice_keys = ["hour_start", "country", "order_id"]
    dated_lines = order_lines.filter_lines(
        order_lines.uk_lines(uk_orders),
        "order_date IS NOT NULL",
        "order_date",
        "country",
        "order_id",
        "sales_amount",
    )
    lines = dated_lines.withColumn("hour_start", hour_of("order_date")).selectExpr(
        *invoice_keys,
        "1L AS line_count",
        "0L AS order_count",
        f"CAST(greatest(sales_amount, 0) AS {TOTAL_TYPE}) AS gross_sales",
        f"CAST(least(sales_amount, 0) AS {TOTAL_TYPE}) AS returned_sales",
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in lines.columns if name not in invoice_keys
    ]
    hourly_table = create_empty_table(
        runner.warehouse.table(CURATED, HOURLY_TABLE), lines.drop("order_id")
    )
    seen_table = runner.warehouse.table(TRANSFORMED, "uk_hourly_invoices")
    create_empty_table(
        seen_table, with_month(lines.select(*invoice_keys), "hour_start"), MONTH_COLUMNS
    )

    def write_batch(batch: MicroBatch) -> None:
        invoice_totals = written(batch.rows.groupBy(*invoice_keys).agg(*sum_exprs))
        invoices = with_month(
            invoice_totals.select(*invoice_keys).filter("order_id IS NOT NULL"),
            "hour_start",
        )
        new_invoices = written(
            find_missing_keys(
                invoices,
                read_months(seen_table, collect_months(invoices)),
                invoice_keys,
            )
        )
        # Commit the totals first: once the invoices are committed, a replayed batch would no longer count them as new.
        if not batch.is_stored_in(hourly_table):
            combined = union_all(
                [
                    hourly_table.rows(),
                    invoice_totals,
                    new_invoices.selectExpr(*group_keys, "1L AS order_count"),
                ]
            )
            hourly_table.replace(
                with_load_time(combined.groupBy(*group_keys).agg(*sum_exprs)),
                notes=batch.notes,
            )
        batch.append(seen_table, new_invoices)

    return runner.start(HOURLY_TABLE, lines, write_batch)


def track_target_progress(
    india_order_details: DataFrame,
    india_orders: DataFrame,
    targets: DataFrame,
    runner: StreamRunner,
) -> StreamingQuery:
    """Track streaming India sales against the monthly targets and record the date each target is reached.

    Order headers and targets are static inputs. Late-arriving lines can change that date, so daily sales by category
    are stored in a separate table, from which the small progress table is rebuilt after each batch.
    """
    order_dates = written(
        order_lines.select_first_headers(india_orders)
        .select("order_id", "order_date")
        .dropna()
    )
    monthly_targets = written(marts.get_max_targets(targets))
    amounts = order_lines.parse_india_amounts(india_order_details).select(
        "order_id", "category", "sales_amount"
    )
    daily_table = runner.warehouse.table(TRANSFORMED, "india_daily_sales")
    daily_table.create_if_absent(
        _aggregate_daily_sales(
            skew_aware_join(amounts, order_dates, ["order_id"])
        ).schema
    )
    progress_table = runner.warehouse.table(CURATED, PROGRESS_TABLE)
    progress_table.replace(
        with_load_time(_compute_target_progress(daily_table.read(), monthly_targets))
    )

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_stored_in(daily_table):
            order_totals = batch.rows.groupBy("order_id", "category").agg(
                F.sum("sales_amount").alias("sales_amount")
            )
            batch_order_dates = order_dates.transform(
                key_filter(batch.rows, ["order_id"])
            )
            dated_sales = skew_aware_join(
                order_totals, batch_order_dates, ["order_id"]
            ).drop("order_id")
            daily_table.replace(
                _aggregate_daily_sales(daily_table.read().unionByName(dated_sales)),
                notes=batch.notes,
            )
        progress_table.replace(
            with_load_time(
                _compute_target_progress(daily_table.read(), monthly_targets)
            )
        )

    return runner.start(PROGRESS_TABLE, amounts, write_batch)


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("order_date", "category").agg(
        sum_or_zero("sales_amount").cast(TOTAL_TYPE).alias("sales_amount")
    )


def _compute_target_progress(daily_sales: DataFrame, targets: DataFrame) -> DataFrame:
    month_to_date = F.sum("sales_amount").over(
        Window.partitionBy(*TARGET_KEYS).orderBy("order_date")
    )
    # Comparing two 38-digit decimals of different scale would round the sales to the target's scale.
    is_target_reached = month_to_date >= F.col("target_amount").try_cast(TOTAL_TYPE)
    return (
        targets.join(
            daily_sales.withColumns(year_and_month("order_date")), TARGET_KEYS, "left"
        )
        .withColumn("reached_on", F.when(is_target_reached, F.col("order_date")))
        .groupBy(*TARGET_KEYS, "target_amount")
        .agg(
            sum_or_zero("sales_amount").alias("actual_sales"),
            F.min("reached_on").alias("reached_on"),
        )
    )

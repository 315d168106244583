"""Sessionization of UK customer purchases.

Spark's session windows need a watermark, which would drop late lines. Instead, each micro-batch is merged with
its customers' stored sessions. Time is bucketed into slots the length of the session gap, so all of a
customer's lines in one slot belong to one session. Lines are pre-aggregated per slot, so a customer's window
partition is bounded by elapsed time, even for a reseller with a large share of the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.dates import epoch_minute
from tillhouse.incremental.merges import merge
from tillhouse.incremental.months import MONTH_COLUMNS, with_month
from tillhouse.operators.joins import key_filter, union_all
from tillhouse.plans.order_lines import TOTAL_TYPE, filter_lines, uk_lines
from tillhouse.runtime import checkpoint_dataframe, run_concurrently
from tillhouse.sources.warehouse import (
    CURATED,
    LOAD_TIME_COLUMN,
    TRANSFORMED,
    with_load_time,
)
from tillhouse.streaming.sinks import MicroBatch, StreamRunner, create_empty_table

SESSION_TABLE = "uk_customer_sessions"
GAP_MINUTES = 30

_SESSION_KEYS = ["customer_id", "session_start"]
_SESSION_SCHEMA = (
    "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    f"line_count bigint, order_count bigint, total_sales {TOTAL_TYPE}, {LOAD_TIME_COLUMN} timestamp, year int, month int"
)


def track_sessions(uk_orders: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain one row per customer session, in which consecutive lines are at most 30 minutes apart.

    A late line may extend a session or merge two; superseded sessions are deleted. Distinct invoice
    counts are not additive across merged sessions, so the invoices seen in each slot are stored as well.
    """
    lines = filter_lines(
        uk_lines(uk_orders),
        "customer_id IS NOT NULL AND order_date IS NOT NULL",
        *("customer_id", "order_id", "order_date", "sales_amount"),
    )
    invoices = create_empty_table(
        runner.warehouse.table(TRANSFORMED, "uk_session_invoices"),
        _select_invoice_slots(_aggregate_slot_activity(lines)),
    )
    sessions = runner.warehouse.table(CURATED, SESSION_TABLE)
    sessions.create_if_absent(StructType.fromDDL(_SESSION_SCHEMA), MONTH_COLUMNS)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_stored_in(sessions):
            return
        activity = checkpoint_dataframe(_aggregate_slot_activity(batch.rows))
        filter_active_customers = key_filter(activity, ["customer_id"])
        fragments, _ = run_concurrently(
            activity.sparkSession,
            lambda: checkpoint_dataframe(
                _get_changed_session_fragments(
                    activity, filter_active_customers(sessions.read())
                )
            ),
            lambda: batch.append(invoices, _select_invoice_slots(activity)),
        )
        superseded_keys = fragments.filter("was_stored").selectExpr(
            "customer_id", "first_at AS session_start"
        )
        updated_sessions = _aggregate_sessions(
            fragments, filter_active_customers(invoices.read())
        )
        merge(
            sessions,
            with_load_time(with_month(updated_sessions, "session_start")),
            superseded_keys,
            batch.notes,
        )

    return runner.start(SESSION_TABLE, lines, process_batch)


def _time_slot(timestamp_col: str) -> Column:
    return F.floor(epoch_minute(timestamp_col) / GAP_MINUTES)


def _aggregate_slot_activity(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "customer_id", _time_slot("order_date").alias("slot"), "order_id"
    ).agg(
        F.min("order_date").alias("first_at"),
        F.max("order_date").alias("last_at"),
        F.count("*").alias("line_count"),
        F.sum("sales_amount").alias("total_sales"),
    )


def _select_invoice_slots(activity: DataFrame) -> DataFrame:
    return activity.select("customer_id", "slot", "order_id").filter(
        "order_id IS NOT NULL"
    )


def _sum_lines_and_sales() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
    ]


def _get_changed_session_fragments(
    activity: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return the batch's slots and the stored sessions they merge with, each with its new ``session_start``."""
    slots = (
        activity.groupBy("customer_id", "slot")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *_sum_lines_and_sales(),
        )
        .selectExpr(
            "customer_id",
            "first_at",
            "last_at",
            "line_count",
            "total_sales",
            "false AS was_stored",
        )
    )
    stored_fragments = stored_sessions.join(
        activity.select("customer_id").distinct(), "customer_id", "left_semi"
    ).selectExpr(
        "customer_id",
        "session_start AS first_at",
        "session_end AS last_at",
        "line_count",
        "total_sales",
        "true AS was_stored",
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_at", "was_stored"
    )
    max_previous_end = F.max(epoch_minute("last_at")).over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        epoch_minute("first_at") - max_previous_end > GAP_MINUTES, F.lit(True)
    )
    return (
        stored_fragments.unionByName(slots)
        .withColumn("opened_at", F.when(is_session_start, F.col("first_at")))
        .withColumn("session_start", F.max("opened_at").over(customer_window))
        .withColumn(
            "is_unchanged",
            F.bool_and("was_stored").over(Window.partitionBy(*_SESSION_KEYS)),
        )
        .filter("NOT is_unchanged")
        .drop("opened_at", "is_unchanged")
    )


def _aggregate_sessions(fragments: DataFrame, invoice_slots: DataFrame) -> DataFrame:
    session_slots = fragments.select(
        *_SESSION_KEYS,
        F.explode(F.sequence(_time_slot("first_at"), _time_slot("last_at"))).alias(
            "slot"
        ),
    )
    invoices = invoice_slots.join(session_slots, ["customer_id", "slot"]).select(
        *_SESSION_KEYS, "order_id"
    )
    line_count, total_sales = _sum_lines_and_sales()
    order_count = F.count_distinct("order_id").alias("order_count")
    sessions = union_all([fragments, invoices]).groupBy(*_SESSION_KEYS)
    return sessions.agg(
        F.max("last_at").alias("session_end"), line_count, order_count, total_sales
    )

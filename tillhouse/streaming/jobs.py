"""Streaming job definitions, each with its streaming inputs and target table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.deliveries.loads import typed_table_name
from tillhouse.plans import raw
from tillhouse.plans.fact import FACT_TABLE, RawOrders
from tillhouse.plans.sales_data import SalesData
from tillhouse.sources import feeds
from tillhouse.sources.warehouse import CURATED, RAW, TRANSFORMED
from tillhouse.streaming import loads, sessions, totals
from tillhouse.streaming.sinks import StreamRunner

Inputs = Callable[[feeds.InputTable], DataFrame]


@dataclass(frozen=True)
class StreamingJob:
    """A job that consumes ``streams`` and keeps ``table`` in ``layer`` up to date."""

    name: str
    streams: tuple[feeds.InputTable, ...]
    layer: str
    table: str
    launch: Callable[[Inputs, StreamRunner], StreamingQuery]

    def start(
        self,
        streams: Mapping[feeds.InputTable, DataFrame],
        static_data: SalesData,
        runner: StreamRunner,
    ) -> StreamingQuery:
        """Start or resume the job. Non-streaming inputs are read from ``static_data``."""
        return self.launch(
            lambda table: (
                streams[table] if table in self.streams else static_data.table(table)
            ),
            runner,
        )


def _read_raw_orders(inputs: Inputs) -> RawOrders:
    return RawOrders.read(lambda table: table.typed(inputs(table.feed)))


def _start_fact_load(inputs: Inputs, runner: StreamRunner) -> StreamingQuery:
    return loads.load_fact({feed: inputs(feed) for feed in FACT_LOAD.streams}, runner)


def _start_monthly_sales(inputs: Inputs, runner: StreamRunner) -> StreamingQuery:
    streams = {feed: inputs(feed) for feed in MONTHLY_SALES_TREND.streams}
    return totals.track_monthly_sales(streams, lambda: _read_raw_orders(inputs), runner)


def _start_target_progress(inputs: Inputs, runner: StreamRunner) -> StreamingQuery:
    targets = raw.INDIA_SALES_TARGETS.typed(inputs(feeds.INDIA_SALES_TARGETS))
    return totals.track_target_progress(
        inputs(feeds.INDIA_ORDER_DETAILS), inputs(feeds.INDIA_ORDERS), targets, runner
    )


UK_FILE_INGEST = StreamingJob(
    "uk_file_ingest",
    (feeds.UK_ORDERS_CSV,),
    RAW,
    typed_table_name(feeds.UK_ORDERS_CSV),
    lambda inputs, runner: loads.ingest_uk_files(inputs(feeds.UK_ORDERS_CSV), runner),
)
FACT_LOAD = StreamingJob(
    "fact_load",
    (feeds.INDIA_ORDERS, feeds.INDIA_ORDER_DETAILS, feeds.USA_ORDERS, feeds.UK_ORDERS),
    TRANSFORMED,
    FACT_TABLE,
    _start_fact_load,
)
USA_CHANGES_UPSERT = StreamingJob(
    "usa_changes_upsert",
    (feeds.USA_ORDER_CHANGES,),
    RAW,
    loads.LINE_STATE_TABLE,
    lambda inputs, runner: loads.upsert_usa_changes(
        inputs(feeds.USA_ORDER_CHANGES), runner
    ),
)
MONTHLY_SALES_TREND = StreamingJob(
    "monthly_sales_trend",
    (feeds.USA_ORDERS, feeds.UK_ORDERS),
    CURATED,
    totals.MONTHLY_TABLE,
    _start_monthly_sales,
)
INDIA_TARGET_PROGRESS = StreamingJob(
    "india_target_progress",
    (feeds.INDIA_ORDER_DETAILS,),
    CURATED,
    totals.PROGRESS_TABLE,
    _start_target_progress,
)
UK_HOURLY_SALES = StreamingJob(
    "uk_hourly_sales",
    (feeds.UK_ORDERS,),
    CURATED,
    totals.HOURLY_TABLE,
    lambda inputs, runner: totals.track_hourly_sales(inputs(feeds.UK_ORDERS), runner),
)
UK_CUSTOMER_SESSIONS = StreamingJob(
    "uk_customer_sessions",
    (feeds.UK_ORDERS,),
    CURATED,
    sessions.SESSION_TABLE,
    lambda inputs, runner: sessions.track_sessions(inputs(feeds.UK_ORDERS), runner),
)

STREAMING_JOBS = (
    UK_FILE_INGEST,
    FACT_LOAD,
    USA_CHANGES_UPSERT,
    MONTHLY_SALES_TREND,
    INDIA_TARGET_PROGRESS,
    UK_HOURLY_SALES,
    UK_CUSTOMER_SESSIONS,
)

"""Streaming loads into the raw and transformed layers."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.deliveries import records
from tillhouse.deliveries.loads import quarantine_table, typed_table
from tillhouse.incremental.fact_load import add_to_fact, india_rows_of
from tillhouse.incremental.merges import merge
from tillhouse.incremental.months import MONTH_COLUMNS, with_month
from tillhouse.incremental.updates import update_derived_tables
from tillhouse.incremental.usa_changes import CHANGE_ORDER, last_changes
from tillhouse.operators.joins import key_filter, union_all
from tillhouse.plans import raw
from tillhouse.plans.fact import FACT_TABLE, conform_uk, conform_usa
from tillhouse.plans.sales_data import ARRIVAL_TABLES, StoredSalesData
from tillhouse.refresh.stages import get_deduplicated_fact_table
from tillhouse.runtime import run_concurrently, written
from tillhouse.sources.feeds import (
    INDIA_ORDER_DETAILS,
    INDIA_ORDERS,
    UK_ORDERS,
    UK_ORDERS_CSV,
    USA_ORDERS,
    Feed,
)
from tillhouse.sources.warehouse import RAW, STAGING, TRANSFORMED, with_load_time
from tillhouse.streaming.sinks import MicroBatch, StreamRunner, create_empty_table

LINE_STATE_TABLE = "usa_line_state"

_INDIA_FEEDS = (INDIA_ORDERS, INDIA_ORDER_DETAILS)


def ingest_uk_files(
    stream: DataFrame,
    runner: StreamRunner,
    get_lines: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> StreamingQuery:
    """Append valid UK records to a raw table, and quarantine invalid ones with a rejection reason.

    ``stream`` contains the files' lines, or rows that ``get_lines`` converts to lines for each micro-batch.
    """
    template_df = records.raw_records(
        stream.sparkSession.createDataFrame([], UK_ORDERS_CSV.schema), UK_ORDERS_CSV
    )
    target = create_empty_table(
        typed_table(runner.warehouse, UK_ORDERS_CSV),
        records.typed_rows(template_df, UK_ORDERS_CSV),
    )
    quarantine = create_empty_table(
        quarantine_table(runner.warehouse, UK_ORDERS_CSV),
        records.rejected_lines(template_df),
    )

    def process_batch(batch: MicroBatch) -> None:
        parsed_records = records.raw_records(
            get_lines(batch.rows), UK_ORDERS_CSV
        ).persist()
        try:
            run_concurrently(
                parsed_records.sparkSession,
                lambda: batch.append(
                    target, records.typed_rows(parsed_records, UK_ORDERS_CSV)
                ),
                lambda: batch.append(
                    quarantine, records.rejected_lines(parsed_records)
                ),
            )
        finally:
            parsed_records.unpersist()

    return runner.start("uk_file_ingest", stream, process_batch)


def load_fact(
    streams: Mapping[Feed, DataFrame], runner: StreamRunner, job_name: str = "fact_load"
) -> StreamingQuery:
    """Append deduplicated order lines to the fact table as they arrive. India lines also require their order header.

    ``streams`` must contain the USA and UK feeds, and both India feeds or neither. Unmatched India headers and lines
    are buffered in the raw tables. Other existing tables, such as those created by a refresh, are also updated.
    """
    warehouse = runner.warehouse
    sales = StoredSalesData(runner.warehouse)

    def cast_to_raw(feed: Feed, df: DataFrame) -> DataFrame:
        return raw.get_raw_table(feed).typed(df, sales.money_scale())

    raw_tables = {
        feed: warehouse.table(RAW, raw.get_raw_table(feed).name) for feed in streams
    }
    for feed in streams.keys() & _INDIA_FEEDS:
        create_empty_table(raw_tables[feed], cast_to_raw(feed, streams[feed]))
    template_df = with_month(conform_usa(cast_to_raw(USA_ORDERS, streams[USA_ORDERS])))
    create_empty_table(
        warehouse.table(TRANSFORMED, FACT_TABLE), template_df, MONTH_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = written(batch.rows, compression="zstd")
        source_dfs = {
            feed: batch_df.filter(F.isnotnull(feed.name)).select(f"{feed.name}.*")
            for feed in streams
        }
        typed_dfs = {feed: cast_to_raw(feed, df) for feed, df in source_dfs.items()}

        def append_feed(feed: Feed) -> None:
            if raw_tables[feed].exists():
                batch.append(raw_tables[feed], typed_dfs[feed])
            if warehouse.table(STAGING, feed.name).exists():
                batch.append(
                    warehouse.table(STAGING, ARRIVAL_TABLES[feed]), source_dfs[feed]
                )

        fact_dfs = [
            conform_usa(typed_dfs[USA_ORDERS]),
            conform_uk(typed_dfs[UK_ORDERS]),
        ]
        if INDIA_ORDERS in streams:
            fact_dfs.append(
                india_rows_of(
                    *map(typed_dfs.get, _INDIA_FEEDS),
                    *(sales.raw(raw.get_raw_table(feed)) for feed in _INDIA_FEEDS),
                )
            )
        append_fact_rows = partial(
            add_to_fact,
            get_deduplicated_fact_table(warehouse),
            union_all(fact_dfs),
            batch.notes,
        )
        run_concurrently(
            warehouse.spark,
            append_fact_rows,
            *(partial(append_feed, feed) for feed in streams),
        )
        update_derived_tables(warehouse)

    combined_stream = union_all(
        df.select(F.struct("*").alias(feed.name)) for feed, df in streams.items()
    )
    return runner.start(job_name, combined_stream, process_batch)


def upsert_usa_changes(changes: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Upsert the latest change per USA line. Deletes are kept as tombstones so older, late changes are ignored."""

    def to_line_state(df: DataFrame) -> DataFrame:
        state = df.select(*USA_ORDERS.columns, "change_id", "changed_at", "is_deleted")
        return with_month(raw.USA_SALES.typed(state), "changed_at")

    table = create_empty_table(
        runner.warehouse.table(RAW, LINE_STATE_TABLE),
        to_line_state(changes),
        MONTH_COLUMNS,
    )

    def process_batch(batch: MicroBatch) -> None:
        sequence_key = F.struct(*CHANGE_ORDER)
        last_applied = (
            table.read()
            .select("row_id", sequence_key.alias("reached"))
            .transform(key_filter(batch.rows, ["row_id"]))
        )
        candidates = last_changes(batch.rows).join(last_applied, "row_id", "left")
        updates = written(
            to_line_state(
                candidates.filter(
                    F.isnull("reached") | (sequence_key > F.col("reached"))
                )
            )
        )
        merge(table, with_load_time(updates), updates.select("row_id"), batch.notes)

    return runner.start("usa_changes_upsert", changes, process_batch)

"""Tests for exactly-once processing when streams are stopped between files or mid-batch."""

from collections.abc import Mapping
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    detail,
    file_lines,
    header,
    create_sales_data,
    target,
    uk_order,
    usa_change,
    usa_order,
    write_table,
)
from tests.comparison import assert_same_rows
from tillhouse.deliveries.loads import quarantine_table
from tillhouse.sources import feeds
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming import jobs
from tillhouse.streaming.inputs import read_parquet_stream
from tillhouse.streaming.sinks import MicroBatch, CheckpointMismatchError, StreamRunner


class Inbox:
    """Test harness that writes files to one directory per input stream and restarts the job to process them."""

    def __init__(
        self,
        job: jobs.StreamingJob,
        warehouse: Warehouse,
        folder: Path,
        at_rest: Mapping | None = None,
    ):
        self.job = job
        self.warehouse = warehouse
        self.folder = folder
        self.at_rest = create_sales_data(
            warehouse.spark, folder / "at_rest", at_rest or {}
        )
        for table in job.streams:
            (folder / table.name).mkdir()

    def receive(self, rows_by_table: Mapping[feeds.InputTable, list[dict]]) -> None:
        for table, rows in rows_by_table.items():
            write_table(self.folder / table.name / f"{uuid4()}.parquet", table, rows)
        spark = self.warehouse.spark
        streams = {
            table: read_parquet_stream(spark, table, str(self.folder / table.name))
            for table in self.job.streams
        }
        self.job.start(
            streams, self.at_rest, StreamRunner(self.warehouse)
        ).awaitTermination()

    def receive_with_a_crash(
        self, rows_by_table: Mapping[feeds.InputTable, list[dict]]
    ) -> None:
        """Simulate a crash after the batch's first write but before Spark commits the batch, then restart the job."""
        original_publish = Table.publish

        def publish_and_crash(table, version):
            original_publish(table, version)
            if f"stream {self.job.name}" in version.notes:
                raise OSError("made-up crash")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(Table, "publish", publish_and_crash)
            self.receive(rows_by_table)
        self.receive({})

    def rows(self, *columns: str):
        return (
            self.warehouse.table(self.job.layer, self.job.table).rows().select(*columns)
        )


def test_uk_files_are_ingested_and_quarantined_once(warehouse, tmp_path):
    inbox = Inbox(jobs.UK_FILE_INGEST, warehouse, tmp_path)
    valid_line = "1,S,,1,4/1/2025 9:00,1,,"
    inbox.receive_with_a_crash(
        {feeds.UK_ORDERS_CSV: file_lines("a", valid_line, "2,S,,1,soon,1,,")}
    )
    inbox.receive({feeds.UK_ORDERS_CSV: file_lines("b", valid_line)})
    assert_same_rows(inbox.rows("file_name", "order_id"), [("a", "1"), ("b", "1")])
    assert_same_rows(
        quarantine_table(warehouse, feeds.UK_ORDERS_CSV)
        .rows()
        .select("line_no", "reason"),
        [(3, "date")],
    )


def test_fact_load_joins_india_rows_across_restarts_and_deduplicates(
    warehouse, tmp_path
):
    inbox = Inbox(jobs.FACT_LOAD, warehouse, tmp_path)
    uk = {feeds.UK_ORDERS: [uk_order(invoice_date=None)]}
    inbox.receive_with_a_crash(
        {
            feeds.INDIA_ORDERS: [header("A")],
            feeds.INDIA_ORDER_DETAILS: [detail("B")],
            **uk,
        }
    )
    headers = [header("A"), header("B"), header("B", city=None)]
    inbox.receive(
        {
            feeds.INDIA_ORDERS: headers,
            feeds.INDIA_ORDER_DETAILS: [detail("A")] * 2,
            **uk,
        }
    )
    assert_same_rows(
        inbox.rows("order_id", "city"),
        [("A", "Alpur"), ("B", "Alpur"), ("B", None), ("500", None)],
    )


def test_monthly_mart_counts_static_india_rows_and_duplicate_lines_once(
    warehouse, tmp_path
):
    india = {feeds.INDIA_ORDERS: [header()], feeds.INDIA_ORDER_DETAILS: [detail()]}
    inbox = Inbox(jobs.MONTHLY_SALES_TREND, warehouse, tmp_path, india)
    inbox.receive_with_a_crash(
        {feeds.USA_ORDERS: [usa_order(1)], feeds.UK_ORDERS: [uk_order()]}
    )
    inbox.receive(
        {
            feeds.USA_ORDERS: [
                usa_order(1),
                usa_order(2),
                usa_order(3, None, order_date=None),
            ]
        }
    )
    expected = [
        (5, "INDIA", 100),
        (5, "United States", 100),
        (5, "Ireland", 18),
        (None, "United States", None),
    ]
    assert_same_rows(inbox.rows("month", "country", "total_sales"), expected)


def test_invoice_spanning_batches_is_counted_once_per_hour(warehouse, tmp_path):
    inbox = Inbox(jobs.UK_HOURLY_SALES, warehouse, tmp_path)
    inbox.receive_with_a_crash({feeds.UK_ORDERS: [uk_order(unit_price="1")]})
    new_rows = [
        uk_order(invoice_date="5/3/2023 9:59", quantity="-2", unit_price="1"),
        uk_order(None, unit_price="1"),
    ]
    inbox.receive(
        {
            feeds.UK_ORDERS: [
                *new_rows,
                uk_order(invoice_date="5/3/2023 10:00", quantity=None),
            ]
        }
    )
    expected = [
        (datetime(2023, 5, 3, 9), "Ireland", 3, 1, 12, -2),
        (datetime(2023, 5, 3, 10), "Ireland", 1, 1, 0, 0),
    ]
    assert_same_rows(inbox.rows("*"), expected)


def test_late_arriving_line_merges_two_sessions(warehouse, tmp_path):
    def create_line(invoice_no: str, time: str) -> dict:
        return uk_order(invoice_no, f"5/3/2023 {time}", quantity="1", unit_price="1")

    inbox = Inbox(jobs.UK_CUSTOMER_SESSIONS, warehouse, tmp_path)
    inbox.receive_with_a_crash(
        {
            feeds.UK_ORDERS: [
                create_line("1", "9:00"),
                create_line("1", "10:00"),
                create_line("2", "10:31"),
            ]
        }
    )
    assert inbox.rows("*").count() == 3
    inbox.receive({feeds.UK_ORDERS: [create_line("3", "9:30")]})
    start, end, next_start = (
        datetime(2023, 5, 3, *time) for time in ((9, 0), (10, 0), (10, 31))
    )
    assert_same_rows(
        inbox.rows("*"),
        [("C1", start, end, 3, 2, 3), ("C1", next_start, next_start, 1, 1, 1)],
    )


def test_upsert_does_not_overwrite_newer_change_with_older_one(warehouse, tmp_path):
    inbox = Inbox(jobs.USA_CHANGES_UPSERT, warehouse, tmp_path)
    deletions = [
        usa_change(row_id, row_id, hour=5, is_deleted=True) for row_id in (1, 2)
    ]
    inbox.receive_with_a_crash({feeds.USA_ORDER_CHANGES: deletions})
    inbox.receive(
        {
            feeds.USA_ORDER_CHANGES: [
                *deletions,
                usa_change(3, 1, hour=4),
                usa_change(4, 2, hour=5),
            ]
        }
    )
    assert_same_rows(
        inbox.rows("row_id", "change_id", "is_deleted", "sales"),
        [(1, 1, True, None), (2, 4, False, 50)],
    )


def test_late_arriving_line_updates_target_reached_date(warehouse, tmp_path):
    static_tables = {
        feeds.INDIA_ORDERS: [header(f"IN-{day}", f"{day}-5-2023") for day in (1, 2, 3)],
        feeds.INDIA_SALES_TARGETS: [target(), target(amount="80"), target("Jun-23")],
    }
    inbox = Inbox(jobs.INDIA_TARGET_PROGRESS, warehouse, tmp_path, static_tables)
    inbox.receive_with_a_crash(
        {feeds.INDIA_ORDER_DETAILS: [detail("IN-3", "100"), detail("IN-2", "-50")]}
    )
    assert_same_rows(
        inbox.rows("month", "actual_sales", "reached_on"), [(5, 50, None), (6, 0, None)]
    )
    inbox.receive({feeds.INDIA_ORDER_DETAILS: [detail("IN-1", "90")]})
    assert_same_rows(
        inbox.rows("month", "actual_sales", "reached_on"),
        [(5, 140, date(2023, 5, 1)), (6, 0, None)],
    )


def test_stream_rejects_table_written_with_different_checkpoint(spark, warehouse):
    table = warehouse.table("raw", "shared")
    MicroBatch(spark.range(1), "job", "lost checkpoint", 0).append(
        table, spark.range(1)
    )
    with pytest.raises(CheckpointMismatchError):
        MicroBatch(spark.range(1), "job", "new checkpoint", 0).is_stored_in(table)

"""Jobs that load delivered records into the warehouse."""

import logging

from pyspark.sql import DataFrame

from tillhouse.deliveries import records
from tillhouse.plans.raw import get_raw_table
from tillhouse.runtime import run_concurrently
from tillhouse.sources.feeds import Delivery
from tillhouse.sources.warehouse import RAW, STAGING, Table, Warehouse, with_load_time

logger = logging.getLogger(__name__)


def staged_table(warehouse: Warehouse, delivery: Delivery) -> Table:
    """Return the staging table for a delivery's accepted records."""
    return warehouse.table(STAGING, f"delivered_{delivery.feed.name}")


def rejected_files_table(warehouse: Warehouse, delivery: Delivery) -> Table:
    """Return the table that lists the files rejected by a staging load."""
    return warehouse.table(STAGING, f"refused_{delivery.feed.name}_files")


def typed_table_name(delivery: Delivery) -> str:
    """Return the name of ``typed_table``, which is separate from the table that a refresh overwrites."""
    return f"delivered_{get_raw_table(delivery.feed).name}"


def typed_table(warehouse: Warehouse, delivery: Delivery) -> Table:
    """Return the table for a delivery's valid records, cast to the raw layer's types."""
    return warehouse.table(RAW, typed_table_name(delivery))


def quarantine_table(warehouse: Warehouse, delivery: Delivery) -> Table:
    """Return the table for a delivery's invalid records, stored as received."""
    return warehouse.table(RAW, f"quarantined_{delivery.feed.name}")


def stage_delivery(lines: DataFrame, delivery: Delivery, warehouse: Warehouse) -> None:
    """Overwrite the delivery's staging table with its accepted records.

    A tolerant feed drops only malformed records. For other feeds, any invalid record rejects the whole
    file, and rejected files are listed in a separate table with their first error.
    """
    validated_df = records.staging_records(lines, delivery)
    if records.stages_dates(delivery):
        accepted_df = records.typed_rows(validated_df, delivery)
    else:
        accepted_df = validated_df.filter("fault IS NULL").select(
            *records.RECORD_KEY, *delivery.feed.columns
        )
    if not delivery.feed.tolerant:
        rejected_files = rejected_files_table(warehouse, delivery)
        rejected_files.replace(records.files_with_faults(validated_df))
        accepted_df = accepted_df.join(rejected_files.read(), "file_name", "left_anti")
        if count := rejected_files.read().count():
            logger.warning(
                "refused %d files of %s; see %s.%s",
                count,
                delivery.name,
                rejected_files.layer,
                rejected_files.name,
            )
    staged_table(warehouse, delivery).replace(accepted_df)


def load_with_quarantine(
    lines: DataFrame, delivery: Delivery, warehouse: Warehouse
) -> None:
    """Write each record exactly once: to a typed raw table if valid, otherwise to quarantine with a reason."""
    validated_df = records.raw_records(lines, delivery)
    run_concurrently(
        warehouse.spark,
        lambda: typed_table(warehouse, delivery).replace(
            with_load_time(records.typed_rows(validated_df, delivery))
        ),
        lambda: quarantine_table(warehouse, delivery).replace(
            with_load_time(records.rejected_lines(validated_df))
        ),
    )

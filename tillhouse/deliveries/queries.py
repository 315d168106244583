"""Queries over the delivered files at ``data_dir``. Loads write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.deliveries import lateness, loads, resends
from tillhouse.plans.sales_data import open_sales
from tillhouse.sources.feeds import (
    INDIA_DETAILS_CSV,
    INDIA_ORDERS_CSV,
    UK_ORDERS_CSV,
    Delivery,
)
from tillhouse.sources.warehouse import Warehouse


def _stage_and_read(
    spark: SparkSession, data_dir: str, delivery: Delivery
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loads.stage_delivery(
        open_sales(spark, data_dir).table(delivery), delivery, warehouse
    )
    return loads.staged_table(warehouse, delivery).rows()


def csv_load_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered UK files, skipping malformed records.

    Most UK files have a few bad records, so rejecting whole files would lose most of the feed.
    """
    return _stage_and_read(spark, data_dir, UK_ORDERS_CSV)


def csv_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered India order line files, rejecting any file with a malformed record.

    A partial load would leave orders incomplete, so a file must be loaded in full or resent.
    """
    return _stage_and_read(spark, data_dir, INDIA_DETAILS_CSV)


def csv_load_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivered India header files, rejecting any file with a malformed record or an invalid date.

    Every order line takes its date from the header, so a file with even one invalid date is not trusted.
    """
    return _stage_and_read(spark, data_dir, INDIA_ORDERS_CSV)


def uk_delivery_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered UK records into the raw layer and return the quarantined records.

    An invalid timestamp quarantines one record for correction instead of failing the whole load.
    """
    warehouse = Warehouse.scratch(spark)
    loads.load_with_quarantine(
        open_sales(spark, data_dir).table(UK_ORDERS_CSV), UK_ORDERS_CSV, warehouse
    )
    return loads.quarantine_table(warehouse, UK_ORDERS_CSV).rows()


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered files that duplicate another file, each paired with its original.

    Senders retry under new file names, which would create duplicate records in the raw layer.
    """
    return resends.find_resent_files(open_sales(spark, data_dir).deliveries())


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in months from order date to file delivery for new India headers and UK lines.

    This shows how long a month must stay open for late-arriving data before its figures are final.
    """
    return lateness.compute_lateness(open_sales(spark, data_dir).table)

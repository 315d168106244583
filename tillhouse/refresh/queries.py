"""Queries that run the refresh stages by loading the data at ``data_dir`` into a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from tillhouse.plans import raw
from tillhouse.plans.fact import FACT_TABLE
from tillhouse.plans.sales_data import open_sales
from tillhouse.refresh import stages, trial, verification
from tillhouse.runtime import run_concurrently, get_shared_folder
from tillhouse.sources.catalog_views import get_view_location
from tillhouse.sources.feeds import USA_ORDER_CHANGES
from tillhouse.sources.warehouse import RAW, STAGING, TRANSFORMED, Warehouse


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five source files into staging and return each table's row count.

    Staging preserves the regional data as received, so it can be recast or audited without the source files.
    """
    warehouse = Warehouse.scratch(spark)
    stages.load_staging(
        trial.create_source_files(open_sales(spark, data_dir)), warehouse
    )
    return verification.layer_row_counts(warehouse, [STAGING])


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into staging and raw, and return the ten tables' control totals.

    This is the first refresh stage, where invalid input is detected.
    """
    warehouse = Warehouse.scratch(spark)
    stages.load_raw(trial.create_source_files(open_sales(spark, data_dir)), warehouse)
    return verification.control_totals(warehouse, [STAGING, RAW])


def load_transformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the stored raw tables and return its stored rows.

    This is the second stage, after which all three regions can be aggregated from one table.
    """
    return (
        trial.create_fact_warehouse(open_sales(spark, data_dir))
        .table(TRANSFORMED, FACT_TABLE)
        .rows()
    )


def load_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five marts from a stored fact table and return their totals per country.

    This is the last stage. Four of the marts aggregate the same rows, so their totals must match.
    """
    sales = open_sales(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.store(TRANSFORMED, FACT_TABLE, sales.fact()),
        lambda: warehouse.store(RAW, raw.INDIA_SALES_TARGETS.name, sales.targets()),
    )
    stages.load_curated(warehouse)
    return verification.mart_totals_by_country(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from source files to marts, and return the sixteen tables' control totals.

    This is the scheduled job. It overwrites every table, so it is idempotent.
    """
    return verification.control_totals(
        trial.create_refreshed_warehouse(open_sales(spark, data_dir))
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of all sixteen tables after a refresh.

    This is the quickest way to detect an empty or duplicated load.
    """
    return verification.layer_row_counts(
        trial.get_or_create_warehouse(open_sales(spark, data_dir))
    )


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and sales totals between consecutive layers after a refresh.

    This runs separately from the refresh, so it also detects layers left stale by an interrupted run.
    """
    return verification.verify_warehouse(
        trial.get_or_create_warehouse(open_sales(spark, data_dir))
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw India order lines by layer and table name, given only the warehouse location.

    Stages and external readers resolve the current version this way, without a shared catalog.
    """
    location = trial.create_raw_warehouse(
        open_sales(spark, data_dir), [raw.INDIA_ORDER_DETAILS]
    ).location
    return Warehouse(spark, location).table(RAW, raw.INDIA_ORDER_DETAILS.name).rows()


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of the raw India order lines, changing whole rupees to two decimal places.

    The overwrite is atomic for readers, so a column type can change while the warehouse is in use.
    """
    sales = open_sales(spark, data_dir)
    table = raw.INDIA_ORDER_DETAILS
    warehouse = trial.create_raw_warehouse(sales, [table])
    return warehouse.store(
        RAW, table.name, table.typed(sales.table(table.feed), money_scale=2)
    )

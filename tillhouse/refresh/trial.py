"""Scratch warehouses populated from existing sales data, for running jobs in isolation."""

from collections.abc import Iterable
from functools import partial

from tillhouse.plans.fact import ORDER_TABLES
from tillhouse.plans.raw import RawTable
from tillhouse.plans.sales_data import SalesData, StoredSalesData
from tillhouse.refresh import stages
from tillhouse.runtime import new_scratch_path
from tillhouse.sources.source_files import SourceFiles, export_feeds
from tillhouse.sources.warehouse import RAW, Warehouse


def create_source_files(sales: SalesData) -> SourceFiles:
    """Export the five feeds as compressed files in their regional source formats."""
    return export_feeds(
        sales.spark,
        sales.table,
        new_scratch_path(sales.spark, "source"),
        compressed=True,
    )


def create_raw_warehouse(sales: SalesData, tables: Iterable[RawTable]) -> Warehouse:
    """Create a scratch warehouse containing only the given raw tables."""
    warehouse = Warehouse.scratch(sales.spark)
    warehouse.store_together(
        RAW, {table.name: partial(sales.raw, table) for table in tables}
    )
    return warehouse


def create_fact_warehouse(sales: SalesData, by_month: bool = False) -> Warehouse:
    """Create a scratch warehouse with the four raw order tables and the fact table built from them."""
    warehouse = create_raw_warehouse(sales, ORDER_TABLES)
    stages.load_transformed(warehouse, stages.RefreshOptions(fact_by_month=by_month))
    return warehouse


def create_refreshed_warehouse(sales: SalesData, by_month: bool = False) -> Warehouse:
    """Create a scratch warehouse and run a full refresh from source files."""
    warehouse = Warehouse.scratch(sales.spark)
    stages.full_refresh(
        create_source_files(sales),
        warehouse,
        stages.RefreshOptions(fact_by_month=by_month),
    )
    return warehouse


def get_or_create_warehouse(sales: SalesData) -> Warehouse:
    """Return the warehouse backing ``sales``, or build one from its feed tables. Use only for read-only jobs."""
    return (
        sales.warehouse
        if isinstance(sales, StoredSalesData)
        else create_refreshed_warehouse(sales)
    )

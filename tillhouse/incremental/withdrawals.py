"""Roll back delivered files from the warehouse, such as files found to contain invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.fact_load import DAMAGED_TABLE, fact_rows_of, raw_table_for
from tillhouse.incremental.merges import remove
from tillhouse.operators.joins import (
    find_missing_keys,
    broadcast_if_small,
    key_filter,
    skew_aware_join,
    union_all,
)
from tillhouse.plans import raw
from tillhouse.plans.fact import (
    FACT_COLUMNS,
    RawOrders,
    conform_all_regions,
    deduplicate_headers,
)
from tillhouse.plans.sales_data import ARRIVAL_TABLES, StoredSalesData
from tillhouse.refresh.stages import get_deduplicated_fact_table
from tillhouse.runtime import map_concurrently, written
from tillhouse.sources.feeds import (
    DELIVERIES,
    INDIA_DETAILS_CSV,
    INDIA_ORDERS_CSV,
    UK_ORDERS_CSV,
    Delivery,
)
from tillhouse.sources.warehouse import RAW, STAGING, Warehouse


def find_damaged_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``source_table`` and ``file_name`` of each file whose latest load had an invalid record.

    Files that have since been withdrawn are excluded.
    """
    return warehouse.table(RAW, DAMAGED_TABLE).rows()


def find_files_like(pattern: str, warehouse: Warehouse) -> DataFrame:
    """Return the ``source_table`` and ``file_name`` of each loaded file whose name matches a SQL LIKE pattern."""
    loaded_files = union_all(
        _read_raw_rows(warehouse, delivery).select(
            F.lit(delivery.name).alias("source_table"), "file_name"
        )
        for delivery in DELIVERIES
    )
    return loaded_files.filter(F.col("file_name").like(pattern)).distinct()


def withdraw_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Roll back the given files from the raw and fact tables, and return the deleted fact rows.

    ``files`` has ``source_table`` and ``file_name`` columns. A fact row is retained if the feeds or another file also
    produce it. The fact table is updated first, while the raw rows still identify what to delete, so an interrupted
    run can be retried. Quarantined records are kept for auditing, but the files are no longer marked as damaged, so
    they can be redelivered under the same names.
    """
    fact, files = get_deduplicated_fact_table(warehouse), broadcast_if_small(
        written(files.distinct())
    )

    def get_file_names(delivery: Delivery) -> DataFrame:
        return files.filter(F.col("source_table") == delivery.name).select("file_name")

    def filter_raw_rows(delivery: Delivery, how: str) -> DataFrame:
        return skew_aware_join(
            _read_raw_rows(warehouse, delivery),
            get_file_names(delivery),
            ["file_name"],
            how,
        )

    def remove_raw_rows(delivery: Delivery) -> None:
        for table in (
            warehouse.table(STAGING, ARRIVAL_TABLES[delivery.feed]),
            raw_table_for(warehouse, delivery),
        ):
            if table.exists() and "file_name" in table.read().columns:
                remove(table, get_file_names(delivery))

    withdrawn_rows = {
        delivery: filter_raw_rows(delivery, "left_semi") for delivery in DELIVERIES
    }
    remaining_orders = RawOrders(
        india_headers=filter_raw_rows(INDIA_ORDERS_CSV, "left_anti"),
        india_details=filter_raw_rows(INDIA_DETAILS_CSV, "left_anti").select(
            *raw.INDIA_ORDER_DETAILS.columns
        ),
        usa=StoredSalesData(warehouse).raw(raw.USA_SALES),
        uk=filter_raw_rows(UK_ORDERS_CSV, "left_anti"),
    )
    orphaned_rows = written(
        _find_orphaned_fact_rows(
            remaining_orders, written(fact_rows_of(withdrawn_rows, remaining_orders))
        )
    )
    remove(fact, orphaned_rows)
    map_concurrently(warehouse.spark, remove_raw_rows, DELIVERIES)
    if (damaged_table := warehouse.table(RAW, DAMAGED_TABLE)).exists():
        remove(damaged_table, files)
    return orphaned_rows


def _read_raw_rows(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Read a raw table, adding a null ``file_name`` if needed. The column only exists after the first delivery."""
    df = raw_table_for(warehouse, delivery).rows()
    return (
        df
        if "file_name" in df.columns
        else df.withColumn("file_name", F.lit(None).cast("string"))
    )


def _find_orphaned_fact_rows(orders: RawOrders, fact_rows: DataFrame) -> DataFrame:
    """Return the ``fact_rows`` that cannot be derived from ``orders``, recomputing only the affected orders."""
    affected_orders = RawOrders(*map(key_filter(fact_rows, ["order_id"]), orders))
    return find_missing_keys(
        fact_rows,
        conform_all_regions(deduplicate_headers(affected_orders)),
        FACT_COLUMNS,
    )

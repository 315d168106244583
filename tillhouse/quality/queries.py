"""Quality checks and repairs for the sales data at ``data_dir``. Tables are written to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.sales_data import open_sales
from tillhouse.quality import gate, orphans, repairs
from tillhouse.sources.feeds import (
    INDIA_ORDER_DETAILS,
    INDIA_ORDERS,
    UK_ORDERS,
    USA_ORDERS,
)
from tillhouse.sources.warehouse import TRANSFORMED, Warehouse


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's order lines against the quality rules, overall and per month.

    A load succeeds even when a region stops sending a column. This check catches that before publishing.
    """
    return gate.check_rules(open_sales(spark, data_dir).lines())


def repaired_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the USA and UK order lines with malformed numbers and implausible prices repaired.

    This recovers sales and losses that become null in the raw layer and corrects 100x data entry errors.
    """
    sales = open_sales(spark, data_dir)
    lines = repairs.repair_lines(sales.table(USA_ORDERS), sales.table(UK_ORDERS))
    return Warehouse.scratch(spark).store(TRANSFORMED, repairs.REPAIRED_TABLE, lines)


def india_orphan_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a matching header, or at least an estimated date, for each orphaned India order.

    These sales are missing from every mart, and a date shows which month's target they would count towards.
    """
    sales = open_sales(spark, data_dir)
    return orphans.recover_orphans(
        sales.table(INDIA_ORDERS), sales.table(INDIA_ORDER_DETAILS)
    )

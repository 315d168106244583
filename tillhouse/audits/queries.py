"""Data quality audits of the sales data at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import (
    anomalies,
    completeness,
    conflicts,
    drift,
    profiles,
    reconciliation,
    row_ids,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans import raw
from tillhouse.plans.order_lines import select_first_headers
from tillhouse.plans.sales_data import open_sales
from tillhouse.sources.feeds import (
    FEEDS,
    INDIA_ORDER_DETAILS,
    INDIA_ORDERS,
    USA_ORDER_CHANGES,
    USA_ORDERS,
)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's string columns for nulls, blanks, padding, cardinality and most frequent value.

    Use this to explore a feed before writing quality rules for it.
    """
    sales = open_sales(spark, data_dir)
    return profiles.profile_columns({feed.name: sales.table(feed) for feed in FEEDS})


def lenient_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USA and UK source strings that become null when cast to a number.

    The load silently drops these values, which understates the totals.
    """
    sales = open_sales(spark, data_dir)
    return union_all(
        profiles.find_failed_conversions(table, sales.table(table.feed))
        for table in (raw.USA_SALES, raw.UK_SALES)
    )


def india_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find India orders whose lines are dropped or duplicated by the header join.

    A missing header drops an order's sales, and a conflicting header double-counts them.
    """
    sales = open_sales(spark, data_dir)
    return reconciliation.find_india_join_issues(
        sales.table(INDIA_ORDERS), sales.table(INDIA_ORDER_DETAILS)
    )


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each region's row count and sales across rounding, the header join and deduplication.

    This explains the difference between a region's source totals and the marts.
    """
    return reconciliation.sales_by_stage(open_sales(spark, data_dir).table)


def merged_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that are deduplicated in the fact table, and the sales removed as a result.

    The fact table has no line ID, so it cannot distinguish a resent line from a second, identical sale.
    """
    return reconciliation.find_merged_lines(open_sales(spark, data_dir).raw_orders())


def target_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find India months and categories with a missing, unused, duplicate or null target.

    The target mart omits unused targets and repeats the sales for each duplicate target.
    """
    sales = open_sales(spark, data_dir)
    return anomalies.find_target_coverage_issues(sales.fact(), sales.targets())


def uk_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UK order lines priced above ten times or below one tenth of their product's median.

    A single misplaced decimal point can put a product at the top of the ranking.
    """
    return anomalies.find_price_outliers(open_sales(spark, data_dir).lines("uk"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's daily line count as a spike, a drop or normal.

    A truncated or duplicated export loads without any error.
    """
    return anomalies.detect_volume_anomalies(open_sales(spark, data_dir).lines())


def delivery_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift in nulls, values and formats between delivered files and their feed.

    This detects upstream format changes before they produce nulls in the raw layer.
    """
    return drift.compute_delivery_drift(open_sales(spark, data_dir).table)


def usa_row_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USA row IDs that don't map one-to-one to order lines, and flag those in the change log.

    A change to such an ID replaces too many or too few lines.
    """
    sales = open_sales(spark, data_dir)
    return row_ids.find_row_id_issues(
        sales.table(USA_ORDERS), sales.table(USA_ORDER_CHANGES)
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each feed's order number sequence, with the order dates before and after each gap.

    Totals reconcile across layers even when a region's export is missing orders; only the gaps reveal them.
    """
    sales = open_sales(spark, data_dir)
    india_orders = select_first_headers(sales.table(INDIA_ORDERS)).selectExpr(
        "'india' AS feed", "order_id", "order_date"
    )
    return completeness.find_order_number_gaps(
        sales.retail_lines().select(*india_orders.columns).unionByName(india_orders)
    )


def attribute_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders, locations and products with conflicting attribute values, such as a city in two states.

    Each conflict splits a single entity across several report rows.
    """
    return conflicts.find_attribute_conflicts(open_sales(spark, data_dir).table)


def product_rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose published sales or rank would change if the load kept two decimal places.

    Whole-unit rounding turns prices under 0.50 into zero, so this shows what a switch to two decimals would restate.
    """
    return reconciliation.compute_rounding_impact(open_sales(spark, data_dir).table)

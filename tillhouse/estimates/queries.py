"""Approximate queries over the sales data at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.estimates import sampling, sketches
from tillhouse.plans.sales_data import open_sales
from tillhouse.sources.warehouse import CURATED, Warehouse


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall, from stored monthly sketches.

    Exact distinct counts must reprocess the lines for every period; sketches can be merged without them.
    """
    monthly = sketches.build_monthly_sketches(
        open_sales(spark, data_dir).retail_lines()
    )
    return sketches.estimate_distinct_counts(
        Warehouse.scratch(spark).store(CURATED, sketches.SKETCH_TABLE, monthly)
    )


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line amounts per feed and category.

    This gives dashboards the distribution of amounts in a single scan, without sorting the lines.
    """
    return sketches.estimate_amount_quantiles(open_sales(spark, data_dir).lines())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on at least 0.2% of their feed's lines.

    This identifies popular products and hot keys without counting every product in the long tail.
    """
    return sketches.find_frequent_products(open_sales(spark, data_dir).retail_lines())


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% random sample of orders, stratified by feed and country.

    Auditors get complete orders from even the smallest market, and the same sample on every run.
    """
    return sampling.sample_orders(open_sales(spark, data_dir).lines())

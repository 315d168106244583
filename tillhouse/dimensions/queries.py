"""Dimension queries over the sales data at ``data_dir``. Tables are written to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dimensions import india_customers, products, star_schema
from tillhouse.plans.sales_data import open_sales
from tillhouse.sources.feeds import INDIA_ORDERS
from tillhouse.sources.warehouse import CURATED, Warehouse


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the canonical name and category for each USA and UK product.

    Spelling variants and renames would otherwise split a product across several report rows.
    """
    dimension = products.product_dimension(open_sales(spark, data_dir).retail_lines())
    return Warehouse.scratch(spark).store(CURATED, products.PRODUCT_TABLE, dimension)


def uk_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each UK product price.

    The feed has no price list, so the invoices are the only record of price changes.
    """
    return products.build_price_history(open_sales(spark, data_dir).lines("uk"))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order lines as a star schema, and return each dimension member with its totals.

    Dashboard tools join on compact numeric keys, and their saved filters need those keys to be stable.
    """
    warehouse = Warehouse.scratch(spark)
    star_schema.load_star_schema(open_sales(spark, data_dir).lines(), warehouse)
    return star_schema.compute_member_totals(warehouse)


def india_customer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each India order to a customer by name and location.

    The India feed has no customer id, so this is required to measure repeat business.
    """
    return india_customers.resolve_customers(
        open_sales(spark, data_dir).table(INDIA_ORDERS)
    )

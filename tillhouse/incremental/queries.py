"""Trial runs of the incremental jobs.

Each run loads the feeds from ``data_dir`` into a temporary warehouse, then applies the deliveries or the
change log stored alongside them.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import restatements, withdrawals
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans import raw
from tillhouse.plans.sales_data import open_sales
from tillhouse.refresh import stages, trial
from tillhouse.runtime import run_concurrently
from tillhouse.sources.feeds import USA_ORDER_CHANGES, USA_ORDERS
from tillhouse.sources.warehouse import CURATED, RAW, TRANSFORMED, Warehouse


def usa_monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's USA line count and sales as of the end of every day on which corrections changed them.

    Use this to explain why a previously reported figure differs from the current one.
    """
    sales = open_sales(spark, data_dir)
    return restatements.compute_monthly_restatements(
        sales.table(USA_ORDERS), sales.table(USA_ORDER_CHANGES)
    )

"""Order-level sampling for manual audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import SortedGroups, group_sum, row_number
from tillhouse.plans.order_lines import TOTAL_TYPE


def sample_orders(lines: DataFrame, percent: int = 1, seed: int = 0) -> DataFrame:
    """Sample exactly ``percent`` percent of the orders in each feed and country, rounded up.

    Orders are ranked by a hash of their id, so the sample depends on ``seed`` and the data
    but not on row order or partitioning.
    """
    strata_cols = ["feed", "country"]
    orders = (
        lines.filter("order_id IS NOT NULL")
        .groupBy(*strata_cols, "order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sales_amount").cast(TOTAL_TYPE).alias("order_value"),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), *strata_cols, "order_id"))
    )
    sorted_by_hash = SortedGroups.of(orders, strata_cols, ["lot", "order_id"])
    ranked = sorted_by_hash.with_columns(
        draw=row_number(), stratum_orders=group_sum(F.lit(1))
    ).rows
    return ranked.filter(
        (F.col("draw") - 1) * 100 < F.col("stratum_orders") * percent
    ).drop("lot", "draw")

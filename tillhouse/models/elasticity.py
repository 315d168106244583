"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.order_lines import filter_lines


def estimate_price_elasticity(
    lines: DataFrame, min_lines: int = 30, min_prices: int = 3
) -> DataFrame:
    """Regress log quantity on log price for each product with enough order lines and distinct prices.

    The least-squares fit needs only aggregates, so a product's order lines are never collected in one place.
    """
    valid_lines = filter_lines(
        lines,
        "product_id IS NOT NULL AND quantity > 0 AND unit_price > 0",
        "product_id",
        "quantity",
        "unit_price",
    )
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    quantity_varies = F.min("quantity") < F.max("quantity")
    estimates = valid_lines.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("unit_price").alias("price_count"),
        F.when(quantity_varies, F.regr_slope(log_quantity, log_price))
        .otherwise(0.0)
        .alias("elasticity"),
        F.regr_intercept(log_quantity, log_price).alias("intercept"),
        F.when(quantity_varies, F.regr_r2(log_quantity, log_price)).alias("r_squared"),
    )
    return estimates.filter(
        (F.col("line_count") >= min_lines) & (F.col("price_count") >= min_prices)
    )

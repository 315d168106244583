"""Reconcile returns with each customer's purchases.

Few purchases are followed by a return, so unrelated purchases are filtered out before sorting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import SortedGroups, running_max
from tillhouse.plans.order_lines import UNITS_TYPE, filter_lines
from tillhouse.runtime import written

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
_LINE_COLUMNS = ["order_id", *_CUSTOMER_PRODUCT_KEYS, "order_date", "quantity"]


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before the return, if any.

    Ties are broken by highest quantity, then highest order id. This as-of join uses a running maximum
    to avoid joining each return to every earlier purchase.
    """
    returns = _get_returns(lines)
    join_keys = [*_CUSTOMER_PRODUCT_KEYS, "order_date"]
    quantity = F.col("quantity")
    events = (
        _get_purchases_and_returns(lines, returns)
        .groupBy(*join_keys)
        .agg(
            F.max(
                F.when(quantity > 0, F.struct("order_date", quantity, "order_id"))
            ).alias("bought"),
            F.bool_or(quantity < 0).alias("has_return"),
        )
    )
    with_latest_purchase = SortedGroups.of(
        events, _CUSTOMER_PRODUCT_KEYS, ["order_date"]
    ).with_columns(sale=running_max(F.col("bought")))
    return skew_aware_join(
        returns, with_latest_purchase.rows.filter("has_return"), join_keys, "left"
    ).selectExpr(
        *_LINE_COLUMNS,
        "sale.order_id AS sale_order_id",
        "sale.order_date AS sale_date",
        "sale.quantity AS sale_quantity",
        "datediff(CAST(order_date AS DATE), CAST(sale.order_date AS DATE)) AS days_to_return",
    )


def find_excess_returns(lines: DataFrame) -> DataFrame:
    """Find customers whose cumulative returns of a product ever exceeded their cumulative purchases.

    Each unit can be returned once, on or after its purchase date. The number of unmatched units equals the
    maximum of the daily running total of returned minus purchased units.
    """
    units = F.col("quantity").cast(UNITS_TYPE)
    daily_units = (
        _get_purchases_and_returns(lines, _get_returns(lines))
        .groupBy(*_CUSTOMER_PRODUCT_KEYS, day_of("order_date").alias("day"))
        .agg(
            sum_or_zero(F.when(units > 0, units)).alias("bought"),
            sum_or_zero(F.when(units < 0, -units)).alias("returned"),
        )
    )
    shortfall = F.sum(F.col("returned") - F.col("bought")).over(
        Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS).orderBy("day")
    )
    return (
        daily_units.withColumn("shortfall", shortfall)
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum("bought").alias("bought_units"),
            F.sum("returned").alias("returned_units"),
            F.max("shortfall").alias("excess_units"),
            F.min(F.when(F.col("shortfall") > 0, F.col("day"))).alias(
                "first_excess_day"
            ),
        )
        .filter("excess_units > 0")
    )


def _get_returns(lines: DataFrame) -> DataFrame:
    return written(lines.filter("quantity < 0").select(*_LINE_COLUMNS))


def _get_purchases_and_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Select the dated purchases and returns for customer-product pairs with at least one return."""
    matched_lines = skew_aware_join(
        lines.select(*_LINE_COLUMNS),
        returns.select(*_CUSTOMER_PRODUCT_KEYS).distinct(),
        _CUSTOMER_PRODUCT_KEYS,
        "left_semi",
    )
    return filter_lines(
        matched_lines, "order_date IS NOT NULL AND quantity != 0", *_LINE_COLUMNS
    )

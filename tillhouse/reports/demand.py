"""Product demand classification and promotion uplift reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.dimensions.products import selling_days
from tillhouse.functions.dates import day_of
from tillhouse.functions.numbers import safe_divide
from tillhouse.plans.order_lines import IS_SALE, UNITS_TYPE, filter_lines

# Thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns".
_ADI_THRESHOLD = 1.32
_CV_SQUARED_THRESHOLD = 0.49


def classify_demand_patterns(lines: DataFrame) -> DataFrame:
    """Classify each product by the frequency and variability of its non-zero weekly demand.

    ``mean_interval`` is the average demand interval (ADI) in weeks, and ``size_variation`` is the squared
    coefficient of variation of units in weeks with sales. Frequent demand is ``smooth`` or ``erratic``, and
    infrequent demand is ``intermittent`` or ``lumpy``; only smooth demand suits standard forecasting.
    Products with only one week of sales cannot be classified yet and are labelled ``single``.
    """
    product_keys = ["feed", "product_id"]
    condition = f"product_id IS NOT NULL AND order_date IS NOT NULL AND {IS_SALE}"
    weekly_demand = (
        filter_lines(
            lines, condition, *product_keys, "order_date", "quantity", "sales_amount"
        )
        .groupBy(*product_keys, F.trunc(day_of("order_date"), "week").alias("week"))
        .agg(F.sum(F.col("quantity").cast(UNITS_TYPE)).alias("units"))
    )
    week_count = F.count("*")
    units = F.col("units").cast("double")
    demand_stats = weekly_demand.groupBy(*product_keys).agg(
        week_count.alias("selling_weeks"),
        F.sum("units").alias("total_units"),
        safe_divide(
            F.datediff(F.max("week"), F.min("week")), 7 * (week_count - 1)
        ).alias("mean_interval"),
        (week_count * F.sum(units * units) / (F.sum(units) * F.sum(units)) - 1).alias(
            "size_variation"
        ),
    )
    is_frequent = F.col("mean_interval") < _ADI_THRESHOLD
    is_stable = F.col("size_variation") < _CV_SQUARED_THRESHOLD
    pattern = (
        F.when(F.col("selling_weeks") == 1, "single")
        .when(is_frequent, F.when(is_stable, "smooth").otherwise("erratic"))
        .otherwise(F.when(is_stable, "intermittent").otherwise("lumpy"))
    )
    return demand_stats.withColumn("pattern", pattern)


def compute_promotion_uplift(
    lines: DataFrame,
    min_discount: int = 10,
    suspect_discount: int = 80,
    window_days: int = 7,
    baseline_days: int = 56,
    min_selling_days: int = 10,
) -> DataFrame:
    """Detect promotions in each product's price history and compare their first days with a prior baseline.

    A promotion is a period priced at least ``min_discount`` percent below both adjacent periods. Discounts above
    ``suspect_discount`` are flagged ``is_suspect``, as they are usually data entry errors.

    Prices are observed only through sales, so the last day at the old price and the first at the new price always
    have sales, and the days between have none. All are excluded. ``units`` covers the next ``window_days`` calendar
    days, and ``regular_daily_units`` averages the preceding ``baseline_days``, including days without sales.
    ``unit_uplift`` is the relative increase in daily units, and ``extra_sales`` is the revenue above baseline volume
    at the regular price. Both are null unless the windows fall within the product's sales history and it averages
    at least ``min_selling_days`` per baseline period. Uplift is understated for promotions shorter than the window.
    """
    product_window = Window.partitionBy("product_id")
    epoch_day = F.col("number")
    ordered_window = product_window.orderBy("number")

    def sum_units_between(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("units").over(ordered_window.rangeBetween(start_offset, end_offset)),
            F.lit(0),
        )

    first_day = F.min(epoch_day).over(product_window)
    last_day = F.max(epoch_day).over(product_window)
    has_sufficient_history = (
        (F.lag(epoch_day).over(ordered_window) - first_day >= baseline_days)
        & (last_day - epoch_day >= window_days)
        & (
            F.count("*").over(product_window) * baseline_days
            >= min_selling_days * (last_day - first_day + 1)
        )
    )
    window_metrics = {
        "regular_price": F.lag("unit_price").over(ordered_window),
        "regular_daily_units": F.lag("units_before").over(ordered_window).cast("double")
        / baseline_days,
        "units": sum_units_between(1, window_days),
        "has_evidence": has_sufficient_history,
    }
    price_changes = (
        selling_days(lines)
        .withColumn("number", F.unix_date("day"))
        .withColumn("units_before", sum_units_between(-baseline_days, -1))
        .withColumns(window_metrics)
        .filter("unit_price != regular_price")
        .withColumns(
            {
                "valid_to": F.lead("day").over(ordered_window),
                "price_after": F.lead("unit_price").over(ordered_window),
            }
        )
        .filter("valid_to IS NOT NULL")
    )
    baseline_units = f"regular_daily_units * {window_days}"
    return price_changes.filter(
        f"unit_price * 100 <= least(regular_price, price_after) * {100 - min_discount}"
    ).selectExpr(
        "product_id",
        "day AS valid_from",
        "valid_to",
        "regular_price",
        "unit_price AS promotion_price",
        f"unit_price * 100 < greatest(regular_price, price_after) * {100 - suspect_discount} AS is_suspect",
        "units",
        "regular_daily_units",
        f"if(has_evidence, try_divide(double(units), {baseline_units}) - 1, NULL) AS unit_uplift",
        f"if(has_evidence, double(units) * unit_price - {baseline_units} * regular_price, NULL) AS extra_sales",
    )

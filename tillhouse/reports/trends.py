"""Sales trend reports. Windows run over monthly aggregates, so the number of months bounds each partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.dates import month_of, year_and_month
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.marts import standardize_country
from tillhouse.plans.order_lines import IS_SALE, TOTAL_TYPE, filter_lines
from tillhouse.quality.repairs import is_missing_decimal_point
from tillhouse.runtime import written


def compute_monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute gap-filled monthly sales per country, with month-over-month and year-over-year growth.

    Growth is relative to the absolute value of prior sales, so a recovery from negative net sales is positive.
    """
    monthly_df = (
        standardize_country(fact)
        .groupBy("country", month_of("order_date").alias("month_start"))
        .agg(sum_or_zero("sales_amount").alias("total_sales"))
        .filter("month_start IS NOT NULL")
    )
    filled_df = fill_gaps(
        monthly_df, ["country"], "month_start", "month", ["total_sales"]
    )
    country_window = Window.partitionBy("country").orderBy("month_start")
    sales = F.col("total_sales")
    prior_month, prior_year = (
        F.lag(sales, months_back).over(country_window) for months_back in (1, 12)
    )
    return filled_df.withColumns(year_and_month("month_start")).select(
        "country",
        "year",
        "month",
        sales,
        prior_month.alias("prior_month_sales"),
        prior_year.alias("prior_year_sales"),
        safe_divide(sales - prior_month, F.abs(prior_month)).alias("month_growth"),
        safe_divide(sales - prior_year, F.abs(prior_year)).alias("year_growth"),
        F.sum(sales)
        .over(Window.partitionBy("country", "year").orderBy("month"))
        .alias("year_to_date"),
    )


def compute_price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each feed's monthly sales into four additive effects.

    Products sold in both periods contribute a volume effect (at last year's average price) and a price effect
    (at this year's quantity). Products sold in only one period count as new or lost sales.
    """
    # Emit each month twice: as the current period and as the base period for the same month next year.
    periods_df = _aggregate_product_months(lines).withColumn(
        "is_base", F.explode(F.lit([False, True]))
    )
    products_df = periods_df.groupBy(
        "feed",
        "product_id",
        F.expr("add_months(month_start, if(is_base, 12, 0))").alias("month_start"),
    ).agg(
        F.expr("max(sales) FILTER (WHERE is_base) AS s0"),
        F.expr("max(units) FILTER (WHERE is_base) AS q0"),
        F.expr("max(sales) FILTER (WHERE NOT is_base) AS s1"),
        F.expr("max(units) FILTER (WHERE NOT is_base) AS q1"),
    )
    s0, q0, s1, q1 = map(F.col, ("s0", "q0", "s1", "q1"))
    bridge_df = (
        products_df.withColumns(year_and_month("month_start"))
        .groupBy("feed", "year", "month")
        .agg(
            F.sum(s0).cast(TOTAL_TYPE).alias("prior_sales"),
            F.sum(s1).cast(TOTAL_TYPE).alias("current_sales"),
            sum_or_zero(safe_divide((q1 - q0) * s0, q0)).alias("volume_effect"),
            sum_or_zero(safe_divide(s1 * q0 - s0 * q1, q0)).alias("price_effect"),
            sum_or_zero(F.when(s0.isNull(), s1)).cast(TOTAL_TYPE).alias("new_sales"),
            sum_or_zero(F.when(s1.isNull(), s0)).cast(TOTAL_TYPE).alias("lost_sales"),
        )
    )
    return bridge_df.dropna(subset=["prior_sales", "current_sales"])


def price_index(lines: DataFrame) -> DataFrame:
    """Compute each feed's monthly price index (first month = 100) and its sales deflated to first-month prices.

    This is a chained Törnqvist index: consecutive months are compared over the products sold in both, each weighted
    by its mean sales share. Unlike an average price, it does not treat a shift toward more expensive products as a
    price increase. If no products match, the index carries forward. Price changes are not filtered for outliers,
    but a line at about 100 times its product's most frequent price is corrected for a missing decimal point.
    """
    product_window = Window.partitionBy("feed", "product_id").orderBy("month_start")
    sales = F.col("sales")
    log_price = F.log(safe_divide(F.col("sales"), F.col("units")))
    log_change = log_price - F.lag(log_price).over(product_window)
    is_matched = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    products_df = _aggregate_corrected_product_months(lines).withColumns(
        {
            "log_change": F.when(is_matched, log_change),
            "sales_then": F.when(is_matched, F.lag(sales).over(product_window)),
            "sales_now": F.when(is_matched, sales),
        }
    )
    prior_weighted, current_weighted = (
        safe_divide(F.sum(F.col(name) * F.col("log_change")), F.sum(name))
        for name in ("sales_then", "sales_now")
    )
    monthly_df = products_df.groupBy("feed", "month_start").agg(
        F.count("log_change").alias("matched_products"),
        F.sum(sales).cast(TOTAL_TYPE).alias("total_sales"),
        F.coalesce((prior_weighted + current_weighted) / 2, F.lit(0.0)).alias(
            "log_change"
        ),
    )
    deflator = F.exp(
        F.sum("log_change").over(Window.partitionBy("feed").orderBy("month_start"))
    )
    deflated_df = monthly_df.withColumns(
        {"price_index": 100 * deflator, "real_sales": F.col("total_sales") / deflator}
    )
    return deflated_df.drop("log_change")


def _filter_sale_lines(lines: DataFrame) -> DataFrame:
    return filter_lines(
        lines,
        f"product_id IS NOT NULL AND order_date IS NOT NULL AND {IS_SALE}",
        *("feed", "product_id", "order_date", "quantity", "sales_amount"),
    ).withColumn("month_start", month_of("order_date"))


def _sum_sales_and_units() -> list[Column]:
    return [
        F.sum("sales_amount").alias("sales"),
        F.sum(F.col("quantity").cast("decimal(19,0)")).alias("units"),
    ]


def _aggregate_product_months(lines: DataFrame) -> DataFrame:
    """Aggregate ``sales`` and ``units`` by feed, product and month, excluding returns."""
    return (
        _filter_sale_lines(lines)
        .groupBy("feed", "product_id", "month_start")
        .agg(*_sum_sales_and_units())
    )


def _aggregate_corrected_product_months(lines: DataFrame) -> DataFrame:
    """Aggregate like ``_aggregate_product_months``, correcting prices with a missing decimal point."""
    keys = ["feed", "product_id"]
    price = safe_divide(F.col("sales_amount"), F.col("quantity")).alias("price")
    by_price = _filter_sale_lines(lines).groupBy(*keys, "month_start", price)
    prices_df = written(
        by_price.agg(F.count("*").alias("lines"), *_sum_sales_and_units())
    )
    by_product = (
        prices_df.groupBy(*keys, "price")
        .agg(F.sum("lines").alias("lines"))
        .groupBy(*keys)
    )
    joined_df = skew_aware_join(
        prices_df,
        by_product.agg(
            most_frequent(F.col("price"), F.col("lines")).alias("usual_price")
        ),
        keys,
    )
    corrected_sales = F.when(
        is_missing_decimal_point(F.col("price"), F.col("usual_price")),
        F.expr("round(sales * 0.01, 4)"),
    )
    by_month = joined_df.groupBy(*keys, "month_start")
    return by_month.agg(
        F.sum(corrected_sales.otherwise(F.col("sales"))).alias("sales"),
        F.sum("units").alias("units"),
    )

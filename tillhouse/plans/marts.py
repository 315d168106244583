"""The five reporting marts.

Sums ignore nulls, an all-null sum is null, and null grouping keys form their own group.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.checks import require_conversion
from tillhouse.functions.dates import month_of, read_month_label, year_and_month
from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.ordering import with_rank
from tillhouse.plans.fact import INDIA

TARGET_MART = "india_sales_vs_target"
PRODUCT_MART = "top_products_by_revenue"
MART_NAMES = (
    "sales_by_country",
    "category_performance",
    "monthly_sales_trend",
    TARGET_MART,
    PRODUCT_MART,
)

# Maps source country spellings to standardized reporting names.
COUNTRY_NAMES = {
    "USA": "United States",
    "EIRE": "Ireland",
    "Unspecified": "Unknown",
    "European Community": "Europe",
}

# Maps each aggregate column in the marts to the fact measure it sums.
TOTALS = {
    "total_sales": "sales_amount",
    "total_quantity": "quantity",
    "total_profit": "profit",
}

TARGET_KEYS = ["year", "month", "category"]
PRODUCT_KEYS = ["country", "product_id", "product_name"]

# Unique key of each mart. The target mart has none, because duplicate targets fan out its rows.
MART_KEYS = {
    "sales_by_country": ["country"],
    "category_performance": ["country", "category"],
    "monthly_sales_trend": ["year", "month", "country"],
    PRODUCT_MART: PRODUCT_KEYS,
}


def totals() -> list[Column]:
    """Return the sales, quantity and profit aggregations shared by the marts."""
    return [F.sum(measure).alias(alias) for alias, measure in TOTALS.items()]


def standardize_country(
    df: DataFrame, country_mapping: Mapping[str, str] = COUNTRY_NAMES
) -> DataFrame:
    """Replace country names on an exact match, leaving unmapped values and nulls unchanged."""
    return df.replace(dict(country_mapping), subset=["country"])


def prepare_reporting_rows(fact: DataFrame) -> DataFrame:
    """Standardize country names and add the calendar year and month that reports group by."""
    return standardize_country(fact).withColumns(year_and_month("order_date"))


def filter_country(fact: DataFrame, country: str = INDIA) -> DataFrame:
    """Return the rows that match ``country`` exactly, regardless of source feed."""
    return fact.filter(F.col("country") == country)


def preaggregate_fact(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact table by month, country and category.

    Every mart except the product ranking gives the same result from this aggregate, so those four can share one scan.
    """
    aggregations = (F.sum(measure).alias(measure) for measure in TOTALS.values())
    return fact.groupBy(
        month_of("order_date").alias("order_date"), "country", "category"
    ).agg(*aggregations)


def sales_by_country(fact: DataFrame) -> DataFrame:
    """Aggregate totals by country. Profit is null for countries that appear only in the UK feed."""
    return standardize_country(fact).groupBy("country").agg(*totals())


def with_profit_margin(totals_df: DataFrame) -> DataFrame:
    """Add profit as a fraction of sales: 0 if sales are zero or null, otherwise null if profit is null."""
    sales = F.col("total_sales")
    margin = F.when(sales != 0, F.col("total_profit") / sales).otherwise(0)
    return totals_df.withColumn("profit_margin", margin.cast("decimal(38,6)"))


def category_performance(fact: DataFrame) -> DataFrame:
    """Compute totals and profit margin by country and category. UK lines have a null category."""
    return with_profit_margin(
        standardize_country(fact).groupBy("country", "category").agg(*totals())
    )


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Aggregate totals by calendar month and country. Rows with a null date have a null year and month."""
    return (
        prepare_reporting_rows(fact).groupBy("year", "month", "country").agg(*totals())
    )


def target_calendar(targets: DataFrame) -> DataFrame:
    """Add ``target_date``, ``year`` and ``month`` to the raw targets. Any invalid month label fails the job."""
    label = F.col("order_month")
    parsed_targets = targets.withColumn(
        "target_date",
        require_conversion(read_month_label(label), label, "target month"),
    )
    return force_evaluation(parsed_targets).withColumns(year_and_month("target_date"))


def with_trading_activity(monthly_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add India's distinct order count and number of days with orders, joined on ``year`` and ``month``."""
    activity = (
        headers.withColumns(year_and_month("order_date"))
        .groupBy("year", "month")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(order_date)))) AS trading_days"),
        )
    )
    return monthly_df.join(activity, ["year", "month"], "left").fillna(
        0, ["order_count", "trading_days"]
    )


def get_max_targets(targets: DataFrame) -> DataFrame:
    """Return the maximum non-null ``target_amount`` per month and category, so duplicates are not double-counted."""
    return (
        target_calendar(targets)
        .groupBy(*TARGET_KEYS)
        .agg(F.max("target_amount").alias("target_amount"))
        .dropna()
    )


def india_monthly_actuals(fact: DataFrame) -> DataFrame:
    """Aggregate India's sales and fact row count by month and category.

    Country standardization does not affect India, so it is skipped to allow predicate pushdown.
    """
    india = filter_country(fact).withColumns(year_and_month("order_date"))
    aggregations = F.sum("sales_amount").alias("actual_sales"), F.count("*").alias(
        "fact_rows"
    )
    return india.groupBy(*TARGET_KEYS).agg(*aggregations)


def india_sales_vs_target(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Left join India's monthly sales per category to their targets; variance is positive above target.

    Sales without a target are kept, targets without sales are dropped, and duplicate targets each produce a row.
    """
    monthly_targets = target_calendar(targets).select(*TARGET_KEYS, "target_amount")
    joined = india_monthly_actuals(fact).join(monthly_targets, TARGET_KEYS, "left")
    return joined.selectExpr(
        *TARGET_KEYS,
        "actual_sales",
        "target_amount",
        "actual_sales - target_amount AS variance"
    )


def actuals_beside_targets(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Full outer join India's actuals and targets by month and category, aggregating duplicate targets into one row."""
    target_stats = (
        target_calendar(targets)
        .groupBy(*TARGET_KEYS)
        .agg(
            F.count("*").alias("target_rows"),
            F.min("target_amount").alias("min_target"),
            F.max("target_amount").alias("max_target"),
        )
    )
    joined = india_monthly_actuals(fact).join(target_stats, TARGET_KEYS, "full")
    return joined.dropna(subset=TARGET_KEYS).fillna(0, ["fact_rows", "target_rows"])


def product_sales(fact: DataFrame) -> DataFrame:
    """Aggregate totals by country, product ID and name. India has no product data, so it yields a single row."""
    return standardize_country(fact).groupBy(*PRODUCT_KEYS).agg(*totals())


def top_products_by_revenue(fact: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Return each product's totals and revenue rank within its country. No top-N limit is applied."""
    return rank_products(product_sales(fact), nulls_first)


def rank_products(products: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Rank products within each country by descending sales, breaking ties by ID and name.

    Products with null sales rank first unless ``nulls_first`` is false.
    """
    sort_desc = F.desc_nulls_first if nulls_first else F.desc_nulls_last
    sort_order = [
        sort_desc("total_sales"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("product_name"),
    ]
    ranked = with_rank(products, "product_rank", ["country"], sort_order)
    return ranked.withColumn("product_rank", F.col("product_rank").cast("int"))

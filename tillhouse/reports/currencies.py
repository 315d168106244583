"""Sales in USD for cross-region comparison. Order lines are aggregated by day before joining exchange rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, year_and_month
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans.order_lines import TOTAL_TYPE

# Source currency of each regional feed.
CURRENCIES = {"india": "INR", "usa": "USD", "uk": "GBP"}


def sales_in_usd(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Return USD sales and profit per month and country, using the latest rate as of each order date.

    Lines are aggregated by day before joining the rates, and each total is rounded only once. Lines
    without a rate are excluded from the totals and counted in ``unconverted_lines``.
    """
    daily_df = _daily_totals_with_rates(lines, exchange_rates, "country").withColumns(
        year_and_month("order_day")
    )
    return daily_df.groupBy("year", "month", "country").agg(
        F.sum("lines").alias("line_count"),
        sum_or_zero(F.when(F.isnull("rate"), F.col("lines"))).alias(
            "unconverted_lines"
        ),
        _sum_in_usd("sales").alias("sales_usd"),
        _sum_in_usd("profit").alias("profit_usd"),
    )


def constant_currency_growth(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Return year-over-year sales growth per feed and month, in USD and in constant currency.

    ``currency_effect`` is the month's USD sales minus its local sales at the average rate a year earlier.
    Lines without a rate and months without prior-year sales are excluded.
    """
    monthly_df = (
        _daily_totals_with_rates(lines, exchange_rates)
        .filter("rate IS NOT NULL AND order_day IS NOT NULL")
        .withColumns(year_and_month("order_day"))
        .groupBy("feed", "year", "month")
        .agg(
            F.sum("sales").cast(TOTAL_TYPE).alias("local_sales"),
            _sum_in_usd("sales").alias("sales_usd"),
        )
    )
    prior_year_window = (
        Window.partitionBy("feed", "month").orderBy("year").rangeBetween(-1, -1)
    )
    local_sales = F.col("local_sales")
    sales_usd = F.col("sales_usd")
    prior_local_sales = F.col("prior_local_sales")
    prior_sales_usd = F.col("prior_sales_usd")
    return (
        monthly_df.withColumns(
            {
                f"prior_{name}": F.max(name).over(prior_year_window)
                for name in ("local_sales", "sales_usd")
            }
        )
        .filter(prior_local_sales > 0)
        .withColumns(
            {
                "reported_growth": safe_divide(sales_usd, prior_sales_usd) - 1,
                "constant_currency_growth": safe_divide(local_sales, prior_local_sales)
                - 1,
                "currency_effect": sales_usd
                - prior_sales_usd * safe_divide(local_sales, prior_local_sales),
            }
        )
    )


def _daily_totals_with_rates(
    lines: DataFrame, exchange_rates: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate line count, sales and profit by feed, day and ``keys``, and add each day's USD ``rate``."""
    daily_df = (
        lines.groupBy("feed", *keys, day_of("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales_amount").alias("sales"),
            F.sum("profit").alias("profit"),
        )
        .withColumn("currency", F.col("feed"))
        .replace(CURRENCIES, subset=["currency"])
    )
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast("decimal(12,6)")).otherwise(
        F.col("usd_per_unit")
    )
    return _with_latest_rate(daily_df, exchange_rates).withColumn("rate", rate)


def _sum_in_usd(amount_col: str) -> Column:
    # decimal(25,4) is the widest type that Spark can multiply by a rate without losing scale.
    return F.sum(F.col(amount_col).cast("decimal(25,4)") * F.col("rate")).cast(
        "decimal(38,2)"
    )


def _with_latest_rate(daily_df: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Perform an as-of join with two equi-joins: forward-fill the rates and clamp dates to the last rate date."""
    valid_rates = exchange_rates.filter("usd_per_unit IS NOT NULL")
    filled_rates = fill_gaps(valid_rates, ["currency"], "rate_date", "day", measures=[])
    last_rate_dates = valid_rates.groupBy("currency").agg(
        F.max("rate_date").alias("last_rate_date")
    )
    rate_date = F.when(F.isnotnull("order_day"), F.least("order_day", "last_rate_date"))
    clamped_df = skew_aware_join(
        daily_df, last_rate_dates, ["currency"], "left"
    ).withColumn("rate_date", rate_date)
    return skew_aware_join(clamped_df, filled_rates, ["currency", "rate_date"], "left")

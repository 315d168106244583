"""Monthly sales forecasts: a country's recent sales level multiplied by its feed's seasonality and growth factors.

Seasonality is estimated per feed because most countries have too few sales for a reliable estimate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of, months_apart
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import join_null_safe
from tillhouse.plans.order_lines import TOTAL_TYPE, filter_lines
from tillhouse.runtime import checkpoint_dataframe

_RUN_KEYS = ["feed", "kind"]


def forecast_sales(
    lines: DataFrame, horizon: int = 6, max_growth: float = 2.0
) -> DataFrame:
    """Produce two forecasts of ``horizon`` months per feed and country, each based on the preceding months.

    The ``backtest`` covers the feed's last months and includes actual sales. The ``future`` forecast starts where the
    backtest ends. Year-over-year growth or decline is capped at a factor of ``max_growth``, because larger changes,
    such as in a feed's first year, are unlikely to recur. Pass infinity to disable the cap.
    """
    monthly_sales = checkpoint_dataframe(
        filter_lines(
            lines,
            "order_date IS NOT NULL",
            "feed",
            "country",
            "order_date",
            "sales_amount",
        )
        .groupBy("feed", "country", month_of("order_date").alias("month_start"))
        .agg(sum_or_zero("sales_amount").cast(TOTAL_TYPE).alias("sales"))
    )
    origins_expr = f"stack(2, 'backtest', add_months(last, {1 - horizon}), 'future', add_months(last, 1))"
    # Two rows per feed, so this is small enough to broadcast.
    forecast_origins = (
        monthly_sales.groupBy("feed")
        .agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
        .selectExpr("*", f"{origins_expr} AS (kind, origin)")
        .select(
            *_RUN_KEYS, "origin", months_apart("first", "origin").alias("known_months")
        )
    )
    sales_with_age = monthly_sales.join(
        F.broadcast(forecast_origins), "feed"
    ).withColumns(
        {
            "age": months_apart("month_start", "origin"),
            "sales": F.col("sales").cast("double"),
        }
    )
    level = F.expr(
        "sum(sales / least(known_months, 12)) FILTER (WHERE age BETWEEN 1 AND 12)"
    )
    forecast_months = F.sequence(
        "origin", F.add_months("origin", horizon - 1), F.expr("INTERVAL 1 MONTH")
    )
    forecast_inputs = (
        sales_with_age.groupBy(*_RUN_KEYS, "origin", "country")
        .agg(level.alias("level"))
        .withColumn("month_start", F.explode(forecast_months))
        .withColumn("month", F.month("month_start"))
        .join(
            _monthly_factors(sales_with_age, max_growth), [*_RUN_KEYS, "month"], "left"
        )
    )
    return join_null_safe(
        forecast_inputs, monthly_sales, ["feed", "country", "month_start"], "left"
    ).selectExpr(
        "feed",
        "country",
        "month_start",
        "kind",
        "if(kind = 'backtest', coalesce(sales, 0), NULL) AS actual_sales",
        "coalesce(level, 0) * coalesce(factor, 1) AS forecast_sales",
    )


def _monthly_factors(sales_with_age: DataFrame, max_growth: float) -> DataFrame:
    """Return each calendar month's seasonal index times damped annual growth, using the feed's full years of data."""
    monthly_totals = (
        sales_with_age.filter("age BETWEEN 1 AND known_months DIV 12 * 12")
        .groupBy(*_RUN_KEYS, F.month("month_start").alias("month"))
        .agg(
            F.expr("greatest(sum(sales), 0) AS all_years"),
            F.expr("sum(sales) FILTER (WHERE age <= 12) AS last_year"),
            F.expr("sum(sales) FILTER (WHERE age BETWEEN 13 AND 24) AS year_before"),
        )
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy(*_RUN_KEYS))
        for name in ("all_years", "last_year", "year_before")
    }
    seasonal_index = F.try_divide(12 * F.col("all_years"), totals["all_years"])
    growth = F.coalesce(
        F.try_divide(totals["last_year"], totals["year_before"]), F.lit(1.0)
    )
    damped_growth = F.sqrt(
        F.least(F.greatest(growth, F.lit(1 / max_growth)), F.lit(max_growth))
    )
    return monthly_totals.select(
        *_RUN_KEYS, "month", (seasonal_index * damped_growth).alias("factor")
    )

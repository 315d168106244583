"""Fiscal-year attainment and state-level allocation of India's monthly sales targets per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of, year_and_month
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.ordering import SortedGroups, group_sum, running_sum
from tillhouse.plans.marts import (
    TARGET_KEYS,
    actuals_beside_targets,
    filter_country,
    get_max_targets,
)

FISCAL_YEAR_START_MONTH = 4


def compute_fiscal_target_attainment(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute India's fiscal year-to-date sales, targets and attainment per category.

    The fiscal year runs from April to March. If a month has multiple targets, the maximum is used.
    """
    monthly_df = actuals_beside_targets(fact, targets).selectExpr(
        "category",
        "year",
        "month",
        f"if(month >= {FISCAL_YEAR_START_MONTH}, year, year - 1) AS fiscal_year",
        "coalesce(actual_sales, 0) AS actual_sales",
        "coalesce(max_target, 0) AS target_amount",
    )
    ytd_window = Window.partitionBy("category", "fiscal_year").orderBy("year", "month")
    ytd_actual = F.sum("actual_sales").over(ytd_window)
    ytd_target = F.sum("target_amount").over(ytd_window)
    ytd_df = monthly_df.withColumns(
        {"actual_to_date": ytd_actual, "target_to_date": ytd_target}
    )
    return ytd_df.withColumn(
        "attainment", safe_divide(F.col("actual_to_date"), F.col("target_to_date"))
    )


def allocate_to_states(
    fact: DataFrame, targets: DataFrame, lookback_months: int = 12
) -> DataFrame:
    """Allocate each target across states and compare the allocations with actual sales.

    States are weighted by their sales in the preceding ``lookback_months``. Allocations are whole rupees that sum
    to the target, because each is the difference between two rounded running totals. A state without positive prior
    net sales gets 0. A target with no sales history gets null allocations; if the target month has no sales either,
    it produces a single row with a null state.
    """
    lag, sales = F.col("lag"), F.col("sales")
    state_sales_df = (
        filter_country(fact)
        .groupBy(month_of("order_date").alias("sold_in"), "category", "state")
        .agg(F.sum("sales_amount").alias("sales"))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(lookback_months))))
        .withColumn("planned_for", F.add_months("sold_in", lag))
        .withColumns(year_and_month("planned_for"))
        .groupBy(*TARGET_KEYS, "state")
        .agg(
            F.greatest(F.sum(F.when(lag > 0, sales)), F.lit(0)).alias("prior_sales"),
            sum_or_zero(F.when(lag == 0, sales)).alias("actual_sales"),
        )
        .join(get_max_targets(targets), TARGET_KEYS, "right")
        .fillna(0, ["prior_sales", "actual_sales"])
    )
    weight = F.col("prior_sales")
    weighted_groups = SortedGroups.of(
        state_sales_df, TARGET_KEYS, ["state"]
    ).with_columns(so_far=running_sum(weight), overall=group_sum(weight))
    upper, lower = (
        f"target_amount * {cumsum} DIV nullif(overall, 0)"
        for cumsum in ("so_far", "(so_far - prior_sales)")
    )
    allocations_df = weighted_groups.rows.selectExpr(
        *TARGET_KEYS,
        "state",
        "prior_sales",
        f"{upper} - {lower} AS state_target",
        "actual_sales",
    )
    return allocations_df.withColumn(
        "variance", F.col("actual_sales") - F.col("state_target")
    )

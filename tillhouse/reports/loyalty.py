"""Customer loyalty reports: revenue movements, repurchase curves and sales concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.functions.numbers import safe_divide, sum_or_zero
from tillhouse.operators.ordering import (
    SortedGroups,
    group_sum,
    row_number,
    running_sum,
)
from tillhouse.plans.order_lines import TOTAL_TYPE, purchases

_CUSTOMER_KEYS = ["feed", "customer_id"]


def compute_revenue_movements(lines: DataFrame) -> DataFrame:
    """Break down the quarter-on-quarter change in sales to known customers by movement type.

    Customers are classified as ``new``, ``returning`` after inactivity, ``lapsed`` since the previous quarter,
    ``grown``, ``steady`` or ``shrunk``. A feed's cumulative change through a quarter equals that quarter's sales.
    """
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS).orderBy("quarter")
    quarterly_sales = (
        purchases(lines)
        .groupBy(
            *_CUSTOMER_KEYS, F.trunc(day_of("order_date"), "quarter").alias("quarter")
        )
        .agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("sales"))
    )
    quarter, sales = F.col("quarter"), F.col("sales")
    prev_active_quarter = F.lag(quarter).over(customer_window)
    next_active_quarter = F.lead(quarter).over(customer_window)
    prev_quarter_sales = F.when(
        prev_active_quarter == F.add_months(quarter, -3),
        F.lag(sales).over(customer_window),
    )
    movement = (
        F.when(prev_active_quarter.isNull(), "new")
        .when(prev_quarter_sales.isNull(), "returning")
        .when(sales > prev_quarter_sales, "grown")
        .when(sales < prev_quarter_sales, "shrunk")
        .otherwise("steady")
    )
    classified = quarterly_sales.withColumns(
        {
            "movement": movement,
            "change": F.coalesce(sales - prev_quarter_sales, sales),
            "lapse": F.when(
                ~next_active_quarter.eqNullSafe(F.add_months(quarter, 3)), "lapsed"
            ),
        }
    )
    stack_expr = (
        "stack(2, quarter, movement, change, add_months(quarter, 3), lapse, -sales)"
    )
    last_quarter = F.max(
        F.when(F.col("movement") != "lapsed", F.col("quarter_start"))
    ).over(Window.partitionBy("feed"))
    return (
        classified.selectExpr(
            "feed", f"{stack_expr} AS (quarter_start, movement, change)"
        )
        .filter("movement IS NOT NULL")
        .groupBy("feed", "quarter_start", "movement")
        .agg(F.count("*").alias("customers"), F.sum("change").alias("sales_change"))
        .withColumn("last_quarter", last_quarter)
        .filter("quarter_start <= last_quarter")
        .drop("last_quarter")
    )


def compute_repurchase_curve(lines: DataFrame) -> DataFrame:
    """Estimate the share of customer purchase days that are followed by a repurchase within ``days`` days.

    Each customer's latest purchase is right-censored. The Kaplan-Meier estimator keeps it in the risk set
    (``waiting``) until the feed's observation period ends; averaging the gaps would understate time to repurchase.
    """
    day = F.col("day")
    gap = F.datediff(
        F.lead(day).over(Window.partitionBy(*_CUSTOMER_KEYS).orderBy(day)), day
    )
    gap_counts = (
        purchases(lines)
        .select(*_CUSTOMER_KEYS, day_of("order_date").alias("day"))
        .distinct()
        .withColumn("gap", gap)
        .groupBy("feed", "gap", F.when(F.isnull("gap"), day).alias("open_since"))
        .count()
    )
    feed_window = Window.partitionBy("feed")
    censored_duration = F.datediff(F.max("open_since").over(feed_window), "open_since")
    repurchase_count = F.when(F.isnotnull("gap"), F.col("count"))
    survival_probability = F.product(1 - F.col("repurchases") / F.col("waiting")).over(
        feed_window.orderBy("days")
    )
    return (
        gap_counts.withColumn("days", F.coalesce("gap", censored_duration))
        .groupBy("feed", "days")
        .agg(
            F.sum("count").alias("leaving"),
            sum_or_zero(repurchase_count).alias("repurchases"),
        )
        .withColumn(
            "waiting", F.sum("leaving").over(feed_window.orderBy(F.desc("days")))
        )
        .filter("repurchases > 0")
        .select(
            "feed",
            "days",
            "waiting",
            "repurchases",
            (1 - survival_probability).alias("repurchased_share"),
        )
    )


def compute_customer_concentration(lines: DataFrame) -> DataFrame:
    """Compute sales concentration across known customers per feed and year.

    ``customers_for_half`` is the minimum number of customers accounting for half of sales. ``herfindahl`` is
    the sum of squared sales shares, and ``gini`` ranges from 0 (equal spend) towards 1.
    """
    group_keys = ["feed", "year"]
    customer_sales = (
        purchases(lines)
        .groupBy(*_CUSTOMER_KEYS, F.year("order_date").alias("year"))
        .agg(F.sum("sales_amount").cast(TOTAL_TYPE).alias("sales"))
    )
    sales = F.col("sales")
    rank = F.col("place")
    customer_count = F.count("*")
    sorted_by_sales = SortedGroups.of(
        customer_sales, group_keys, [sales.desc(), "customer_id"]
    )
    ranked = sorted_by_sales.with_columns(
        place=row_number(), so_far=running_sum(sales), overall=group_sum(sales)
    ).rows
    share = safe_divide(sales, F.col("overall"))
    return ranked.groupBy(*group_keys).agg(
        customer_count.alias("customers"),
        F.sum(sales).alias("total_sales"),
        F.min(
            F.when(F.col("so_far") >= F.col("overall") - F.col("so_far"), rank)
        ).alias("customers_for_half"),
        F.max(share).alias("largest_share"),
        F.sum(share * share).alias("herfindahl"),
        ((customer_count + 1 - 2 * F.sum(rank * share)) / customer_count).alias("gini"),
    )

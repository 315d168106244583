"""Daily restatements of monthly USA sales, derived from the change log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, year_and_month
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.incremental.usa_changes import CHANGE_ORDER
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.plans.order_lines import TOTAL_TYPE, exact_sales_amount
from tillhouse.runtime import checkpoint_dataframe

_MONTH_COLUMNS = ["year", "month"]


def compute_monthly_restatements(
    usa_orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return each month's end-of-day line count and sales for every day on which either changed.

    Sales keep four decimal places and duplicate rows are counted. Each version of a line adds a positive delta on
    its start date and a negative delta on its end date, which avoids rebuilding a snapshot for each day.
    """
    states = checkpoint_dataframe(_latest_daily_states(changes))
    first_changes = states.groupBy("row_id").agg(F.min("since").alias("until"))
    initial_states = skew_aware_join(
        usa_orders.select("row_id", "order_date", "sales"),
        first_changes,
        ["row_id"],
        "left",
    )
    interval_totals = (
        union_all([initial_states, states.filter("NOT is_deleted")])
        .withColumns(year_and_month("order_date"))
        .groupBy(*_MONTH_COLUMNS, "since", "until")
        .agg(
            F.count("*").alias("lines"),
            sum_or_zero(exact_sales_amount("usa")).alias("sales"),
        )
    )
    # The original rows have a null start date, so they sort first and form each month's opening balance.
    deltas = interval_totals.selectExpr(
        *_MONTH_COLUMNS,
        "stack(2, since, lines, sales, until, -lines, -sales) AS (day, lines, sales)"
    )
    daily_deltas = (
        deltas.filter("lines > 0 OR day IS NOT NULL")
        .groupBy(*_MONTH_COLUMNS, F.col("day").alias("change_day"))
        .agg(
            F.sum("lines").alias("line_change"),
            F.sum("sales").cast(TOTAL_TYPE).alias("sales_change"),
        )
    )
    running_window = Window.partitionBy(*_MONTH_COLUMNS).orderBy("change_day")
    running_totals = {
        "line_count": F.sum("line_change").over(running_window),
        "total_sales": F.sum("sales_change").over(running_window),
    }
    return daily_deltas.withColumns(running_totals).filter(
        "change_day IS NOT NULL AND (line_change != 0 OR sales_change != 0)"
    )


def _latest_daily_states(changes: DataFrame) -> DataFrame:
    """Return each line's latest state per day, with its validity interval.

    Keeping one row per day bounds the window partition size, even for frequently updated lines.
    """
    latest_state = F.max_by(
        F.struct("is_deleted", "order_date", "sales"), F.struct(*CHANGE_ORDER)
    )
    valid_until = F.lead("since").over(Window.partitionBy("row_id").orderBy("since"))
    daily_states = changes.groupBy("row_id", day_of("changed_at").alias("since")).agg(
        latest_state.alias("state")
    )
    return daily_states.select("row_id", "since", valid_until.alias("until"), "state.*")

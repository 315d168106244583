"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    unit: Literal["day", "month"],
    measures: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Fill in missing periods in each series, from its first period to its last, or to ``until``.

    ``df`` has one row per ``keys`` and ``period_col``, a date, so the date range bounds each window partition.
    Added rows have 0 for the ``measures``; all other columns are forward-filled.
    """
    step = F.expr(f"INTERVAL 1 {unit}")
    start = F.col(period_col)
    span_end = F.lead(start).over(Window.partitionBy(*keys).orderBy(period_col)) - step
    spans_df = df.withColumn(
        "_span_end", F.coalesce(span_end, start if until is None else until)
    )
    exploded_df = spans_df.withColumn(
        "_period", F.explode(F.sequence(start, F.col("_span_end"), step))
    )
    is_observed = F.col("_period") == start
    filled_measures = {
        name: F.when(is_observed, F.col(name)).otherwise(0) for name in measures
    }
    return exploded_df.withColumns(
        {**filled_measures, period_col: F.col("_period")}
    ).drop("_span_end", "_period")

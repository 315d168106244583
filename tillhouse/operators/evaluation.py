"""Control where expressions are evaluated in a query plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def force_evaluation(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Evaluate ``columns`` (all by default) exactly once per row at this point in the plan.

    Spark inlines an expression into each downstream filter that uses it, and skips it for rows that are
    filtered out. The first repeats expensive parsing; the second lets invalid values bypass strict
    validation. Passing the columns through a single-row generator prevents both, within the same codegen
    stage and without a shuffle. Filters on other columns are still pushed down to the scan.
    """
    all_cols = df.columns
    forced_cols = all_cols if columns is None else columns
    if not forced_cols:
        return df
    other_cols = [name for name in all_cols if name not in forced_cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*forced_cols)))).select(
        *all_cols
    )

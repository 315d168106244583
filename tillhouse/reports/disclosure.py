"""Sales by geography for external publication, with small-cell suppression to protect customer privacy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.plans.order_lines import TOTAL_TYPE, purchases
from tillhouse.runtime import written

_GEO_COLUMNS = ["country", "state", "city"]
_CELL_KEYS = ["feed", "quarter_start", *_GEO_COLUMNS]


def compute_publishable_sales(lines: DataFrame, min_customers: int = 5) -> DataFrame:
    """Aggregate quarterly sales to known customers at the finest ``place_level`` with at least ``min_customers``.

    Cells below the threshold or with a null location roll up from city to state, then country, then ``elsewhere``.
    Each sale is counted in exactly one row, so it cannot be recovered by differencing rows.
    If ``elsewhere`` is also below the threshold, its measures are suppressed (set to null).
    """
    remaining_df = written(
        purchases(lines, *_GEO_COLUMNS)
        .withColumn("quarter_start", F.trunc(day_of("order_date"), "quarter"))
        .groupBy(*_CELL_KEYS, "customer_id")
        .agg(F.sum("sales_amount").alias("sales"))
    )
    meets_threshold = F.col("customers") >= min_customers
    publishable_dfs = []
    for level in reversed(_GEO_COLUMNS):
        cells = written(_aggregate_cells(remaining_df, level))
        is_publishable = meets_threshold & F.isnotnull(level)
        publishable_dfs.append(cells.filter(is_publishable))
        rollup_df = join_null_safe(
            remaining_df, cells.filter(~is_publishable), _CELL_KEYS, "left_semi"
        )
        remaining_df = rollup_df.withColumn(level, F.lit(None).cast("string"))
    suppression_exprs = {
        name: F.when(meets_threshold, F.col(name))
        for name in ("customers", "total_sales")
    }
    return union_all(
        [
            *publishable_dfs,
            _aggregate_cells(remaining_df, "elsewhere").withColumns(suppression_exprs),
        ]
    )


def _aggregate_cells(customer_sales: DataFrame, level: str) -> DataFrame:
    return customer_sales.groupBy(*_CELL_KEYS, F.lit(level).alias("place_level")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("sales").cast(TOTAL_TYPE).alias("total_sales"),
    )

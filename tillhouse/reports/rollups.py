"""Precomputed subtotals for dashboards.

Spark replicates each input row once per grouping set, so the fact table is pre-aggregated to the finest grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.spreading import spread
from tillhouse.plans.marts import (
    TOTALS,
    prepare_reporting_rows,
    standardize_country,
    totals,
)

_GEO_LEVELS = ["city", "state", "country", "all"]


def rollup_by_geography(fact: DataFrame) -> DataFrame:
    """Compute city, state, country and grand totals. ``geo_level`` distinguishes subtotals from null locations."""
    geo_cols = ["country", "state", "city"]
    city_totals = (
        standardize_country(fact)
        .groupBy(*geo_cols)
        .agg(F.count("*").alias("line_count"), *totals())
    )
    geo_level = F.get(F.lit(_GEO_LEVELS), F.bit_count(F.grouping_id()))
    rolled_up = city_totals.rollup(*geo_cols).agg(
        geo_level.alias("geo_level"), *_sum_columns("line_count", *TOTALS)
    )
    return rolled_up.select("geo_level", *geo_cols, "line_count", *TOTALS)


def category_year_cube(fact: DataFrame) -> DataFrame:
    """Compute totals and exact order counts for every grouping set of country, category and year.

    ``rolled_up`` is a bitmask of the dimensions a row aggregates over: country = 4, category = 2, year = 1.

    A plain ``cube`` would shuffle every order eight times for the distinct count. Instead, order totals (at most
    one row per order and finest-grain cell) are partitioned by order id first, so deduplication needs no further
    shuffle. Each task then holds eight entries per input row, so the partition count scales with the input size.
    """
    dimensions = ["country", "category", "year"]
    order_totals = spread(
        prepare_reporting_rows(fact).groupBy(*dimensions, "order_id").agg(*totals()),
        ["order_id"],
    )
    exploded = order_totals.withColumn(
        "rolled_up", F.explode(F.lit(list(range(8))))
    ).withColumns(
        {
            dim: F.expr(f"if(rolled_up & {bit} = 0, {dim}, NULL)")
            for dim, bit in zip(dimensions, (4, 2, 1), strict=True)
        }
    )
    return exploded.groupBy("rolled_up", *dimensions).agg(
        F.count_distinct("order_id").alias("order_count"), *_sum_columns(*TOTALS)
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]

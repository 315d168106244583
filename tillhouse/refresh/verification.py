"""Read-only reconciliation checks for a refreshed warehouse."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.plans import raw
from tillhouse.plans.fact import FACT_TABLE, INDIA, global_sales_order
from tillhouse.plans.marts import MART_NAMES, TARGET_MART, TOTALS
from tillhouse.plans.sales_data import StoredSalesData
from tillhouse.refresh.stages import DEDUPLICATED
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.warehouse import (
    CURATED,
    LAYERS,
    RAW,
    STAGING,
    TRANSFORMED,
    Warehouse,
)

# Maps each of the sixteen refreshed tables to the amount column used for its control total.
CONTROL_AMOUNTS = {
    **{(STAGING, feed.name): None for feed in FEEDS},
    (RAW, raw.INDIA_ORDERS.name): None,
    (RAW, raw.INDIA_ORDER_DETAILS.name): "amount",
    (RAW, raw.INDIA_SALES_TARGETS.name): "target_amount",
    (RAW, raw.USA_SALES.name): "sales",
    (RAW, raw.UK_SALES.name): "unit_price",
    (TRANSFORMED, FACT_TABLE): "sales_amount",
    **{
        (CURATED, mart): "actual_sales" if mart == TARGET_MART else "total_sales"
        for mart in MART_NAMES
    },
}


def control_totals(warehouse: Warehouse, layers: Collection[str] = LAYERS) -> DataFrame:
    """Return the row count and control total of each stored table in the given layers."""
    return compute_control_totals(
        lambda layer, name: warehouse.table(layer, name).read(), layers
    )


def compute_control_totals(
    read_table: Callable[[str, str], DataFrame], layers: Collection[str] = LAYERS
) -> DataFrame:
    """Compute row counts and control totals, loading each table with ``read_table(layer, name)``."""
    return union_all(
        read_table(layer, name).selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            (
                f"sum({amount_col}) AS amount_total"
                if amount_col
                else "CAST(NULL AS DECIMAL(38,0)) AS amount_total"
            ),
        )
        for (layer, name), amount_col in CONTROL_AMOUNTS.items()
        if layer in layers
    )


def layer_row_counts(
    warehouse: Warehouse, layers: Collection[str] = LAYERS
) -> DataFrame:
    """Return the row count of each table in the given layers without reading any columns."""
    return control_totals(warehouse, layers).drop("amount_total")


def mart_totals_by_country(warehouse: Warehouse) -> DataFrame:
    """Return row counts and totals per stored mart and country. Totals match across all but the India mart."""

    def read_mart_totals(mart: str) -> DataFrame:
        df = warehouse.table(CURATED, mart).read()
        if mart == TARGET_MART:
            return df.selectExpr(
                f"'{mart}' AS mart",
                f"'{INDIA}' AS country",
                "actual_sales AS total_sales",
            )
        return df.selectExpr(f"'{mart}' AS mart", "country", *TOTALS)

    sum_exprs = (F.sum(column).alias(column) for column in TOTALS)
    combined_df = union_all(map(read_mart_totals, MART_NAMES))
    return combined_df.groupBy("mart", "country").agg(
        F.count("*").alias("row_count"), *sum_exprs
    )


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Reconcile each raw, transformed and curated table against its upstream layer.

    Raw and fact tables are checked by row count, and marts by total sales. A failed check sets ``passed``
    to false instead of raising: for example, duplicate India targets duplicate that month's sales.
    """
    fact_df = warehouse.table(TRANSFORMED, FACT_TABLE).read()
    metric_type = fact_df.schema["sales_amount"].dataType
    metrics = [("expected", df) for df in _expected_metrics(warehouse)] + [
        ("actual", df) for df in _actual_metrics(warehouse)
    ]
    return (
        union_all(
            df.select(
                "layer", "table_name", F.col("figure").cast(metric_type).alias(label)
            )
            for label, df in metrics
        )
        .groupBy("layer", "table_name")
        .agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
        .withColumn("passed", F.col("expected") == F.col("actual"))
    )


def _expected_metrics(warehouse: Warehouse) -> list[DataFrame]:
    sales = StoredSalesData(warehouse)
    raw_counts = [
        _compute_metric(sales.current(table.feed), RAW, table.name, F.count("*"))
        for table in raw.RAW_TABLES
    ]

    deduplicate = (
        warehouse.table(TRANSFORMED, FACT_TABLE).version().notes.get(DEDUPLICATED, True)
    )
    fact_df = global_sales_order(sales.raw_orders(), deduplicate, stored=True)
    fact_count = _compute_metric(fact_df, TRANSFORMED, FACT_TABLE, F.count("*"))

    sales_totals = sales.fact().agg(
        sum_or_zero("sales_amount").alias("everywhere"),
        sum_or_zero(F.when(F.col("country") == INDIA, F.col("sales_amount"))).alias(
            "india"
        ),
    )
    mart_totals = sales_totals.withColumn(
        "table_name", F.explode(F.lit(list(MART_NAMES)))
    ).selectExpr(
        f"'{CURATED}' AS layer",
        "table_name",
        f"if(table_name = '{TARGET_MART}', india, everywhere) AS figure",
    )
    return [*raw_counts, fact_count, mart_totals]


def _actual_metrics(warehouse: Warehouse) -> list[DataFrame]:
    metrics = []
    for (layer, name), amount_col in CONTROL_AMOUNTS.items():
        if layer == STAGING:
            continue
        df = warehouse.table(layer, name).read()
        metrics.append(
            _compute_metric(
                df,
                layer,
                name,
                sum_or_zero(amount_col) if layer == CURATED else F.count("*"),
            )
        )
    return metrics


def _compute_metric(
    df: DataFrame, layer: str, name: str, agg_expr: Column
) -> DataFrame:
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        agg_expr.alias("figure"),
    )

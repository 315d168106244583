"""Late-arriving data metrics: the lag from order to delivery, which shows how long monthly totals keep changing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.deliveries import records
from tillhouse.functions.dates import day_of, months_apart
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import find_missing_keys, union_all
from tillhouse.plans.raw import get_raw_table
from tillhouse.runtime import map_concurrently, written
from tillhouse.sources.feeds import (
    INDIA_ORDERS_CSV,
    UK_ORDERS_CSV,
    Delivery,
    InputTable,
)

# India's order detail files are excluded because they have no order date column.
DATED_DELIVERIES = (INDIA_ORDERS_CSV, UK_ORDERS_CSV)

_DATE_IN_FILE_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$"


def compute_lateness(read_table: Callable[[InputTable], DataFrame]) -> DataFrame:
    """Count new records by calendar months from order to delivery, with the cumulative share at each lag.

    Each record is counted once, using the date in the name of the earliest file that contains it. Invalid
    records and those already in the feed are excluded. ``months_late`` is null if either date is unknown.
    """
    spark = read_table(UK_ORDERS_CSV).sparkSession
    new_records = union_all(
        map_concurrently(
            spark, lambda delivery: _new_records(read_table, delivery), DATED_DELIVERIES
        )
    )
    lag_counts = new_records.groupBy(
        "source_table", months_apart("order_day", "delivered_on").alias("months_late")
    ).agg(
        F.count("*").alias("new_records"),
        F.max(F.datediff("delivered_on", "order_day")).alias("max_days_late"),
    )
    window = Window.partitionBy("source_table")
    dated_count = F.sum(F.when(F.isnotnull("months_late"), F.col("new_records")))
    return lag_counts.withColumn(
        "cumulative_share",
        safe_divide(
            dated_count.over(window.orderBy("months_late")), dated_count.over(window)
        ),
    )


def _new_records(
    read_table: Callable[[InputTable], DataFrame], delivery: Delivery
) -> DataFrame:
    columns = delivery.feed.columns
    delivered_on = F.regexp_extract("file_name", _DATE_IN_FILE_NAME, 1).try_cast("date")
    first_seen_df = written(
        records.raw_records(read_table(delivery), delivery)
        .filter("fault IS NULL")
        .groupBy(*columns)
        .agg(F.min(delivered_on).alias("delivered_on"))
    )
    new_records = get_raw_table(delivery.feed).typed(
        find_missing_keys(first_seen_df, read_table(delivery.feed), columns)
    )
    return new_records.withColumns(
        {"source_table": F.lit(delivery.name), "order_day": day_of("order_date")}
    )

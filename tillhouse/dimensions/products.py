"""Product dimension and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.dates import day_of
from tillhouse.plans.order_lines import UNITS_TYPE, filter_lines

PRODUCT_TABLE = "product_dimension"


def product_dimension(lines: DataFrame) -> DataFrame:
    """Return the most frequent name and category, and the first and last sale dates, per feed and product.

    Names are trimmed before comparison, and empty names are ignored. Ties go to the lowest value.
    """
    product_keys = ["feed", "product_id"]
    name = F.nullif(F.trim("product_name"), F.lit("")).alias("name")
    variants = (
        lines.filter("product_id IS NOT NULL")
        .select(*product_keys, name, "category", day_of("order_date").alias("day"))
        .groupBy(*product_keys, "name", "category")
        .agg(
            F.count("*").alias("lines"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    date_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    counts = variants.groupingSets(
        [[*product_keys, "name"], [*product_keys, "category"]],
        *product_keys,
        "name",
        "category",
    ).agg(
        F.sum("lines").alias("lines"),
        (F.grouping("category") == 1).alias("by_name"),
        *date_aggs,
    )
    line_count = F.col("lines")
    return counts.groupBy(*product_keys).agg(
        most_frequent(F.col("name"), line_count).alias("product_name"),
        F.count("name").alias("name_count"),
        most_frequent(F.col("category"), line_count).alias("category"),
        *date_aggs,
        F.sum(F.when(F.col("by_name"), line_count)).alias("line_count"),
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Return the validity period of each product price. The latest period is open-ended."""
    return compute_price_periods(lines).drop("units")


def selling_days(lines: DataFrame) -> DataFrame:
    """Return ``units`` sold and the most frequent price per product and ``day``. Ties go to the lowest price."""
    sales = filter_lines(
        lines,
        "product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0",
        *("product_id", "order_date", "quantity", "unit_price"),
    )
    return (
        sales.groupBy("product_id", day_of("order_date").alias("day"), "unit_price")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.col("quantity").cast(UNITS_TYPE)).alias("units"),
        )
        .groupBy("product_id", "day")
        .agg(
            most_frequent(F.col("unit_price"), F.col("lines")).alias("unit_price"),
            F.sum("units").alias("units"),
        )
    )


def compute_price_periods(lines: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days at the same price into periods, with the ``units`` sold.

    Days without sales don't end a period. Lines are aggregated first, so the windows process one row per product and day.
    """
    day_window = Window.partitionBy("product_id").orderBy("day")
    periods = (
        selling_days(lines)
        .withColumn(
            "changes",
            ~F.lag("unit_price").over(day_window).eqNullSafe(F.col("unit_price")),
        )
        .withColumn("period", F.count_if("changes").over(day_window))
        .groupBy("product_id", "period", "unit_price")
        .agg(
            F.min("day").alias("valid_from"),
            F.count("*").alias("selling_days"),
            F.sum("units").alias("units"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("period")
    )
    return periods.select(
        "product_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "unit_price",
        "selling_days",
        "units",
    )

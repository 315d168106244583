"""Detailed order lines, for analyses that the rounded and deduplicated fact table cannot support.

They retain four decimal places, duplicate lines, the source feed and the customer. Countries are standardized.
Parsing is lenient: values that are malformed or overflow their column type become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import min_struct_nulls_last
from tillhouse.functions.dates import read_day_first_date, read_month_first_time
from tillhouse.functions.numbers import read_bigint, read_decimal, strip_commas
from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import skew_aware_join, never_broadcast
from tillhouse.plans.fact import INDIA
from tillhouse.plans.marts import standardize_country

LINES_TABLE = "order_line_detail"
REGIONS = ("india", "usa", "uk")
# Regions whose order lines include product and customer IDs.
RETAIL_REGIONS = ("usa", "uk")

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(38,4)"
# Quantities are summed as decimals because a bigint sum can overflow.
UNITS_TYPE = "decimal(38,0)"
LINE_COLUMNS = {
    "feed": "string",
    "order_id": "string",
    "order_date": "timestamp_ntz",
    "customer_id": "string",
    "country": "string",
    "state": "string",
    "city": "string",
    "category": "string",
    "sub_category": "string",
    "product_id": "string",
    "product_name": "string",
    "quantity": "bigint",
    "unit_price": AMOUNT_TYPE,
    "discount": AMOUNT_TYPE,
    "sales_amount": AMOUNT_TYPE,
    "profit": AMOUNT_TYPE,
}

# Excludes returns, stock adjustments and lines with unparseable numbers.
IS_SALE = "quantity > 0 AND sales_amount > 0"


def select_first_headers(india_orders: DataFrame) -> DataFrame:
    """Deduplicate India headers, keeping the first per order when sorted by date, state and city, nulls last."""
    return (
        india_orders.filter("order_id IS NOT NULL")
        .withColumn("order_date", read_day_first_date(F.col("order_date")))
        .groupBy("order_id")
        .agg(min_struct_nulls_last("order_date", "state", "city").alias("header"))
        .select("order_id", "header.order_date", "header.state", "header.city")
    )


def parse_india_amounts(india_order_details: DataFrame) -> DataFrame:
    """Parse the numeric columns of India order lines, including lines without a header."""
    return india_order_details.withColumns(
        {
            "quantity": _parse_quantity(),
            "sales_amount": exact_sales_amount("india"),
            "profit": _parse_amount("profit"),
        }
    )


def india_lines(india_orders: DataFrame, india_order_details: DataFrame) -> DataFrame:
    """Return the India order lines that have a header. Headers are deduplicated to prevent join fan-out."""
    joined = skew_aware_join(
        india_order_details,
        never_broadcast(select_first_headers(india_orders)),
        ["order_id"],
    )
    return _align_to_line_schema(
        "india", parse_india_amounts(joined).withColumn("country", F.lit(INDIA))
    )


def usa_lines(usa_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Map every USA row to the order-line schema plus ``extra_columns``. Sales are already net of the discount."""
    parsed_columns = {
        "quantity": _parse_quantity(),
        "discount": _parse_amount("discount"),
        "sales_amount": exact_sales_amount("usa"),
        "profit": _parse_amount("profit"),
    }
    return _align_to_line_schema(
        "usa",
        standardize_country(usa_orders.withColumns(parsed_columns)),
        *extra_columns,
    )


def uk_lines(uk_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Map every UK row to the order-line schema plus ``extra_columns``. Sales are quantity times unit price."""
    parsed_columns = {
        "order_date": read_month_first_time(F.col("invoice_date")),
        "quantity": _parse_quantity(),
        "unit_price": _parse_amount("unit_price"),
        "sales_amount": exact_sales_amount("uk"),
    }
    renames = {
        "invoice_no": "order_id",
        "stock_code": "product_id",
        "description": "product_name",
    }
    return _align_to_line_schema(
        "uk",
        standardize_country(
            uk_orders.withColumns(parsed_columns).withColumnsRenamed(renames)
        ),
        *extra_columns,
    )


def exact_sales_amount(region: str) -> Column:
    """Compute a line's sales amount to four decimal places from the string columns of the region's feed."""
    if region == "uk":
        return (_parse_quantity() * _parse_amount("unit_price")).try_cast(AMOUNT_TYPE)
    return _parse_amount({"india": "amount", "usa": "sales"}[region])


def filter_lines(lines: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Select ``columns`` and filter by ``condition``, which may reference only those columns.

    When the lines are derived directly from the feeds, this parses each date and number once instead of
    re-parsing it for every reference in the condition.
    """
    non_string_columns = [name for name in columns if LINE_COLUMNS[name] != "string"]
    return force_evaluation(lines.select(*columns), non_string_columns).filter(
        condition
    )


def purchases(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return sales with a non-null customer ID and order date, the input to all customer analysis."""
    condition = f"customer_id IS NOT NULL AND order_date IS NOT NULL AND {IS_SALE}"
    return filter_lines(
        lines,
        condition,
        "feed",
        "customer_id",
        "order_date",
        "quantity",
        "sales_amount",
        *extra_columns,
    )


def _parse_amount(column_name: str) -> Column:
    return read_decimal(strip_commas(F.col(column_name)), precision=18, scale=4)


def _parse_quantity() -> Column:
    return read_bigint(strip_commas(F.col("quantity")))


def _align_to_line_schema(region: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast and reorder a feed's columns to match the order-line schema, filling missing columns with nulls."""
    column_exprs = {**{name: name for name in df.columns}, "feed": f"'{region}'"}
    return df.selectExpr(
        *(
            f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in LINE_COLUMNS.items()
        ),
        *extra_columns,
    )

"""Repairs for numeric order line values that the load converts to null or accepts without validation.

Each line lists the repairs applied and keeps its original sales amount, so a repair can be audited or reverted:

* a column name: its value was parsed from a format such as ``$9.50``, ``(3.10)``, ``20%``, ``6 pcs`` or ``two``.
* ``missing_price``: a missing UK price was imputed with the product's modal (most frequent) price for that year.
* ``slipped_point``: a UK price of 50 to 200 times the modal price was divided by 100.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import most_frequent
from tillhouse.functions.numbers import read_decimal
from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import skew_aware_join
from tillhouse.plans import order_lines
from tillhouse.plans.order_lines import AMOUNT_TYPE, LINE_COLUMNS

REPAIRED_TABLE = "repaired_order_lines"

# Spelled-out numbers found in the feeds, in ascending order starting at one.
NUMBER_WORDS = [
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "eleven",
    "twelve",
]

_EXTRAS = ("sales_as_sent", "repairs")


def repair_lines(usa_orders: DataFrame, uk_orders: DataFrame) -> DataFrame:
    """Return all USA and UK order lines, repaired where possible, with ``sales_as_sent`` and ``repairs`` columns."""
    usa = _normalize_numeric_columns(
        usa_orders, "usa", ["sales", "quantity", "discount", "profit"]
    )
    uk = _normalize_numeric_columns(uk_orders, "uk", ["quantity", "unit_price"])
    return order_lines.usa_lines(usa, *_EXTRAS).unionByName(
        _repair_unit_prices(order_lines.uk_lines(uk, *_EXTRAS))
    )


def normalize_numeric_text(text: Column) -> Column:
    """Convert a formatted number to a plain numeric string, or null if it cannot be parsed.

    Handles currency symbols, units, parenthesized negatives, percentages and spelled-out numbers.
    """
    stripped = F.regexp_replace(F.lower(text), r"[$£€₹, ]|(?:pcs|units?) *\z", "")
    numeric_text = F.regexp_replace(
        F.regexp_replace(stripped, r"^\((.*)\)\z", "-$1"), r"%\z", "e-2"
    )
    word_value = F.nullif(
        F.array_position(F.lit(NUMBER_WORDS), stripped), F.lit(0)
    ).cast("string")
    return F.when(
        read_decimal(numeric_text, precision=18, scale=4).isNotNull(), numeric_text
    ).otherwise(word_value)


def is_missing_decimal_point(price: Column, modal_price: Column) -> Column:
    """Check whether a price appears to have been entered without its decimal point."""
    return price.between(modal_price * 50, modal_price * 200)


def _normalize_numeric_columns(
    df: DataFrame, region: str, columns: Sequence[str]
) -> DataFrame:
    """Normalize ``columns`` and record the repairs. Only the few values with non-numeric characters are reparsed."""
    normalized_cols = {
        f"plain_{name}": F.when(
            F.col(name).rlike("[^0-9.,eE+ -]"), normalize_numeric_text(name)
        )
        for name in columns
    }
    labels = (F.when(F.isnotnull(f"plain_{name}"), name) for name in columns)
    return force_evaluation(
        df.withColumns(normalized_cols), list(normalized_cols)
    ).withColumns(
        {
            "sales_as_sent": order_lines.exact_sales_amount(region),
            "repairs": F.array_compact(F.array(*labels)),
            **{name: F.coalesce(f"plain_{name}", name) for name in columns},
        }
    )


def _repair_unit_prices(uk_lines: DataFrame) -> DataFrame:
    join_keys = ["product_id", "year"]
    modal_prices = (
        order_lines.filter_lines(
            uk_lines, "unit_price > 0", "product_id", "order_date", "unit_price"
        )
        .groupBy("product_id", F.year("order_date").alias("year"), "unit_price")
        .count()
        .groupBy(*join_keys)
        .agg(most_frequent(F.col("unit_price"), F.col("count")).alias("usual_price"))
    )
    price = F.col("unit_price")
    modal_price = F.col("usual_price")
    has_decimal_error = is_missing_decimal_point(price, modal_price)
    repair_label = F.when(
        price.isNull() & modal_price.isNotNull(), "missing_price"
    ).when(has_decimal_error, "slipped_point")
    repaired_price = F.when(
        has_decimal_error, (price / 100).cast(AMOUNT_TYPE)
    ).otherwise(F.coalesce(price, modal_price))
    return (
        skew_aware_join(
            uk_lines.withColumn("year", F.year("order_date")),
            modal_prices,
            join_keys,
            "left",
        )
        .withColumns(
            {
                "unit_price": repaired_price,
                "repairs": F.array_compact(F.array_append("repairs", repair_label)),
            }
        )
        .withColumn("sales_amount", (F.col("quantity") * price).try_cast(AMOUNT_TYPE))
        .select(*LINE_COLUMNS, *_EXTRAS)
    )

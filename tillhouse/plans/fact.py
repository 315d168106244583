"""The order-line fact table, which conforms three regions to a common twelve-column schema.

Strings are never trimmed, countries keep their source spelling, returns keep their sign, and amounts stay
in each feed's own currency.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import never_broadcast, union_all
from tillhouse.operators.repeats import deduplicate_rows
from tillhouse.plans import raw
from tillhouse.runtime import written

FACT_TABLE = "global_sales_order"
FACT_COLUMNS = (
    "order_id",
    "order_date",
    "country",
    "state",
    "city",
    "category",
    "sub_category",
    "product_id",
    "product_name",
    "quantity",
    "sales_amount",
    "profit",
)
INDIA = "INDIA"
ORDER_TABLES = (raw.INDIA_ORDERS, raw.INDIA_ORDER_DETAILS, raw.USA_SALES, raw.UK_SALES)
# India order header columns used by the fact table.
HEADER_COLUMNS = ("order_id", "order_date", "state", "city")

_NO_TEXT = "CAST(NULL AS STRING)"


class RawOrders(NamedTuple):
    """The four raw tables used to build the fact table."""

    india_headers: DataFrame
    india_details: DataFrame
    usa: DataFrame
    uk: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[raw.RawTable], DataFrame]) -> "RawOrders":
        return cls(*map(read_table, ORDER_TABLES))

    def checked(self) -> "RawOrders":
        """Force evaluation of lazy strict conversions, so an invalid value fails the job even if its row is unused."""
        return RawOrders(
            force_evaluation(self.india_headers.select(*HEADER_COLUMNS)),
            force_evaluation(self.india_details),
            self.usa,
            force_evaluation(self.uk.drop("customer_id")),
        )


def join_india_order_lines(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join each India order line to all matching headers, dropping null join keys and unmatched rows.

    Neither side is broadcast because both grow with the data; AQE splits partitions skewed by very large orders.
    """
    return never_broadcast(headers).join(details, "order_id")


def conform_india(order_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Map India order lines to the fact schema, with a constant country and null product columns."""
    column_exprs = {
        "country": f"'{INDIA}'",
        "product_id": _NO_TEXT,
        "product_name": _NO_TEXT,
        "sales_amount": "amount",
    }
    return _conform(order_lines, column_exprs, extra_columns)


def conform_usa(usa: DataFrame, *extra_columns: str) -> DataFrame:
    """Map USA order lines to the fact schema. Sales are already net of the discount."""
    return _conform(usa, {"sales_amount": "sales"}, extra_columns)


def conform_uk(uk: DataFrame, *extra_columns: str) -> DataFrame:
    """Map UK order lines to the fact schema.

    Sales are quantity times unit price. State, city, category, sub-category and profit are null.
    """
    money_type = uk.schema["unit_price"].dataType.simpleString()
    column_exprs = {
        **dict.fromkeys(("state", "city", "category", "sub_category"), _NO_TEXT),
        "product_name": "product_description",
        "sales_amount": "quantity * unit_price",
        "profit": f"CAST(NULL AS {money_type})",
    }
    return _conform(uk, column_exprs, extra_columns)


def _conform(
    df: DataFrame, column_exprs: dict[str, str], extra_columns: tuple[str, ...]
) -> DataFrame:
    """Select the fact columns, applying any overrides in ``column_exprs``, followed by ``extra_columns``."""
    column_exprs = {"order_date": "CAST(order_date AS TIMESTAMP_NTZ)", **column_exprs}
    return df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in FACT_COLUMNS),
        *extra_columns,
    )


def conform_all_regions(orders: RawOrders, join_once: bool = False) -> DataFrame:
    """Union all regions in the fact schema, keeping duplicates. ``join_once`` materializes the India join for reuse."""
    india = conform_india(
        join_india_order_lines(
            orders.india_headers.select(*HEADER_COLUMNS), orders.india_details
        )
    )
    if join_once:
        india = written(india, compression="zstd")
    return union_all([india, conform_usa(orders.usa), conform_uk(orders.uk)])


def deduplicate_headers(orders: RawOrders) -> RawOrders:
    """Deduplicate India headers to avoid join fan-out that the fact table would have to deduplicate again."""
    return orders._replace(
        india_headers=orders.india_headers.select(*HEADER_COLUMNS).distinct()
    )


def global_sales_order(
    orders: RawOrders, merge_repeats: bool = True, stored: bool = False
) -> DataFrame:
    """Build the fact table, deduplicating on all twelve columns unless ``merge_repeats`` is false.

    If the orders are materialized (``stored``), duplicates are detected eagerly so that unique rows skip the shuffle.
    """
    if not merge_repeats:
        return conform_all_regions(orders)
    lines = conform_all_regions(deduplicate_headers(orders), join_once=stored)
    return deduplicate_rows(lines) if stored else lines.distinct()

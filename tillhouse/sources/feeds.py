"""Explicit schemas for all inputs. Schemas are never inferred, and every column is nullable."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    """Build a schema with the columns in the given order. Columns not in ``column_types`` are strings."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


@dataclass(frozen=True, eq=False)
class InputTable:
    """A named input with a fixed schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True, eq=False)
class Feed(InputTable):
    """A regional source feed.

    ``path`` is its file or directory, relative to the source directory. A ``tolerant`` feed skips
    malformed records; otherwise a malformed record causes the whole feed to be rejected.
    """

    path: str
    tolerant: bool = False

    @property
    def is_csv(self) -> bool:
        return self.path.endswith(".csv")


@dataclass(frozen=True, eq=False)
class Delivery(InputTable):
    """Unparsed incremental CSV files for a ``feed``: one row per line, with the header as line 1."""

    feed: Feed


INDIA_ORDERS = Feed(
    "india_orders",
    _build_schema("order_id order_date customer_name state city"),
    "india/orders.csv",
)
INDIA_ORDER_DETAILS = Feed(
    "india_order_details",
    _build_schema("order_id amount profit quantity category sub_category"),
    "india/order_details.csv",
)
INDIA_SALES_TARGETS = Feed(
    "india_sales_targets",
    _build_schema("order_month category target"),
    "india/sales_targets.csv",
)
USA_ORDERS = Feed(
    "usa_orders",
    _build_schema(
        "row_id order_id order_date ship_date ship_mode customer_id country city state postal_code region "
        "product_id category sub_category product_name sales quantity discount profit",
        row_id=LongType(),
        order_date=DateType(),
        ship_date=DateType(),
    ),
    "usa/usa_orders.parquet",
)
UK_ORDERS = Feed(
    "uk_orders",
    _build_schema(
        "invoice_no stock_code description quantity invoice_date unit_price customer_id country"
    ),
    "uk/uk_orders.csv",
    tolerant=True,
)
FEEDS = (INDIA_ORDERS, INDIA_ORDER_DETAILS, INDIA_SALES_TARGETS, USA_ORDERS, UK_ORDERS)

FILE_LINES_SCHEMA = _build_schema("file_name line_no line_text", line_no=LongType())
INDIA_ORDERS_CSV = Delivery("india_orders_csv", FILE_LINES_SCHEMA, INDIA_ORDERS)
INDIA_DETAILS_CSV = Delivery(
    "india_details_csv", FILE_LINES_SCHEMA, INDIA_ORDER_DETAILS
)
UK_ORDERS_CSV = Delivery("uk_orders_csv", FILE_LINES_SCHEMA, UK_ORDERS)
DELIVERIES = (INDIA_ORDERS_CSV, INDIA_DETAILS_CSV, UK_ORDERS_CSV)

_CDC_METADATA_SCHEMA = _build_schema(
    "change_id changed_at is_deleted",
    change_id=LongType(),
    changed_at=TimestampNTZType(),
    is_deleted=BooleanType(),
)
USA_ORDER_CHANGES = InputTable(
    "usa_order_changes",
    StructType(_CDC_METADATA_SCHEMA.fields + USA_ORDERS.schema.fields),
)
EXCHANGE_RATES = InputTable(
    "exchange_rates",
    _build_schema(
        "rate_date currency usd_per_unit",
        rate_date=DateType(),
        usd_per_unit=DecimalType(12, 6),
    ),
)

LATER_INPUTS = (*DELIVERIES, USA_ORDER_CHANGES, EXCHANGE_RATES)
INPUT_TABLES = (*FEEDS, *LATER_INPUTS)

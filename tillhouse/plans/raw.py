"""The raw layer: parses each feed's date and numeric columns, preserving all rows and leaving other text unchanged."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.checks import is_failed_conversion, require_conversion
from tillhouse.functions.dates import read_day_first_date, read_month_first_time
from tillhouse.functions.numbers import read_decimal, strip_commas
from tillhouse.sources import feeds


@dataclass(frozen=True)
class NumericConversion:
    """Parsing rules for a numeric column. Unparseable values fail the job if ``strict`` and become null otherwise.

    The decimal scale is 0 if ``whole`` is set, and the load's ``money_scale`` otherwise.
    """

    strict: bool = False
    whole: bool = False
    allows_commas: bool = True
    fault = "number"

    def read(self, source_col: Column, money_scale: int) -> Column:
        cleaned_col = strip_commas(source_col) if self.allows_commas else source_col
        return read_decimal(cleaned_col, scale=0 if self.whole else money_scale)


@dataclass(frozen=True)
class DateTimeConversion:
    """Parsing rules for a date or timestamp column. Parsing is always strict."""

    parse: Callable[[Column], Column]
    strict = True
    fault = "date"

    def read(self, source_col: Column, money_scale: int) -> Column:
        return self.parse(source_col)


@dataclass(frozen=True)
class RawTable:
    """Mapping from a feed to its raw table. ``conversions`` and ``renames`` are keyed by source column name."""

    name: str
    feed: feeds.Feed
    conversions: Mapping[str, NumericConversion | DateTimeConversion]
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [self.renames.get(name, name) for name in self.feed.columns]

    def typed(self, staged_df: DataFrame, money_scale: int = 0) -> DataFrame:
        """Convert and rename the feed's columns, passing other columns through unchanged.

        The default ``money_scale`` rounds amounts to whole units to match the published marts.
        """
        parsed_columns = {}
        for name, conversion in self.conversions.items():
            source_col = F.col(name)
            parsed_col = conversion.read(source_col, money_scale)
            parsed_columns[name] = (
                require_conversion(parsed_col, source_col, f"{self.feed.name}.{name}")
                if conversion.strict
                else parsed_col
            )
        return staged_df.withColumns(parsed_columns).withColumnsRenamed(
            dict(self.renames)
        )

    def loses(self, column_name: str, money_scale: int = 0) -> Column:
        """Return a predicate that is true for staged rows with an unparseable value in ``column_name``."""
        return is_failed_conversion(
            self.conversions[column_name].read(F.col(column_name), money_scale),
            F.col(column_name),
        )

    def fault(self, money_scale: int = 0) -> Column:
        """Return the error type (``date`` or ``number``) for staged rows that would fail ``typed``, otherwise null."""
        strict_conversions = {
            name: conversion
            for name, conversion in self.conversions.items()
            if conversion.strict
        }
        error_types = (
            F.when(self.loses(name, money_scale), conversion.fault)
            for name, conversion in strict_conversions.items()
        )
        return F.coalesce(*error_types, F.lit(None).cast("string"))


INDIA_ORDERS = RawTable(
    "india_orders",
    feeds.INDIA_ORDERS,
    {"order_date": DateTimeConversion(read_day_first_date)},
)
INDIA_ORDER_DETAILS = RawTable(
    "india_order_details",
    feeds.INDIA_ORDER_DETAILS,
    {
        "amount": NumericConversion(strict=True),
        "profit": NumericConversion(strict=True),
        "quantity": NumericConversion(strict=True, whole=True, allows_commas=False),
    },
)
INDIA_SALES_TARGETS = RawTable(
    "india_sales_targets",
    feeds.INDIA_SALES_TARGETS,
    {"target": NumericConversion(strict=True)},
    {"target": "target_amount"},
)
USA_SALES = RawTable(
    "usa_sales_order",
    feeds.USA_ORDERS,
    {
        "sales": NumericConversion(),
        "quantity": NumericConversion(whole=True),
        "discount": NumericConversion(),
        "profit": NumericConversion(),
    },
)
UK_SALES = RawTable(
    "uk_sales_order",
    feeds.UK_ORDERS,
    {
        "quantity": NumericConversion(whole=True, allows_commas=False),
        "invoice_date": DateTimeConversion(read_month_first_time),
        "unit_price": NumericConversion(),
    },
    {
        "invoice_no": "order_id",
        "stock_code": "product_id",
        "description": "product_description",
        "invoice_date": "order_date",
    },
)
RAW_TABLES = (
    INDIA_ORDERS,
    INDIA_ORDER_DETAILS,
    INDIA_SALES_TARGETS,
    USA_SALES,
    UK_SALES,
)


def get_raw_table(feed: feeds.Feed) -> RawTable:
    """Return the raw table definition for ``feed``."""
    return next(table for table in RAW_TABLES if table.feed == feed)

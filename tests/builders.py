"""Builders for small synthetic test inputs. Rows are dicts, and omitted columns default to null."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.plans.order_lines import LINE_COLUMNS
from tillhouse.plans.sales_data import SalesData
from tillhouse.sources import feeds

Rows = Iterable[dict]


def header(order_id="IN-1", order_date="3-5-2023", **values) -> dict:
    return {
        "order_id": order_id,
        "order_date": order_date,
        "state": "North",
        "city": "Alpur",
        **values,
    }


def detail(order_id="IN-1", amount="100", **values) -> dict:
    return {
        "order_id": order_id,
        "amount": amount,
        "profit": "10",
        "quantity": "1",
        "category": "Garden",
        **values,
    }


def target(order_month="May-23", amount="90", category="Garden") -> dict:
    return {"order_month": order_month, "category": category, "target": amount}


def usa_order(row_id=1, sales="50", **values) -> dict:
    defaults = {
        "order_id": f"W-{row_id}",
        "order_date": date(2023, 5, 3),
        "country": "USA",
        "category": "Gadgets",
    }
    return {
        **defaults,
        "row_id": row_id,
        "product_id": "G-1",
        "sales": sales,
        "quantity": "2",
        "profit": "5",
        **values,
    }


def usa_change(change_id, row_id, hour=0, is_deleted=False, **values) -> dict:
    cdc_fields = {
        "change_id": change_id,
        "changed_at": datetime(2025, 4, 1, hour),
        "is_deleted": is_deleted,
    }
    return (
        {**cdc_fields, "row_id": row_id}
        if is_deleted
        else {**cdc_fields, **usa_order(row_id, **values)}
    )


def uk_order(invoice_no="500", invoice_date="5/3/2023 9:05", **values) -> dict:
    defaults = {
        "stock_code": "S1",
        "description": "JUG",
        "quantity": "6",
        "unit_price": "2.55",
        "customer_id": "C1",
    }
    return {
        **defaults,
        "invoice_no": invoice_no,
        "invoice_date": invoice_date,
        "country": "EIRE",
        **values,
    }


def file_lines(file_name: str, *records: str) -> list[dict]:
    """Build one row per line of a source file: a header followed by the records."""
    lines = enumerate(["header", *records], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


def sale(amount=10, **values) -> dict:
    """Build a detailed order line."""
    defaults = {
        "feed": "uk",
        "order_id": "1",
        "order_date": datetime(2024, 1, 1),
        "customer_id": "C1",
        "quantity": 1,
    }
    return {**defaults, "product_id": "P1", "sales_amount": amount, **values}


def arrow_table(schema: StructType, rows: Rows) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(arrow_table(schema, records), schema)


def create_order_lines(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame of detailed order lines, accepting plain numbers for decimal columns."""

    def coerce(name: str, value):
        return (
            Decimal(f"{value:.4f}")
            if value is not None and LINE_COLUMNS[name].startswith("decimal")
            else value
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in LINE_COLUMNS.items())
    return create_dataframe(
        spark,
        schema,
        ({name: coerce(name, value) for name, value in row.items()} for row in rows),
    )


def write_table(path: Path, table: feeds.InputTable, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(arrow_table(table.schema, rows), path)


def create_sales_data(
    spark: SparkSession, data_dir: Path, tables: Mapping[feeds.InputTable, Rows]
) -> SalesData:
    """Write the input tables to ``data_dir`` and return them as ``SalesData``. Omitted tables are empty."""
    for table in feeds.INPUT_TABLES:
        write_table(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return SalesData(spark, str(data_dir))


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)


def write_source_folder(root: Path, *extra_uk_records: str) -> str:
    """Write the five raw regional source files. By default they yield four fact rows with total sales of 1,403."""
    write_file(
        root / feeds.INDIA_ORDERS.path,
        "Order ID,Date,Name,State,City\r\nIN-1,3-5-2023,Asha,,\r\n,,,,\r\n",
    )
    write_file(
        root / feeds.INDIA_ORDER_DETAILS.path,
        'header\nIN-1,"1,234.50",10,1,Garden,\nIN-2,7,1,1,Garden,\n',
    )
    write_file(root / feeds.INDIA_SALES_TARGETS.path, "header\nMay-23,Garden,1000\n")
    write_table(
        root / feeds.USA_ORDERS.path,
        feeds.USA_ORDERS,
        [usa_order(1), usa_order(2, "100")],
    )
    uk_records = [
        "header",
        *["500,S1,JUG,6,5/3/2023 9:05,2.55,C1,EIRE"] * 2,
        "malformed",
        *extra_uk_records,
    ]
    write_file(root / feeds.UK_ORDERS.path, "\n".join(uk_records))
    return str(root)

"""Helpers for month-partitioned tables, so that an update reads and rewrites only the affected partitions."""

import re
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import year_and_month
from tillhouse.sources.warehouse import Table

MONTH_COLUMNS = ["year", "month"]
# A (year, month) partition key. Rows with a null date belong to (None, None).
Month = tuple[int | None, int | None]


def with_month(df: DataFrame, date_column: str = "order_date") -> DataFrame:
    return df.withColumns(year_and_month(date_column))


def ensure_partitioned_by_month(table: Table) -> Table:
    """Return the table, first partitioning it by ``order_date`` month if its current version is unpartitioned."""
    version = table.version()
    if not version.partition_by:
        table.replace(with_month(table.read(version)), MONTH_COLUMNS, version.notes)
    return table


def collect_months(df: DataFrame) -> set[Month]:
    """Collect the distinct ``year`` and ``month`` pairs to the driver (at most twelve per year)."""
    return {tuple(row) for row in df.select(*MONTH_COLUMNS).distinct().collect()}


def in_months(months: Iterable[Month]) -> Column:
    """Build a predicate on the ``year`` and ``month`` columns that matches the given months."""
    month_keys = [0 if year is None else year * 100 + month for year, month in months]
    return F.expr("coalesce(year * 100 + month, 0)").isin(month_keys)


def month_partition_paths(table: Table, months: Collection[Month]) -> list[str]:
    """Return the partition paths for the given months in the table's current version."""

    def parse_month(path: str) -> Month:
        match = re.search(r"/year=(-?\d+)/month=(\d+)$", path)
        return (int(match[1]), int(match[2])) if match else (None, None)

    return [path for path in table.version().paths if parse_month(path) in months]


def read_months(table: Table, months: Collection[Month]) -> DataFrame:
    """Read the partitions for the given months without listing files in any other partition."""
    return table.read(paths=month_partition_paths(table, months))

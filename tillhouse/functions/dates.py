"""Parsing for the feeds' date formats, and arithmetic on timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"((?!0000)\d{4})"
_DAY_FIRST_DATE = rf"^ *+(\d\d?)-(\d\d?)-{_YEAR} *+\z"
_MONTH_FIRST_TIME = rf"^ *+(\d\d?)/(\d\d?)/{_YEAR} (\d\d?:\d\d) *+\z"
_MONTH_LABEL = r"^ *+([A-Za-z]{3})-(\d\d) *+\z"


def read_day_first_date(text: Column) -> Column:
    """Parse a date like ``3-5-2023`` or ``03-05-2023`` (3 May 2023). Return null for other formats or invalid dates."""
    return _reorder_date_parts(text, _DAY_FIRST_DATE, "$3-$2-$1").try_cast("date")


def read_month_first_time(text: Column) -> Column:
    """``4/1/2022 9:05`` as 1 April 2022, 09:05, without a zone; null for anything else."""
    return _reorder_date_parts(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )


def _reorder_date_parts(text: Column, pattern: str, template: str) -> Column:
    """Validate and reorder in one regex pass. A mismatch leaves only the template's separators, which fail to cast."""
    return F.regexp_replace(text, f"{pattern}|(?s:.+)", template)


def read_month_label(text: Column) -> Column:
    """Parse a case-insensitive label like ``Apr-22`` as the first of the month (1970 to 2069), or null if invalid."""
    short_year = F.regexp_extract(text, _MONTH_LABEL, 2)
    century = F.when(short_year >= "70", "-19").otherwise("-20")
    label = F.concat(F.regexp_extract(text, _MONTH_LABEL, 1), century, short_year)
    return F.when(text.rlike(_MONTH_LABEL), F.try_to_date(label, "MMM-yyyy"))


def day_of(col_name: str) -> Column:
    """Return the date part of a timestamp column."""
    return F.col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(day_of(col_name), "month")


def year_and_month(col_name: str) -> dict[str, Column]:
    """Return the ``year`` and ``month`` key columns used by monthly tables."""
    return {"year": F.year(col_name), "month": F.month(col_name)}


def months_apart(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months from ``start_col`` to ``end_col``, ignoring the day of the month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )


def hour_of(col_name: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return day_of(col_name).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(col_name)
    )


def epoch_minute(col_name: str) -> Column:
    """Return wall-clock minutes since the Unix epoch, treating every day as 24 hours."""
    return (
        F.unix_date(day_of(col_name)).cast("bigint") * 1440
        + F.hour(col_name) * 60
        + F.minute(col_name)
    )

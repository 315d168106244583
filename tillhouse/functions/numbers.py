"""Numeric parsing, and arithmetic that follows the warehouse's rules for nulls and zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts tabs, line breaks and non-ASCII digits, which are invalid in the feeds.
_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN = rf"^ *+{_MANTISSA} *+\z"
_SCIENTIFIC = rf"^ *+{_MANTISSA}[eE][+-]?+\d++ *+\z"


def strip_commas(text: Column) -> Column:
    """Remove digit-group separators at any position, so ``1,23,400`` parses the same as ``123,400``."""
    return F.replace(text, F.lit(","))


def read_decimal(text: Column, precision: int = 38, scale: int = 0) -> Column:
    """Parse ``text`` as a decimal, rounding half away from zero. Return null on invalid input or overflow.

    A valid number has digits and an optional sign, decimal point and exponent.
    Leading and trailing spaces are ignored.
    """
    decimal_type = f"decimal({precision},{scale})"
    value = text.try_cast(decimal_type)
    # Rescaling by an exponent such as E-999999999 would stall the task, so handle extreme magnitudes first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-40, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e39, value
    )
    return F.when(text.rlike(_PLAIN), value).when(text.rlike(_SCIENTIFIC), scientific)


def read_bigint(text: Column) -> Column:
    """Parse ``text`` and round to a 64-bit integer. Return null on invalid input or overflow."""
    return read_decimal(text, precision=19).try_cast("bigint")


def sum_or_zero(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def add_skipping_nulls(left: Column, right: Column) -> Column:
    """Add two partial sums with ``sum`` semantics: the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

"""Array expressions whose cost is near-linear in document length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once instead of once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is null or not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + _power_of_two(exponent)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(_ceil_log2_size(sorted_array), F.lit(0), F.lit(-1)),
        F.lit(0),
        advance,
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array by recursive doubling."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total
            + F.coalesce(F.get(totals, i - _power_of_two(exponent)), F.lit(0)),
        )

    return bind(
        values,
        lambda bound: F.aggregate(
            indexes(_ceil_log2_size(bound)), bound.cast("array<long>"), add_shifted
        ),
    )


def _ceil_log2_size(values: Column) -> Column:
    return F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)

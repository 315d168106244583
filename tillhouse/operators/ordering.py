"""Ranks, running sums, lag/lead and percentiles for groups too large for one task.

A Spark window sorts a whole group in one task. Here the rows are range-partitioned by group and sort keys
instead, which splits a large group into consecutive slices. Each function then runs as a window within
a slice, and is combined with a carry value computed from single-row summaries of the group's other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.runtime import checkpoint_dataframe, written

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"
# A slice has at most 2^18 rows. Many small slices hash evenly across tasks, whereas a few large ones cause skew.
_SLICE_BITS = 18


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three steps.

    ``summary`` aggregates a slice. ``carry`` applies a window over the group's slice summaries to compute
    the value each slice needs from the others. ``finish`` combines that value with a window over the slice's rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null ``value`` within the group, including the current row."""
    return SlicedWindowFunction(
        F.sum(value),
        lambda slice_sum, group_window: F.sum(slice_sum).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda preceding_sum, slice_window: (
            F.coalesce(preceding_sum, F.lit(0))
            + F.sum(value).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
        ),
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the cumulative maximum of ``value`` within the group, including the current row and ignoring nulls."""
    return SlicedWindowFunction(
        F.max(value),
        lambda slice_max, group_window: F.max(slice_max).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda preceding_max, slice_window: F.greatest(
            preceding_max,
            F.max(value).over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
        ),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number in the group. Positions in a slice are consecutive, so its rows need no window."""

    def compute_offset(stats: Column, group_window: WindowSpec) -> Column:
        return (
            F.sum(stats["rows"]).over(
                group_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - stats["last"]
        )

    slice_stats = F.struct(F.count("*").alias("rows"), F.max(_POSITION).alias("last"))
    return SlicedWindowFunction(
        slice_stats, compute_offset, lambda offset, _: F.col(_POSITION) + offset
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of ``value`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        F.sum(value),
        lambda slice_sum, group_window: F.sum(slice_sum).over(
            group_window.rowsBetween(*unbounded_frame)
        ),
        lambda total, _: total,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the previous row, or null for the group's first row."""
    return _offset_function(value, F.max_by(value, _POSITION), F.lag)


def lead(value: Column) -> SlicedWindowFunction:
    """Return ``value`` from the next row, or null for the group's last row."""
    return _offset_function(value, F.min_by(value, _POSITION), F.lead)


def _offset_function(
    value: Column, boundary_value: Column, offset_fn: Callable[[Column], Column]
) -> SlicedWindowFunction:
    def finish(carry_value: Column, slice_window: WindowSpec) -> Column:
        is_boundary = offset_fn(F.col(_POSITION)).over(slice_window).isNull()
        return F.when(is_boundary, carry_value).otherwise(
            offset_fn(value).over(slice_window)
        )

    return SlicedWindowFunction(
        boundary_value,
        lambda boundary, group_window: offset_fn(boundary).over(group_window),
        finish,
    )


@dataclass(frozen=True)
class SortedGroups:
    """Rows sorted once within their groups, reusable across any number of sliced window functions."""

    _sliced: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> "SortedGroups":
        """Sort ``df`` within groups. Null is a valid group key, and ``order_by`` must have no ties within a group."""
        sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
            *group_cols, *order_by
        )
        # Range bounds are sampled, so summaries and rows are consistent only if both read the same checkpoint.
        indexed_df = checkpoint_dataframe(
            sorted_df.withColumn(_POSITION, F.monotonically_increasing_id())
        )
        return cls(
            indexed_df.withColumns(
                {
                    _GROUP: F.struct(*group_cols),
                    _SLICE: F.shiftright(_POSITION, _SLICE_BITS),
                }
            )
        )

    def with_columns(self, **functions: SlicedWindowFunction) -> "SortedGroups":
        """Add one column per function, all in a single pass.

        The carry values are materialised so that Spark knows their size. If they are small enough to broadcast
        and no function needs a window, as with ranks and group sums, the rows are not shuffled again.
        """
        group_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        carry_df = written(
            self._sliced.groupBy(_SLICE, _GROUP)
            .agg(
                *(function.summary.alias(name) for name, function in functions.items())
            )
            .withColumns(
                {
                    name: function.carry(F.col(name), group_window)
                    for name, function in functions.items()
                }
            )
        )
        result_cols = {
            name: function.finish(F.col(name), _slice_window())
            for name, function in functions.items()
        }
        return SortedGroups(
            self._sliced.join(carry_df, [_SLICE, _GROUP]).withColumns(result_cols)
        )

    def keep(self, condition: Column, drop_cols: Sequence[str] = ()) -> "SortedGroups":
        """Filter rows and drop columns for another pass, without repeating the global sort."""
        new_position = F.first(_POSITION).over(_slice_window()) + F.row_number().over(
            _slice_window()
        )
        return SortedGroups(
            written(
                self._sliced.filter(condition)
                .drop(*drop_cols)
                .withColumn(_POSITION, new_position)
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding internal ones."""
        return self._sliced.drop(_GROUP, _SLICE, _POSITION)


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_SLICE, _GROUP).orderBy(_POSITION)


def with_rank(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a bigint column that numbers each group's rows from 1 to n, sorted by ``order_by``."""
    return (
        SortedGroups.of(df, group_cols, order_by)
        .with_columns(**{name: row_number()})
        .rows
    )


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Build a cumulative histogram for ``exact_percentile``, with one row per group and distinct ``value``.

    ``value_rows`` is the row count for that value, ``rows_so_far`` the cumulative count up to and including it,
    and ``group_rows`` the group total. ``extra_aggs`` are additional aggregates per value.
    """
    histogram_df = df.groupBy(*group_cols, value).agg(
        F.count("*").alias("value_rows"), *extra_aggs
    )
    row_count = F.col("value_rows")
    sorted_groups = SortedGroups.of(histogram_df, group_cols, [value])
    return sorted_groups.with_columns(
        rows_so_far=running_sum(row_count), group_rows=group_sum(row_count)
    ).rows


def exact_percentile(value: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile of ``value`` at ``percent``."""
    return F.min(
        F.when(
            F.col("rows_so_far") * 100 >= F.col("group_rows") * percent, F.col(value)
        )
    )

"""Join operators that tolerate skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse.functions.numbers import sum_or_zero

MAX_BROADCAST_BYTES = 64 << 20

# Upper bound on a value's size in a Spark row, excluding string contents and nested values.
_BYTES_PER_VALUE = 32
# Bloom filter block layout: number of 64-bit words, target key count, and size in a broadcast table.
_BLOCK_WORDS = 4
_BLOCK_KEYS = 12
_BLOCK_BYTES = 72


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution can always split a hot key in ``left``.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles.
    If ``right`` was just grouped by ``keys``, a plain join would reuse its partitioning instead and
    send all rows for a hot key to one task. A null-safe join hashes its keys differently, which forces
    those shuffles; dropping null keys from ``right`` restores standard equi-join semantics.
    """
    non_null_df = right.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return join_null_safe(left, non_null_df, keys, how)


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. It should be cheap to read and have no map columns."""
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.agg(sum_or_zero(row_bytes)).first()[0] <= max_bytes


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    base_bytes = F.lit(_BYTES_PER_VALUE).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            base_bytes,
        )
    if isinstance(data_type, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                base_bytes,
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            ),
            base_bytes,
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(base_bytes + F.octet_length(value), base_bytes)
    return base_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` passes ``is_broadcastable``; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df, max_bytes) else df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so both sides are shuffled. Use it for DataFrames that grow with the input.

    Spark estimates their size from the files, but rows with repeated strings are many times larger in memory.
    """
    return df.hint("merge")


def key_filter(
    df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[..., DataFrame]:
    """Build a filter that drops rows that cannot match ``df`` on ``keys`` before a large table is shuffled.

    It broadcasts a null-safe blocked Bloom filter, sized to the number of distinct keys. There are no false negatives,
    and the false positive rate is about 1 in 500. The filter is capped at ``max_bytes``, by default enough
    for ten million keys; beyond that, the false positive rate rises gradually. ``df`` should be cheap to read.
    With ``passing=False``, the filter returns the remaining rows, which are guaranteed not to match.
    """
    key_hash = F.xxhash64(*keys)
    distinct_count = df.agg(F.approx_count_distinct(key_hash)).first()[0]
    block_id = F.pmod(
        key_hash,
        F.lit(max(1, min(distinct_count // _BLOCK_KEYS, max_bytes // _BLOCK_BYTES))),
    )
    # Only the lowest six bits of the shift amount are used, so each word gets a different part of the hash.
    one = F.lit(1).cast("long")
    bit_masks = {
        f"_word{n}": F.call_function("shiftleft", one, _top_bits(key_hash, 6 * n + 6))
        for n in range(_BLOCK_WORDS)
    }
    bloom_df = df.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )
    might_contain = reduce(
        and_,
        (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()),
        block_id == F.col("_block"),
    )
    return lambda probe_df, passing=True: probe_df.join(
        F.broadcast(bloom_df), might_contain, "left_semi" if passing else "left_anti"
    )


def _top_bits(hash_value: Column, num_bits: int) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - num_bits).cast("int")


def anti_join(
    left: DataFrame, right: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Perform a null-safe left anti join on all columns of ``right``. Both inputs should be materialised.

    If ``right`` is too large to broadcast, only the ``left`` rows that pass a ``key_filter`` are shuffled.
    """
    keys = right.columns
    if is_broadcastable(right, max_bytes):
        return join_null_safe(left, F.broadcast(right), keys, "left_anti")
    bloom_filter = key_filter(right, keys, max_bytes)
    return join_null_safe(
        bloom_filter(left), never_broadcast(right), keys, "left_anti"
    ).union(bloom_filter(left, passing=False))


def semi_join(
    left: DataFrame, right: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Perform a null-safe left semi join on all columns of ``right``, the complement of ``anti_join``."""
    keys = right.columns
    if is_broadcastable(right, max_bytes):
        return join_null_safe(left, F.broadcast(right), keys, "left_semi")
    return join_null_safe(
        key_filter(right, keys, max_bytes)(left),
        never_broadcast(right),
        keys,
        "left_semi",
    )


def find_missing_keys(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return distinct ``keys`` of ``df`` absent from the much larger ``existing_df``, with each other column's minimum.

    Matching is null-safe. ``df`` is read three times, so it should be materialised. Both sides are unioned before a
    single shuffle, which includes only the existing rows that pass a ``key_filter``.
    """
    candidates_df = (
        existing_df.select(*keys)
        .transform(key_filter(df, keys, max_bytes))
        .withColumn("_stored", F.lit(1))
    )
    combined_df = union_all([df, candidates_df])
    min_exprs = (
        F.min(name).alias(name) for name in combined_df.columns if name not in keys
    )
    return (
        combined_df.groupBy(*keys)
        .agg(*min_exprs)
        .filter("_stored IS NULL")
        .select(*df.columns)
    )

"""Deduplication of wide rows that are mostly unique.

Only a hash of each row is shuffled at first. A row with a unique hash cannot be a duplicate and skips the shuffle.
The rest are compared on all columns, so hash collisions never drop distinct rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import find_missing_keys, key_filter
from tillhouse.operators.spreading import spread
from tillhouse.runtime import written

_HASH = "_row_hash"
# Hashes don't compress, so truncate them. At this width, 1% of ten billion rows collide and need a full comparison.
_HASH_BITS = 40
# Below this many distinct rows, shuffling them directly is faster than detecting duplicates by hash.
_MANY_ROWS = 100_000
# Inserting a row into a Bloom filter costs about as much as shuffling this many hashes.
_FILTER_COST = 3


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, like ``df.distinct()``. ``df`` is read three times, so it should be materialised."""
    hashed_df = _with_hash(df)
    duplicate_filter = _repeat_filter(hashed_df.select(_HASH))
    return (
        duplicate_filter(hashed_df, passing=False)
        .drop(_HASH)
        .union(duplicate_filter(hashed_df).drop(_HASH).distinct())
    )


def find_new_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return distinct rows of ``df`` absent from ``stored``, using null-safe equality. Both are read several times."""
    distinct_count = df.agg(F.approx_count_distinct(F.xxhash64(*df.columns))).first()[0]
    if distinct_count < _MANY_ROWS:
        return find_missing_keys(df, stored, df.columns)
    hashed_df = _with_hash(df)
    incoming_hashes_df = hashed_df.select(_HASH)
    stored_hashes_df = _with_hash(stored.select(*df.columns)).select(_HASH)
    if stored.count() > _FILTER_COST * distinct_count:
        # Materialise the result to avoid rebuilding the Bloom filter on every read.
        stored_hashes_df = written(
            key_filter(incoming_hashes_df, [_HASH])(stored_hashes_df)
        )
    duplicate_filter = _repeat_filter(incoming_hashes_df.union(stored_hashes_df))
    possible_duplicates_df = written(duplicate_filter(hashed_df).drop(_HASH))
    return (
        duplicate_filter(hashed_df, passing=False)
        .drop(_HASH)
        .union(find_missing_keys(possible_duplicates_df, stored, df.columns))
    )


def _with_hash(df: DataFrame) -> DataFrame:
    truncated_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 64 - _HASH_BITS)
    return force_evaluation(df.withColumn(_HASH, truncated_hash), [_HASH])


def _repeat_filter(hashes: DataFrame) -> Callable[..., DataFrame]:
    duplicate_hashes_df = (
        aggregate_by_keys(hashes, [_HASH], F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(_HASH)
    )
    return key_filter(written(duplicate_hashes_df), [_HASH])


def aggregate_by_keys(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Group and aggregate by mostly unique keys, without any task holding its entire input in memory.

    Only hot keys are partially aggregated before the shuffle. They are detected by sampling, which affects
    performance but not the result.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys_df = (
        df.sample(0.01, seed=1).groupBy(key_hash).count().filter("count >= 10")
    )
    is_hot_key = key_hash.isin(
        [
            value
            for value, _ in hot_keys_df.orderBy(F.desc("count")).limit(200).collect()
        ]
    )
    # Otherwise Spark drops constant keys from the grouping but not from the partitioning, causing a second shuffle.
    evaluated_df = force_evaluation(df, keys)
    cold_df = spread(evaluated_df.filter(~is_hot_key), keys)
    hot_df = evaluated_df.filter(is_hot_key)
    return (
        cold_df.groupBy(*keys)
        .agg(*aggregates)
        .union(hot_df.groupBy(*keys).agg(*aggregates))
    )

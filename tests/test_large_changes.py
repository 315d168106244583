"""Tests that shuffle-minimizing operators return the same rows as their naive equivalents."""

import pytest

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.operators import joins, repeats

PAIR_SCHEMA = "left string, right string"


def test_deduplication_preserves_distinct_rows_with_colliding_hashes(spark):
    # Spark's hash skips nulls, so the first two rows have the same hash.
    rows = [("a", None), (None, "a"), (None, None), ("b", "c"), ("d", "e")]
    assert_same_rows(
        repeats.deduplicate_rows(
            create_dataframe(spark, PAIR_SCHEMA, rows + rows[2:4] * 3)
        ),
        rows,
    )


def test_high_frequency_row_is_deduplicated_before_shuffle(spark, monkeypatch):
    shuffled_counts, spread = [], repeats.spread
    monkeypatch.setattr(
        repeats,
        "spread",
        lambda df, keys: shuffled_counts.append(df.count()) or spread(df, keys),
    )
    df = spark.range(6000).selectExpr("if(id < 100, id, NULL) AS value")
    assert_same_rows(
        repeats.deduplicate_rows(df), [(value,) for value in [*range(100), None]]
    )
    assert shuffled_counts == [100]


@pytest.mark.parametrize("max_bytes", [1, joins.MAX_BROADCAST_BYTES])
def test_semi_and_anti_joins_are_exact_with_saturated_filter(spark, max_bytes):
    matched = [("a", None), (None, None), *((str(i), "x") for i in range(100))]
    unmatched = [(None, "a"), *((str(i), "y") for i in range(100))]
    df = create_dataframe(spark, PAIR_SCHEMA, (matched + unmatched) * 2)
    keys_df = create_dataframe(spark, PAIR_SCHEMA, matched * 2)
    assert_same_rows(joins.anti_join(df, keys_df, max_bytes), unmatched * 2)
    assert_same_rows(joins.semi_join(df, keys_df, max_bytes), matched * 2)


def test_large_batch_yields_each_new_row_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_MANY_ROWS", 0)
    existing_rows = [("a", None), (None, None), ("b", "c")]
    new_rows = [(None, "a"), ("d", "e"), ("f", "g")]
    batch_df = create_dataframe(
        spark,
        PAIR_SCHEMA,
        [*existing_rows[1:], *new_rows, new_rows[1], existing_rows[2]],
    )
    assert_same_rows(
        repeats.find_new_rows(
            batch_df, create_dataframe(spark, PAIR_SCHEMA, existing_rows)
        ),
        new_rows,
    )

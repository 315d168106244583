"""Tests comparing the generic operators with reference implementations, on inputs with a hot key and nulls."""

import itertools
import random
from datetime import date
from fractions import Fraction

import numpy
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.operators import graph, joins, ordering
from tillhouse.operators.calendar import fill_gaps
from tillhouse.operators.similarity import jaccard_join


@pytest.fixture
def many_partitions(settings):
    """Prevent AQE from coalescing a test's small shuffle partitions into one."""
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def grouped_values(spark):
    rng = random.Random(2)
    group_keys = ["hot"] * 6 + [None, "a", "b"]
    rows = [
        (rng.choice(group_keys), i, rng.choice([None, *range(-5, 20)]))
        for i in range(400)
    ]
    return create_dataframe(
        spark, "key string, place int, value int", [*rows, ("alone", 0, 1)]
    )


@pytest.mark.parametrize("slice_bits", [3, 18])
def test_sorted_group_functions_match_window_functions(
    grouped_values, many_partitions, monkeypatch, slice_bits
):
    monkeypatch.setattr(ordering, "_SLICE_BITS", slice_bits)
    value = F.col("value")
    amount = F.coalesce("value", F.lit(0))
    sorted_groups = ordering.SortedGroups.of(
        grouped_values, ["key"], [F.desc("place")]
    ).with_columns(
        number=ordering.row_number(),
        so_far=ordering.running_sum(amount),
        total=ordering.group_sum(value),
        before=ordering.lag(value),
        after=ordering.lead(value),
        highest=ordering.running_max(value),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy(F.desc("place"))
    window_cols = (
        F.row_number().over(ordered_window),
        F.sum(amount).over(ordered_window),
        F.sum(value).over(group_window),
    )
    offset_cols = F.lag(value).over(ordered_window), F.lead(value).over(ordered_window)
    assert_same_rows(
        sorted_groups.rows,
        grouped_values.select(
            "*", *window_cols, *offset_cols, F.max(value).over(ordered_window)
        ),
    )


def test_filtered_rows_are_numbered_without_gaps(grouped_values, many_partitions):
    filtered_groups = ordering.SortedGroups.of(grouped_values, ["key"], ["place"]).keep(
        F.col("value") > 3
    )
    expected_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("place")
    )
    numbered_df = filtered_groups.with_columns(number=ordering.row_number()).rows
    assert_same_rows(
        numbered_df, grouped_values.filter("value > 3").select("*", expected_row_number)
    )


def test_ranking_does_not_shuffle_after_sort(grouped_values):
    plan = (
        ordering.with_rank(grouped_values, "rank", ["key"], ["place"])
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange hashpartitioning" not in plan.toString()


def test_hot_key_is_ranked_across_multiple_partitions(grouped_values, many_partitions):
    ranked_df = ordering.with_rank(grouped_values, "rank", ["key"], ["place"])
    hot_key_df = ordering.SortedGroups.of(
        grouped_values, ["key"], ["place"]
    ).rows.filter("key = 'hot'")
    max_partition_rows = (
        hot_key_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < hot_key_df.count() / 3
    assert (
        ranked_df.filter("key = 'hot'").agg(F.max("rank")).first()[0]
        == hot_key_df.count()
    )


def test_exact_percentiles_match_percentile_disc(grouped_values, many_partitions):
    non_null_df = grouped_values.dropna(subset=["value"])
    percents = (1, 50, 75, 100)
    histogram_df = ordering.cumulative_histogram(non_null_df, ["key"], "value")
    actual_df = histogram_df.groupBy("key").agg(
        *(ordering.exact_percentile("value", percent) for percent in percents)
    )
    expected_cols = (
        F.expr(f"int(percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY value))")
        for percent in percents
    )
    assert_same_rows(actual_df, non_null_df.groupBy("key").agg(*expected_cols))


def test_null_keys_match_in_null_safe_join_but_not_in_skew_aware_join(spark):
    df = create_dataframe(spark, "key string", [("a",), (None,), ("b",)])
    lookup_df = create_dataframe(spark, "key string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        joins.skew_aware_join(df, lookup_df, ["key"], "left"),
        [("a", 1), (None, None), ("b", None)],
    )
    assert_same_rows(
        joins.join_null_safe(df, lookup_df, ["key"]), [("a", 1), (None, 2)]
    )


def test_skew_aware_join_with_aggregated_table_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "uuid() AS padding"
    )
    joined_df = joins.skew_aware_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_long_strings_exceed_broadcast_limit(spark):
    assert joins.is_broadcastable(
        create_dataframe(spark, "key string", [("a",), (None,)]), max_bytes=1000
    )
    assert not joins.is_broadcastable(
        create_dataframe(spark, "key string", [("é" * 500,), (None,)]), max_bytes=1000
    )


@pytest.mark.parametrize("max_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_missing_keys_are_found_regardless_of_filter_size(spark, max_bytes):
    # Spark gives the last two rows the same hash.
    df = create_dataframe(
        spark,
        "a string, b string",
        [(None, None), ("x", "y"), ("x", None), (None, "x")],
    )
    existing_df = create_dataframe(
        spark,
        "a string, b string",
        [(None, None), ("x", None), ("x", None), ("z", "z")],
    )
    assert_same_rows(
        joins.find_missing_keys(df, existing_df, ["a", "b"], max_bytes),
        [("x", "y"), (None, "x")],
    )


def test_key_filter_is_sized_by_distinct_keys_and_degrades_gracefully(spark):
    keys_df = spark.range(2_200_000).selectExpr("id % 10000 AS id")
    probe_df = spark.range(110_000)
    match_counts = [
        joins.key_filter(keys_df, ["id"], max_bytes)(probe_df).count()
        for max_bytes in (1 << 20, 20_000)
    ]
    assert 10_000 <= match_counts[0] < 10_400 < match_counts[1] < 16_000


def test_broadcast_size_includes_nested_values(spark):
    df = create_dataframe(
        spark,
        "items array<struct<text string>>",
        [([{"text": "x" * 100}] * 5,), (None,)],
    )
    assert joins.is_broadcastable(df, max_bytes=1000) and not joins.is_broadcastable(
        df, max_bytes=500
    )


def test_gaps_are_zero_filled_through_end_date(spark):
    months = [date(2024, month, 1) for month in range(1, 6)]
    series_df = create_dataframe(
        spark,
        "key string, month date, sales int",
        [(None, months[0], 5), (None, months[2], 7)],
    )
    filled_df = fill_gaps(
        series_df, ["key"], "month", "month", ["sales"], until=F.lit(months[4])
    )
    assert_same_rows(
        filled_df,
        [(None, month, sales) for month, sales in zip(months, (5, 0, 7, 0, 0))],
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 120)
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        (2000, 2000),
    ]
    components_df = graph.connected_components(
        create_dataframe(spark, "a int, b int", edges)
    )
    assert_same_rows(
        components_df,
        [
            (node, min(component))
            for component in (chain, star)
            for node in component
            if node != min(component)
        ],
    )


def test_page_rank_iterations_do_not_sort_edges(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialized_dfs, materialize = [], graph.written
    monkeypatch.setattr(
        graph, "written", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    graph.page_rank(
        create_dataframe(
            spark, "graph string, a int, b int, weight int", [("g", 1, 2, 1)]
        )
    )
    plan = materialized_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [coalesce(node" not in plan
    assert plan.count("ShuffledHashJoin") == graph._STEPS_PER_PASS


def test_page_rank_matches_linear_system_solution(spark):
    rng = random.Random(4)
    pairs = rng.sample(list(itertools.combinations(range(12), 2)), 20)
    random_edges = [(a, b, rng.randint(1, 9)) for a, b in pairs]
    # A star graph oscillates under plain power iteration, and the isolated pair is a disconnected component.
    graphs = {
        "mixed": [*random_edges, (20, 21, 1)],
        "star": [(30, leaf, leaf) for leaf in range(31, 36)],
    }
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    ranked_df = graph.page_rank(
        create_dataframe(spark, "graph string, a int, b int, weight int", edge_rows)
    )
    ranks = {row.node: row for row in ranked_df.collect()}
    for edges in graphs.values():
        nodes = sorted({node for a, b, _ in edges for node in (a, b)})
        weights = numpy.zeros((len(nodes), len(nodes)))
        for a, b, weight in edges:
            weights[nodes.index(a), nodes.index(b)] = weights[
                nodes.index(b), nodes.index(a)
            ] = weight
        coefficients = numpy.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
        solution = numpy.linalg.solve(
            coefficients, numpy.full(len(nodes), 0.15 / len(nodes))
        )
        assert [ranks[node].score for node in nodes] == pytest.approx(
            solution, rel=1e-7
        )
        assert [ranks[node].partners for node in nodes] == list(
            (weights > 0).sum(axis=0)
        )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_jaccard_join_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(18)]
    token_sets = [
        set(rng.sample(vocabulary[: size + 3], size))
        for size in range(16)
        for _ in range(6)
    ]
    rows = [(i % 2 == 0, i, list(tokens)) for i, tokens in enumerate(token_sets)]
    matches_df = jaccard_join(
        create_dataframe(spark, "is_left boolean, id int, words array<string>", rows),
        threshold,
    )
    similarities = {
        (left, right): Fraction(
            len(token_sets[left] & token_sets[right]),
            len(token_sets[left] | token_sets[right]) or 1,
        )
        for left in range(0, len(token_sets), 2)
        for right in range(1, len(token_sets), 2)
    }
    expected = [
        (*pair, float(similarity))
        for pair, similarity in similarities.items()
        if similarity >= threshold
    ]
    assert_same_rows(matches_df.select("left.id", "right.id", "similarity"), expected)

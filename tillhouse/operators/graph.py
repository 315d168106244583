"""Graph algorithms on edge lists. Each pass is written to shared storage to truncate the lineage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.runtime import written

_STEPS_PER_PASS = 10
_MAX_PASSES = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum connected node, given edges between ``a`` and ``b``.

    The minimum nodes themselves are omitted. Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond") shorten paths geometrically and never add edges.
    """
    edges_df = written(
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = written(_small_star(_large_star(edges_df)).distinct())
    return edges_df.withColumnRenamed("parent", "component")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent."""
    joined_df = skew_aware_join(
        edges_df,
        _min_parents(edges_df).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined_df.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined_df = skew_aware_join(edges_df, _min_parents(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints_df = edges_df.unpivot([], ["node", "parent"], "role", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    return degrees_df.filter("has_parent AND edges > 1").isEmpty()


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank on undirected graphs, returning ``node``, ``partners`` and ``score``.

    ``links`` has ``graph``, ``a``, ``b`` and a positive ``weight``. Graphs must share no nodes, and each graph's
    scores sum to 1. Iteration stops when no score's relative change exceeds ``tolerance``.

    An undirected graph's transition matrix has real eigenvalues, so each step can safely be accelerated with
    momentum from the previous one (second-order Richardson iteration). This takes about a third of the
    iterations, and therefore shuffles, of plain power iteration.
    """
    directed_edges_df = links.selectExpr(
        "graph", "weight", "stack(2, a, b, b, a) AS (node, target)"
    )
    nodes_df = written(
        directed_edges_df.groupBy("graph", "node").agg(
            F.count("*").alias("partners"), F.sum("weight").alias("total")
        )
    )
    uniform_scores_df = nodes_df.groupBy("graph").agg(
        (1 / F.count("*")).alias("uniform")
    )
    scores_df = skew_aware_join(nodes_df, uniform_scores_df, ["graph"]).selectExpr(
        "node", "uniform", "uniform AS score", "uniform AS before"
    )
    # A self-loop with a null share carries each node's state forward, so an iteration reads the scores only once.
    weighted_edges_df = skew_aware_join(
        directed_edges_df, nodes_df.select("node", "total"), ["node"]
    )
    transitions_df = weighted_edges_df.selectExpr(
        "node", "target", "weight / total AS share"
    )
    edges_df = written(
        union_all([transitions_df, nodes_df.selectExpr("node", "node AS target")])
    )

    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    node_state = {
        name: F.max(F.when(F.isnull("share"), F.col(name)))
        for name in ("uniform", "score", "before")
    }
    power_step = (1 - damping) * node_state["uniform"] + damping * F.sum(
        F.col("share") * F.col("score")
    )
    update_exprs = (
        node_state["uniform"].alias("uniform"),
        (node_state["before"] + momentum * (power_step - node_state["before"])).alias(
            "score"
        ),
        node_state["score"].alias("before"),
    )
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            # A shuffle hash join on the scores avoids sorting the much larger edge list in every iteration.
            messages_df = skew_aware_join(
                edges_df, scores_df.hint("shuffle_hash"), ["node"]
            )
            scores_df = messages_df.groupBy(F.col("target").alias("node")).agg(
                *update_exprs
            )
        scores_df = written(scores_df)
        if scores_df.filter(
            F.abs(F.col("score") - F.col("before")) > F.abs("score") * tolerance
        ).isEmpty():
            return nodes_df.join(scores_df, "node").select("node", "partners", "score")
    raise ArithmeticError(f"PageRank did not settle to within {tolerance}")

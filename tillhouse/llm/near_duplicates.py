"""Group near duplicates using MinHash LSH, sequential Bayesian pruning and exact verification.

Groups are the connected components of the similarity graph, so a pair only needs comparing while its texts are in
different components. This avoids quadratic cost in very large buckets:

1. Exact duplicates are collapsed into one node.
2. Every member of a bucket is compared with its hub, the member with the most bucket collisions. This connects a
   group of near duplicates in linear time.
3. If a bucket still has several components, cross-component pairs are also compared so that no edge is missed. Large
   buckets are first pruned of texts with too many unique shingles to match anything in them, such as texts that
   only quote a common passage.

Comparisons run in tiles, each made of two size-bounded blocks of texts. Pairs are generated only within a task: the
first pass uses signatures to select the members of candidate pairs, and the second loads only those members' texts
and returns a spanning set of edges.
"""

from functools import cache, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_join_side,
    join_findings,
)
from tillhouse.llm.minhash import VALUE_BYTES, MinHash
from tillhouse.llm.tasks import Records, map_records
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import written

# Block size is measured in shingles. Each text counts as at least this many, which also caps the texts per block.
_LEAST_LOAD = 500


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, block_shingles: int = 400_000
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. Null ids sort last. Text that is null or has no words matches nothing. Duplicate rows are preserved, rows
    that share an id are each evaluated on their own text, and other columns are ignored.
    A task holds two blocks at a time, each with about ``block_shingles`` shingles or a single longer text.
    """
    grouped = _assign_groups(docs, minhash or MinHash(), block_shingles)
    component_id = F.when(F.isnull("first"), F.col("doc_id")).otherwise(
        F.col("first.doc_id")
    )
    is_canonical = component_id.eqNullSafe(F.col("doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_shingles: int = 400_000
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept, with ties broken by hash. Rows without words have no group and are all kept.
    """
    is_canonical = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("first.text_hash") == F.col("text_hash")
    )
    grouped = _assign_groups(docs, minhash or MinHash(), block_shingles).filter(
        "first IS NOT NULL"
    )
    duplicate_keys = written(
        grouped.groupBy(*DOCUMENT_KEY_COLUMNS, is_canonical.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    canonical_copies = join_findings(
        docs, duplicate_keys.filter("stays"), "left_semi"
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    deduped = canonical_copies.agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return (
        join_findings(docs, duplicate_keys, "left_anti")
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _assign_groups(docs: DataFrame, minhash: MinHash, block_shingles: int) -> DataFrame:
    """Return each row's document key, ``n_shingles`` and canonical document ``first`` (null if it has no words)."""

    def compute_sketches(records: Records) -> Records:
        for doc_id, text_hash, text in records:
            hashes = minhash.shingle_hashes(text)
            yield doc_id, text_hash, xxh3_128_digest(hashes.tobytes()), len(
                hashes
            ), minhash.signature(hashes)

    texts = docs.select(*document_key(), F.coalesce("text", F.lit("")).cast("binary"))
    schema = (
        "doc_id long, text_hash long, digest binary, n_shingles long, signature binary"
    )
    sketches = written(map_records(texts, compute_sketches, schema))
    canonical_key = F.min(
        F.struct(F.isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY_COLUMNS)
    ).alias("first")
    distinct_sketches = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(canonical_key)
    )
    nodes = written(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )

    members = _bucket_members(nodes, minhash)
    load = F.greatest("n_shingles", F.lit(_LEAST_LOAD)).alias("load")
    candidate_nodes = nodes.join(
        members.groupBy("node").agg(F.sum(F.col("size") - 1).alias("company")), "node"
    )
    node_metadata = written(
        candidate_nodes.select(
            "node", "signature", "company", load, "first.doc_id", "first.text_hash"
        )
    )
    candidate_docs = join_findings(
        docs, node_metadata.select("node", *DOCUMENT_KEY_COLUMNS), "inner"
    )
    node_texts = written(
        candidate_docs.select(
            "node", F.col("row.text").cast("binary").alias("text")
        ).distinct()
    )

    weighted_members = skew_aware_join(
        members, node_metadata.select("node", "company", "load"), ["node"]
    )
    hubs = weighted_members.groupBy("band", "bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    spokes = written(
        skew_aware_join(weighted_members, hubs, ["band", "bucket"])
        .filter("node != hub")
        .drop("company", "size")
    )
    hub_components = connected_components(
        _find_verified_edges(
            _hub_tiles(spokes, block_shingles), node_metadata, node_texts, minhash
        )
    )

    unresolved = _unresolved_bucket_members(
        _relabel(spokes.withColumn("component", F.col("node")), hub_components),
        block_shingles,
    )
    unresolved = _prune_large_buckets(unresolved, node_texts, minhash, block_shingles)
    bucket_components = connected_components(
        _find_verified_edges(
            _bucket_tiles(unresolved), node_metadata, node_texts, minhash
        )
    )

    labelled_nodes = _relabel(
        _relabel(
            nodes.selectExpr("digest", "first", "node AS component"), hub_components
        ),
        bucket_components,
    )
    canonical_docs = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("first")
    )
    groups = skew_aware_join(
        labelled_nodes.drop("first"), canonical_docs, ["component"]
    )
    return skew_aware_join(sketches, groups, ["digest"], "left").select(
        *DOCUMENT_KEY_COLUMNS, "n_shingles", "first"
    )


def _relabel(df: DataFrame, component_mapping: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        df,
        component_mapping.selectExpr("node AS component", "component AS merged"),
        ["component"],
        "left",
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node``, ``band``, ``bucket`` and ``size`` for LSH buckets with more than one node."""
    band_bytes = minhash.band_rows * VALUE_BYTES
    bands = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {minhash.bands - 1})) AS band"
    )
    node_buckets = bands.selectExpr(
        "node",
        "band",
        f"xxhash64(band, substr(signature, band * {band_bytes} + 1, {band_bytes})) bucket",
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return written(
        skew_aware_join(node_buckets, materialize_join_side(shared_buckets), ["bucket"])
    )


def _block_count(load: Column, block_shingles: int) -> Column:
    return F.ceil(load / block_shingles)


def _hub_tiles(spokes: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each hub (block -1) with each block of its spoke nodes."""
    pairs = spokes.select("hub", "node", "load").distinct()
    block_counts = pairs.groupBy("hub").agg(
        _block_count(F.sum("load"), block_shingles).alias("blocks")
    )
    spoke_rows = skew_aware_join(pairs, block_counts, ["hub"]).selectExpr(
        "hub", "node", "pmod(xxhash64(node), blocks) AS right"
    )
    hub_rows = block_counts.selectExpr(
        "hub", "hub AS node", "explode(sequence(0, blocks - 1)) AS right"
    )
    return spoke_rows.union(hub_rows).selectExpr(
        "struct(0 AS band, hub AS bucket, -1L AS left, right) AS tile",
        "node",
        "node AS component",
        "if(node = hub, -1L, right) AS block",
    )


def _unresolved_bucket_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return members of multi-component buckets, with block counts for the largest (``main``) and other components."""
    component_loads = members.groupBy("band", "bucket", "component").agg(
        F.sum("load").alias("load")
    )
    buckets = component_loads.groupBy("band", "bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        _block_count(F.max("load"), block_shingles).alias("main_blocks"),
        _block_count(F.sum("load") - F.max("load"), block_shingles).alias(
            "other_blocks"
        ),
    )
    member_loads = members.select("band", "bucket", "node", "component", "load")
    return written(
        skew_aware_join(
            member_loads, buckets.filter("other_blocks > 0"), ["band", "bucket"]
        )
    )


def _prune_large_buckets(
    unsettled: DataFrame, node_texts: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Drop texts from large buckets if they share too few shingles with those buckets' other components combined."""
    large_buckets = unsettled.filter("other_blocks > 1")
    if large_buckets.isEmpty():
        return unsettled

    def hash_shingles(records: Records) -> Records:
        for node, component, text in records:
            yield node, component, minhash.shingle_hashes(text).view(np.int64)

    texts = (
        large_buckets.select("node", "component").distinct().join(node_texts, "node")
    )
    shingle_sets = written(
        map_records(
            texts,
            hash_shingles,
            "node long, component long, shingles array<long>",
            batch=64,
        )
    )
    shingles = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    overlaps = (
        skew_aware_join(shingles, shingle_stats.filter("crosses"), ["shingle"])
        .groupBy("node", "size")
        .count()
    )
    candidates = overlaps.filter(
        f"count * {minhash.threshold.denominator}L >= size * {minhash.threshold.numerator}L"
    )
    remaining = unsettled.filter("other_blocks = 1").union(
        skew_aware_join(large_buckets, candidates, ["node"], "left_semi")
    )
    return _unresolved_bucket_members(written(remaining), block_shingles)


def _bucket_tiles(unsettled: DataFrame) -> DataFrame:
    """Build a tile for every pair of blocks in a bucket, unless both belong to its main component."""
    block_assignments = unsettled.selectExpr(
        "*",
        "if(component = main, other_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks))"
        " AS block",
        "explode(sequence(0, other_blocks + if(component = main, 0, main_blocks) - 1)) AS partner",
    )
    tile = "struct(band, bucket, least(block, partner) AS left, greatest(block, partner) AS right) AS tile"
    return block_assignments.selectExpr(tile, "node", "component", "block")


def _find_verified_edges(
    tiles: DataFrame, node_metadata: DataFrame, node_texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a spanning set of verified edges between components ``a`` and ``b`` for each tile."""

    def group_by_tile(df: DataFrame) -> DataFrame:
        return df.groupBy("tile").agg(
            F.collect_list(F.struct(*df.drop("tile").columns))
        )

    with_signatures = skew_aware_join(
        tiles, node_metadata.select("node", "signature"), ["node"]
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in with_signatures.dtypes)
    candidates = map_records(
        group_by_tile(with_signatures), partial(_prune, minhash), schema
    )
    return map_records(
        group_by_tile(skew_aware_join(candidates, node_texts, ["node"])),
        partial(_verify, minhash),
        "a long, b long",
    )


def _prune(minhash: MinHash, tiles: Records) -> Records:
    for tile, members in tiles:
        is_candidate = np.zeros(len(members), bool)
        for left_index, candidates in minhash.survivors(tile, members):
            is_candidate[left_index] = is_candidate[candidates] = True
        yield from ((tile, *members[i].values()) for i in np.flatnonzero(is_candidate))


def _verify(minhash: MinHash, tiles: Records) -> Records:
    for tile, members in tiles:
        get_shingles = cache(minhash.shingles)
        initial_components = [member["component"] for member in members]
        components = np.array(initial_components)
        for left_index, candidates in minhash.survivors(tile, members):
            for right_index in candidates[
                components[candidates] != components[left_index]
            ].tolist():
                a = int(components[left_index])
                b = int(components[right_index])
                if a != b and minhash.are_similar(
                    get_shingles(members[left_index]["text"]),
                    get_shingles(members[right_index]["text"]),
                ):
                    components[components == max(a, b)] = min(a, b)
        yield from {
            (old, new)
            for old, new in zip(initial_components, components.tolist())
            if old != new
        }

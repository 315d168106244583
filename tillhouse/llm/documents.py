"""Document keys and helpers for joining per-document findings back to the corpus.

A document is identified by its id and text together. Rows that match on both are the same document and receive the
same findings. Rows with different text are different documents, even if their ids are equal or both null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    is_broadcastable,
    join_null_safe,
    key_filter,
)
from tillhouse.runtime import written

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def document_key() -> list[Column]:
    """Return expressions that compute ``DOCUMENT_KEY_COLUMNS`` from ``doc_id`` and ``text``."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if its measured size allows."""
    return broadcast_if_small(written(df))


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``docs`` to ``findings``, which must have at most one row per document.

    The columns of ``docs`` are nested in a ``row`` struct to avoid name collisions with ``findings``.
    Findings of up to ``max_bytes`` are broadcast. For larger findings, a Bloom filter of their keys is broadcast
    instead, and only the documents that pass it are shuffled.
    """
    keyed_docs = docs.select(F.struct("*").alias("row"), *document_key())
    materialized_findings = written(findings)
    if is_broadcastable(materialized_findings, max_bytes):
        return join_null_safe(
            keyed_docs, F.broadcast(materialized_findings), DOCUMENT_KEY_COLUMNS, how
        )
    bloom_filter = key_filter(materialized_findings, DOCUMENT_KEY_COLUMNS, max_bytes)
    joined = join_null_safe(
        bloom_filter(keyed_docs), materialized_findings, DOCUMENT_KEY_COLUMNS, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        bloom_filter(keyed_docs, passing=False), allowMissingColumns=True
    )

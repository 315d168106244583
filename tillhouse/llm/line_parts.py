"""Within-line deduplication, for repeated text embedded in the middle of a paragraph.

Such text changes the hash of every line it overlaps, so a second winnowing pass runs at the word level.
A window is ``min_words`` consecutive words. Its fingerprint is the phrase starting at the minimum word hash in its
first half, which neighbouring windows usually share. Only fingerprints that occur at multiple positions are
expanded to their full windows, which are then joined to their first occurrence.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bind, indexes
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_join_side,
    join_findings,
)
from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import join_null_safe, skew_aware_join
from tillhouse.runtime import written

# Takes documents and returns ``DOCUMENT_KEY_COLUMNS`` and ``spared`` (word indexes) for those with protected words.
ProtectedWordsFinder = Callable[[DataFrame], DataFrame]


def find_repeated_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Find word windows that duplicate earlier text.

    Returns ``doc_id``, ``text_hash``, ``first_word`` and ``source_doc_id``. Words are whitespace-delimited and
    zero-indexed. The earlier occurrence may be in the same document and may overlap the window. Documents are ordered
    by ``doc_id``, with nulls last and ties broken by text hash. Duplicate rows are treated as one document, so they
    do not match each other.
    """
    fingerprints = written(_fingerprints(docs, min_words))
    # Identical windows in a document never share ``last``: the first selects a word before the second begins.
    position_hash = F.xxhash64(*DOCUMENT_KEY_COLUMNS, "last")
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        (F.min(position_hash) < F.max(position_hash)).alias("in_several")
    )
    repeated = materialize_join_side(
        fingerprint_stats.filter("in_several").select("fingerprint")
    )
    occurrences = skew_aware_join(fingerprints, repeated, ["fingerprint"], "left_semi")
    candidates = join_findings(
        docs, _merge_word_ranges(occurrences, F.col("start"), F.col("last")), "inner"
    )

    hashed = candidates.select(
        *DOCUMENT_KEY_COLUMNS,
        _covered_word_indexes().alias("starts"),
        _word_hashes(F.col("row.text")).alias("hashes"),
    )
    windows = written(
        hashed.withColumn("first_word", F.explode_outer("starts")).selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "first_word",
            f"xxhash64(slice(hashes, first_word + 1, {min_words})) AS window",
        )
    )
    position = F.struct(
        F.isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY_COLUMNS, "first_word"
    )
    first_occurrences = windows.groupBy("window").agg(
        F.min(position).alias("source"), F.count("*").alias("uses")
    )
    duplicates = skew_aware_join(
        windows, first_occurrences.filter("uses > 1"), ["window"]
    ).filter(position > F.col("source"))
    return duplicates.select(
        *DOCUMENT_KEY_COLUMNS,
        "first_word",
        F.col("source.doc_id").alias("source_doc_id"),
    )


def remove_repeated_windows(
    docs: DataFrame,
    min_words: int,
    find_protected_words: ProtectedWordsFinder | None = None,
) -> DataFrame:
    """Remove repeated windows, returning the input ``row`` as a struct, the new ``text`` and ``n_words_removed``.

    Each word is removed with its trailing whitespace, but a remaining word that started a line still does.
    ``find_protected_words`` receives the affected documents and returns the words that must not be removed.
    ``docs`` is read several times, so it should be materialized.
    """
    first_word = F.col("first_word")
    removal_ranges = _merge_word_ranges(
        find_repeated_windows(docs, min_words), first_word, first_word + min_words - 1
    )
    removed_indexes = _covered_word_indexes()
    if find_protected_words:
        removal_ranges = written(removal_ranges)
        affected_docs = join_findings(
            docs, removal_ranges.select(*DOCUMENT_KEY_COLUMNS), "left_semi"
        ).select("doc_id", "row.text")
        removal_ranges = join_null_safe(
            removal_ranges,
            find_protected_words(written(affected_docs)),
            DOCUMENT_KEY_COLUMNS,
            "left",
        )
        removed_indexes = F.array_except(
            removed_indexes, F.coalesce("spared", F.array())
        )
    words = F.regexp_extract_all("row.text", F.lit(r"\s*\S+\s*"), 0)
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        bind(words, _remaining_text)
    )
    removed_count = F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
    annotated_docs = join_findings(docs, removal_ranges).withColumn(
        "removed", removed_indexes
    )
    return annotated_docs.select(
        "row", text.alias("text"), removed_count.alias("n_words_removed")
    )


def _word_hashes(text: Column) -> Column:
    """Hash each word, avoiding a regex split in the common case where spaces and newlines are the only whitespace."""
    has_other_whitespace = reduce(or_, map(text.contains, "\t\x0b\f\r"))
    single_line = F.replace(text, F.lit("\n"), F.lit(" "))
    words = F.when(has_other_whitespace, F.split(text, r"\s")).otherwise(
        F.split(single_line, " ")
    )
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _merge_word_ranges(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Merge each document's adjacent or overlapping word ranges into ``stretches``.

    Assumes that range ends are non-decreasing when sorted by start.
    """
    ranges = F.col("ranges")

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(ranges, index)["first"] > F.get(ranges, index - 1)["last"] + 1,
            F.lit(True),
        )

    starts = F.filter(ranges, lambda _, i: has_gap_before(i))["first"].alias("first")
    ends = F.filter(ranges, lambda _, i: has_gap_before(i + 1))["last"].alias("last")
    sorted_ranges = F.sort_array(
        F.collect_set(F.struct(first.alias("first"), last.alias("last")))
    )
    ranges_by_doc = df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(sorted_ranges.alias("ranges"))
    return ranges_by_doc.select(
        *DOCUMENT_KEY_COLUMNS, F.arrays_zip(starts, ends).alias("stretches")
    )


def _covered_word_indexes() -> Column:
    return F.flatten(
        F.transform(
            "stretches",
            lambda word_range: F.sequence(word_range["first"], word_range["last"]),
        )
    )


def _fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each ``fingerprint`` with the range of window starts (``start`` to ``last``) that may select it."""
    phrase_length = (min_words + 1) // 2
    num_candidates = min_words - phrase_length + 1
    block_size = max(1, num_candidates // 3)
    last_start = f"size(hashes) - {min_words}"
    # As the window slides, the selected word changes only if the outgoing or incoming word has the minimum hash.
    boundary_min = (
        f"least(get(hashes, start - 1), get(hashes, start + {num_candidates - 1}))"
    )
    # The minimum over the words shared by a whole block of windows rules that out for most of them.
    shared_min = f"array_min(slice(hashes, (block + 1) * {block_size}, {num_candidates - block_size}))"
    blocks = (
        docs.select(*document_key(), _word_hashes(F.col("text")).alias("hashes"))
        .withColumn(
            "block",
            F.explode(
                indexes(F.expr(f"({last_start} + {block_size}) DIV {block_size}"))
            ),
        )
        .withColumn("common", F.expr(shared_min))
    )
    windows = (
        force_evaluation(blocks, ["common"])
        .withColumn("step", F.explode(F.lit(list(range(block_size)))))
        .withColumn("start", F.expr(f"block * {block_size} + step"))
        .filter(
            f"({boundary_min} <= common OR start = 0 OR common IS NULL) AND start <= {last_start}"
        )
        .withColumn("among", F.expr(f"slice(hashes, start + 1, {num_candidates})"))
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "hashes",
            "start",
            "start + int(array_position(among, array_min(among))) - 1 AS at",
        )
    )
    return (
        force_evaluation(windows, ["at"])
        .filter(
            f"start = 0 OR at = start + {num_candidates - 1} OR get(hashes, start - 1) <= get(hashes, at)"
        )
        .withColumn("last", F.least("at", F.size("hashes") - min_words))
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start",
            "last",
            f"xxhash64(slice(hashes, at + 1, {phrase_length})) AS fingerprint",
        )
    )


def _remaining_text(words: Column) -> Column:
    """Rebuild the text from ``words`` and their whitespace, skipping the indexes in the ``removed`` array."""

    def ends_line(index: Column) -> Column:
        return F.get(words, index).rlike(r"\S\s*\n")

    def join_words(retained_indexes: Column) -> Column:
        def restore_line_break(index: Column, output_index: Column) -> Column:
            previous_index = F.get(retained_indexes, output_index - 1)
            needs_line_break = (
                (previous_index < index - 1)
                & ends_line(index - 1)
                & ~ends_line(previous_index)
            )
            return F.when(
                needs_line_break, F.concat(F.lit("\n"), words[index])
            ).otherwise(words[index])

        return F.array_join(F.transform(retained_indexes, restore_line_break), "")

    return bind(F.array_except(indexes(F.size(words)), "removed"), join_words)

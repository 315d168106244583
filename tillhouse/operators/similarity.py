"""Exact set similarity join on word tokens that avoids an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import checkpoint_dataframe

# Pairs whose required overlap is at most this many tokens use subset signatures; the rest use prefix filtering.
_SUBSET_OVERLAP = 7
_SIDES = ("left", "right")


def jaccard_join(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all left/right row pairs whose token sets have a Jaccard similarity of at least ``threshold``.

    ``df`` must contain ``is_left`` and ``words``, an array of distinct tokens. The result holds the matched rows as
    ``left`` and ``right`` structs, plus their ``similarity``. Identical token sets are deduplicated before matching.
    """
    if not Fraction(1, 2) <= threshold <= 1:
        raise ValueError("threshold must be between 1/2 and 1")
    tokens = F.sort_array("words")
    df = checkpoint_dataframe(
        df.withColumns(
            {"words": tokens, "set_id": F.unhex(F.sha2(F.to_json(tokens), 256))}
        )
    )
    token_sets = checkpoint_dataframe(
        df.select(
            "is_left", "set_id", "words", F.size("words").alias("size")
        ).distinct()
    )
    pairs = _find_similar_sets(token_sets, threshold)
    for side in _SIDES:
        pairs = pairs.join(
            _select_side(df, side, f"struct(* EXCEPT (set_id)) AS `{side}`"),
            f"{side}_id",
        )
    return pairs.select(*_SIDES, "similarity")


def _find_similar_sets(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs by joining on signatures, then verify their Jaccard similarity.

    Every similar pair shares a signature. ``at_most`` is an upper bound on the overlap from that signature's position
    onward, so length and positional filtering prune most prefix candidates before they are shuffled.
    """
    signatures = _subset_signatures(token_sets, threshold).unionByName(
        _prefix_signatures(token_sets, threshold)
    )
    left, right = (
        _select_side(
            signatures,
            side,
            "signature",
            f"size AS {side}_size",
            f"at_most {side}_most",
        )
        for side in _SIDES
    )
    scaled_max_overlap = F.least("left_most", "right_most") * (
        threshold.numerator + threshold.denominator
    )
    candidates = left.join(right, "signature").filter(
        scaled_max_overlap >= F.expr("left_size + right_size") * threshold.numerator
    )
    pairs = candidates.select("left_id", "right_id").distinct()
    for side in _SIDES:
        pairs = pairs.join(
            _select_side(token_sets, side, f"words AS {side}_words"), f"{side}_id"
        )
    intersection_size = F.size(F.array_intersect("left_words", "right_words"))
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    matches = pairs.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return matches.select(
        "left_id", "right_id", (intersection_size / union_size).alias("similarity")
    )


def _select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.filter(F.col("is_left") == (side == "left")).selectExpr(
        f"set_id AS {side}_id", *columns
    )


def _subset_signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit a signature for every subset of the minimum required overlap, for each possible size of the other set.

    Sets that share one of these signatures meet the threshold, so frequent tokens produce no false positives.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_set_size = _SUBSET_OVERLAP * denominator // numerator
    return (
        token_sets.filter(F.col("size").between(1, max_set_size))
        .withColumn(
            "partner_size", F.explode(F.sequence(F.lit(1), F.lit(max_set_size)))
        )
        .withColumn(
            "overlap",
            F.expr(
                f"ceil((size + partner_size) * {numerator} / {numerator + denominator})"
            ),
        )
        .filter(f"overlap <= least(size, partner_size, {_SUBSET_OVERLAP})")
        .withColumn("chosen", F.expr("explode(sequence(1, shiftleft(1, size) - 1))"))
        .filter("bit_count(chosen) = overlap")
        .withColumn(
            "subset",
            F.expr("filter(words, (word, place) -> bit_get(chosen, place) = 1)"),
        )
        .withColumn(
            "sizes",
            F.expr("if(is_left, array(size, partner_size), array(partner_size, size))"),
        )
        .selectExpr(
            "is_left",
            "set_id",
            "xxhash64(sizes, subset) AS signature",
            "size",
            "size AS at_most",
        )
    )


def _prefix_signatures(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit prefix-filter signatures: each large set's rarest tokens, one more than a matching set could be missing."""
    large_sets = token_sets.filter(F.col("size") > _SUBSET_OVERLAP)
    tokens = large_sets.select(
        "is_left", "set_id", "size", F.explode("words").alias("word")
    )
    frequency_window = Window.partitionBy("is_left", "set_id").orderBy("count", "word")
    min_overlap = f"greatest({_SUBSET_OVERLAP + 1}, ceil(size * {threshold.numerator} / {threshold.denominator}))"
    return (
        skew_aware_join(tokens, tokens.groupBy("word").count(), ["word"])
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(f"place <= size - {min_overlap} + 1")
        .selectExpr(
            "is_left",
            "set_id",
            "xxhash64(word) AS signature",
            "size",
            "size - place + 1 AS at_most",
        )
    )

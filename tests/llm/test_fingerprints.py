"""Tests comparing Order MinHash estimates with exact collision probabilities."""

from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.llm.corpus import documents, replace_words, generate_text, words
from tillhouse.llm.arrays import count_below, prefix_sums
from tillhouse.llm.fingerprints import (
    CHARACTER_PATTERN,
    signature_to_hex,
    signature_similarity,
    order_minhash,
    with_signature,
)


def collision_probability(a: str, b: str, k: int) -> float:
    """Return the probability that two k-mers sampled from the texts' union appear in both, in the same order.

    Repeated k-mers are distinguished by occurrence number.
    """

    def get_kmer_positions(text: str) -> dict:
        tokens = text.split()
        counts = Counter()
        positions = {}
        for i in range(len(tokens) - k + 1):
            counts[kmer := tuple(tokens[i : i + k])] += 1
            positions[kmer, counts[kmer]] = i
        return positions

    positions_a = get_kmer_positions(a)
    positions_b = get_kmer_positions(b)
    shared_positions = [
        positions_b[kmer] for kmer in positions_a if kmer in positions_b
    ]
    return sum(x < y for x, y in combinations(shared_positions, 2)) / comb(
        len(positions_a | positions_b), 2
    )


def compute_similarities(spark, pairs, **options) -> list[float]:
    signatures = (order_minhash(F.col(name), **options) for name in "ab")
    return [
        row[0]
        for row in create_dataframe(spark, "a string, b string", pairs)
        .select(signature_similarity(*signatures))
        .collect()
    ]


def test_similarity_approximates_collision_probability(spark):
    text = generate_text(1, 3000)
    tokens = words(1, 3000)
    variants = [
        text,
        *(replace_words(text, 1, n_edits) for n_edits in (30, 300, 900)),
        generate_text(2, 3000),
    ]
    pairs = [
        (text, variant)
        for variant in [*variants, " ".join(tokens[1500:] + tokens[:1500])]
    ]
    pairs.append(("la di " * 1500, "la di " * 1000))
    expected = [collision_probability(a, b, 2) for a, b in pairs]
    assert compute_similarities(spark, pairs, tuples=512) == pytest.approx(
        expected, abs=0.07
    )


def test_similarity_is_order_sensitive_only_when_tuple_size_exceeds_one(spark):
    pair = [(generate_text(1, 500), " ".join(reversed(words(1, 500))))]
    assert compute_similarities(spark, pair, k=1, tuple_size=1) == [1.0]
    assert compute_similarities(spark, pair, k=1, tuple_size=2)[0] < 0.05


def test_character_tokens_handle_text_without_spaces(spark):
    text = generate_text(1, 500).replace(" ", "")
    assert (
        compute_similarities(
            spark,
            [(text, f"{text[:900]}梦{text[900:]}")],
            k=5,
            tokens=CHARACTER_PATTERN,
        )[0]
        > 0.9
    )


def test_edge_cases_produce_full_length_fingerprints(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "two",
        long_text,
        f"{long_text} {generate_text(2, 20_000)}",
        "a " * 100_000,
    ]
    docs = documents(spark, [(None, text) for text in texts])
    signatures_df = with_signature(docs)
    fingerprints = [
        row[0]
        for row in signatures_df.select(signature_to_hex(F.col("signature"))).collect()
    ]
    assert signatures_df.columns == docs.columns
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
    ]
    assert with_signature(documents(spark, [])).collect() == []


def test_count_below_and_prefix_sums_across_array_lengths(spark):
    arrays_df = create_dataframe(
        spark, "a array<int>", [(list(range(size)),) for size in range(35)]
    )
    counts_col = F.transform(
        F.lit(list(range(-1, 36))), lambda value: count_below(F.col("a"), value)
    )
    for numbers, counts, totals in arrays_df.select(
        "a", counts_col, prefix_sums(F.col("a"))
    ).collect():
        assert counts == [min(max(value, 0), len(numbers)) for value in range(-1, 36)]
        assert totals == [number * (number + 1) // 2 for number in numbers]

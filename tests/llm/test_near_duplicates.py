"""Tests comparing near-duplicate groups with a brute-force all-pairs reference implementation."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    strip_extra_columns,
    generate_text,
    fetch_sql_rows,
    words,
)
from tillhouse.llm import near_duplicates, queries, sql
from tillhouse.llm.minhash import MinHash, min_required_matches
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force(texts: list[str]) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)]


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark):
    chain_words = words("chain", 400)
    boundary_words = words("edge", 105)
    texts = [
        *(replace_words(generate_text("close", 300), seed, 1) for seed in range(40)),
        *(
            replace_words(generate_text("borderline", 100), seed, 2)
            for seed in range(80)
        ),
        *(
            f"{generate_text('template', 90)} {generate_text(seed, 4 + seed)}"
            for seed in range(40)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -10)),
        *(" ".join(boundary_words[:size]) for size in (84, 104)),
        *(generate_text("just under", size) for size in (83, 104)),
    ]
    expected = brute_force(texts)
    assert [row[3] for row in expected[-4:]] == [True, False, True, True]
    assert_same_rows(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), block_shingles=4000
        ),
        expected,
    )


def test_prunes_documents_sharing_only_a_passage_before_pairing(spark, monkeypatch):
    captured = []
    original_fn = near_duplicates._bucket_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_bucket_tiles",
        lambda df: captured.append(df) or original_fn(df),
    )
    docs = documents(
        spark,
        [
            (i, f"{generate_text('passage', 80)} {generate_text(i, 25)}")
            for i in range(300)
        ],
    )
    assert (
        find_near_duplicate_groups(docs, block_shingles=5000).filter("kept").count()
        == 300
    )
    assert captured[0].filter("other_blocks > 1").isEmpty()


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    long_text = generate_text(3, 60_000)
    blank_rows = [(1, None), (2, ""), (2, ""), (3, " \t\n"), (None, None)]
    unique_rows = [
        (4, text),
        (4, "Two  words"),
        (None, other_text),
        (7, long_text),
        (9, "É"),
        (10, "é"),
    ]
    duplicate_rows = [
        (4, text),
        (None, text),
        (5, replace_words(text, 1, 1)),
        (6, "two\nWORDS"),
        (None, other_text),
        (8, f"{long_text} end"),
    ]
    docs = documents(spark, blank_rows + unique_rows + duplicate_rows)
    expected = [
        *((doc_id, 0, doc_id, True) for doc_id, _ in blank_rows),
        *[(4, 196, 4, True), (None, 46, None, True)] * 2,
        *[(None, 196, 4, False), (5, 196, 4, False), (4, 1, 4, True), (6, 1, 4, False)],
        *[
            (7, 59_996, 7, True),
            (8, 59_997, 7, False),
            (9, 1, 9, True),
            (10, 1, 10, True),
        ],
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)
    assert_same_rows(
        strip_extra_columns(drop_near_duplicates(docs)), blank_rows + unique_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("compared, miss", [(40, 1e-3), (200, 1e-8)])
def test_posterior_crosses_miss_probability_at_min_required_matches(compared, miss):
    similarity = (np.arange(200_000) + 0.5) / 200_000

    def compute_posterior(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (compared - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = min_required_matches(compared, Fraction(4, 5), miss)
    assert compute_posterior(min_matches - 1) < miss <= compute_posterior(min_matches)


def test_sequential_test_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash = MinHash()

    def compute_signature(seed: int, size: int) -> np.ndarray:
        return np.frombuffer(
            minhash.signature(
                minhash.shingle_hashes(generate_text(seed, size).encode())
            ),
            "<u2",
        )

    for seed in range(300):
        signatures = np.array([compute_signature(seed, size) for size in (44, 84, 104)])
        assert minhash.plausible(signatures[2], signatures, np.arange(3)).tolist() == [
            1,
            2,
        ]


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        fetch_sql_rows(data_dir, sql.NEAR_DUPLICATES_SQL),
    )

"""Tests for word-level winnowing, using synthetic text."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.llm import line_dedup, line_parts


@pytest.mark.parametrize("min_words", [1, 4, 13, 50])
def test_emits_each_selected_word_once_with_its_window_range(spark, min_words):
    rng = random.Random(min_words)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=count))
        for count in (0, 49, 50, 51, 57, 58, 400)
    ]
    docs = create_dataframe(spark, "doc_id long, text string", enumerate(texts))
    expected = {}
    for doc_id, hashes in docs.select(
        "doc_id", line_parts._word_hashes(F.col("text"))
    ).collect():
        for start in range(len(hashes) - min_words + 1):
            min_index = min(
                range(start, start + min_words // 2 + 1), key=hashes.__getitem__
            )
            expected.setdefault(
                (doc_id, min_index),
                (doc_id, start, min(min_index, len(hashes) - min_words)),
            )
    actual = line_parts._fingerprints(docs, min_words).select("doc_id", "start", "last")
    assert_same_rows(actual, list(expected.values()))


def test_word_counts_and_hashes_ignore_whitespace_differences(spark):
    lines = create_dataframe(
        spark,
        "text string",
        [(sep.join(["a", "bé", "c"]),) for sep in (" ", "  ", "\t", " \r", "\x0b\f")],
    )
    text = F.col("text")
    result = lines.select(
        line_dedup._word_count(text, 2),
        line_dedup._word_count(text, 9),
        line_parts._word_hashes(text),
    )
    assert [
        (capped, total, len(hashes))
        for capped, total, hashes in result.distinct().collect()
    ] == [(2, 3, 3)]

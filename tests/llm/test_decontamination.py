"""Tests for benchmark decontamination, using synthetic benchmark items."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    strip_extra_columns,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    select_anchor_words,
    build_block_index,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    hamming_join,
    index_blocks,
    window_fingerprints,
)

BENCHMARK_SCHEMA = "item_id long, text string"
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def test_packed_counters_match_reference_simhash(spark, capsys):
    hashes = np.concatenate(
        [np.random.default_rng(1).integers(-(2**63), 2**63, 70), np.full(60, -1)]
    )
    rows = [
        (stride, hashes.tolist(), stride, list(range(1, 9))) for stride in (1, 3, 7)
    ]
    hashes_df = create_dataframe(
        spark, "key int, hashes array<long>, stride int, steps array<int>", rows
    )

    def simhash(window: np.ndarray) -> int:
        bits = np.arange(64)
        return int(
            (
                (2 * (window[:, None] >> bits & 1).sum(axis=0) > len(window)) << bits
            ).sum()
        )

    window_specs = [
        (stride, stride * steps) for stride in (1, 3, 7) for steps in range(1, 9)
    ]
    windows = window_fingerprints(hashes_df, ["key"])
    expected = [
        (stride, i, n, simhash(hashes[i : i + n]))
        for stride, n in window_specs
        for i in range(0, 131 - n, stride)
    ]
    assert_same_rows(windows.drop("blocks"), expected)
    windows.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 7, 9, 11])
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    base_hash = 0x1234_5678_9ABC_DEF0
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2)))
        for _ in range(3000)
    ]

    def create_fingerprints(id_column: str, values: list[int]):
        rows = [
            (i, 12, int(np.uint64(value).astype(np.int64)))
            for i, value in enumerate(values)
        ]
        df = create_dataframe(spark, f"{id_column} int, size int, simhash long", rows)
        return df.withColumn("blocks", index_blocks(F.col("simhash")))

    index = build_block_index(
        create_fingerprints("item", [base_hash]).withColumn("radius", F.lit(radius)),
        radius,
    )
    matches = hamming_join(
        create_fingerprints("at", [base_hash ^ mask for mask in masks]), index
    )
    assert {row.at for row in matches.collect()} == {
        i for i, mask in enumerate(masks) if mask.bit_count() <= radius
    }


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_reaching_threshold_requires_an_anchor_word(spark, threshold):
    rng = random.Random(3)
    items = {
        item: {generate_text((item, i), 3): rng.choice([1, 1, 9]) for i in range(item)}
        for item in range(1, 40)
    }
    rows = [
        (item, *entry, sum(weights.values()))
        for item, weights in items.items()
        for entry in weights.items()
    ]
    anchors_df = select_anchor_words(
        create_dataframe(
            spark, "item long, shingle string, weight long, item_weight long", rows
        ),
        threshold,
    )
    anchors = {item: set(anchor_words) for item, anchor_words in anchors_df.collect()}
    for item, weights in items.items():
        unanchored_weight = sum(
            weight
            for shingle, weight in weights.items()
            if anchors[item].isdisjoint(shingle.split())
        )
        assert unanchored_weight / sum(weights.values()) < threshold
        assert threshold < 1 or len(anchors[item]) == 1


def test_finds_exact_matches_at_every_length_and_offset(spark):
    items = [
        (size, generate_text(("item", size), size)) for size in [*range(1, 70), 300]
    ]
    rows = [
        (size * 10 + offset, f"{generate_text(0, offset)} {text}")
        for size, text in items
        for offset in range(8)
    ]
    leaks = find_leaks(
        documents(spark, rows),
        create_dataframe(spark, BENCHMARK_SCHEMA, items),
        max_index_rows=150_000,
    )
    assert_same_rows(
        leaks.drop("text_hash"),
        [(doc_id, doc_id // 10, doc_id % 10, 1.0) for doc_id, _ in rows],
    )


def test_finds_edited_copies_with_exact_similarity_scores(spark):
    items = [(i, generate_text(("item", i), 30 + i % 30)) for i in range(150)]
    rows = [
        (
            i,
            f"{generate_text(i, i % 23)} {replace_words(text, i, 1)} {generate_text(-i, 9)}",
        )
        for i, text in items
    ]
    rows += [(1000 + i, " ".join(reversed(text.split()))) for i, text in items]
    leaks = find_leaks(
        documents(spark, rows), create_dataframe(spark, BENCHMARK_SCHEMA, items)
    ).collect()
    assert len(leaks) >= 0.9 * len(items)
    for leak in leaks:
        item_words = items[leak.item_id][1].split()
        matches = [
            f" {' '.join(item_words[i : i + 5])} " in rows[leak.doc_id][1]
            for i in range(len(item_words) - 4)
        ]
        assert leak.similarity == pytest.approx(np.mean(matches))


def test_finds_items_of_15_to_59_words_with_any_single_edit(spark):
    items = [(size, generate_text(("item", size), size)) for size in range(15, 60)]
    rows = []
    for size, text in items:
        item_words = text.split()
        for i in range(size):
            for replacement in (["x"], [], ["x", item_words[i]]):
                edited = " ".join([*item_words[:i], *replacement, *item_words[i + 1 :]])
                rows.append(
                    (
                        len(rows) * 100 + size,
                        f"{generate_text(i, len(rows) % 8)} {edited} {generate_text(size, i % 2)}",
                    )
                )
    leaks = find_leaks(
        documents(spark, rows), create_dataframe(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id"),
        [(doc_id, doc_id % 100) for doc_id, _ in rows],
    )


def test_match_below_threshold_requires_single_edit_and_majority_overlap(spark):
    item = generate_text("item", 15).split()
    short_item = generate_text("tiny", 6).split()
    items = create_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, " ".join(item)), (2, " ".join(short_item))]
    )
    edited_copies = [
        [*item[:7], "x", *item[8:]],
        [*item[:12], "x", "y", item[14]],
        [*short_item[:5], "x"],
    ]
    docs = documents(spark, list(enumerate(map(" ".join, edited_copies))))
    assert_same_rows(find_leaks(docs, items).select("doc_id"), [(0,)])
    assert find_leaks(docs, items, allow_one_edit=False).collect() == []


def test_downweights_template_shared_by_many_items(spark):
    template = generate_text("template", 50)
    items = create_dataframe(
        spark,
        BENCHMARK_SCHEMA,
        [(i, f"{template} {generate_text(i, 7)}") for i in range(100)],
    )
    docs = documents(
        spark,
        [
            (1, f"{template} {generate_text('own', 7)}"),
            (2, f"{template} {generate_text(42, 7)}"),
        ],
    )
    assert_same_rows(
        flag_contaminated(docs, items),
        [(1, False, 0, None, 0.0), (2, True, 1, 42, 1.0)],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = f"Straße, {generate_text(1, 20)}."
    null_id_item = generate_text(2, 15)
    items = documents(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, " ?")],
        BENCHMARK_SCHEMA,
    )
    clean = [
        (1, None),
        (2, ""),
        (None, generate_text(3, 40)),
        (4, item[:60]),
        (4, item[:60]),
    ]
    contaminated = [
        (None, item.upper().replace(" ", "!\n")),
        (4, item),
        (4, item),
        (5, f"{generate_text(4, 100_000)} {null_id_item}"),
    ]
    docs = documents(spark, clean + contaminated)
    assert_same_rows(strip_extra_columns(drop_contaminated(docs, items)), clean)
    assert drop_contaminated(
        documents(spark, clean), create_dataframe(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(clean)
    assert flag_contaminated(documents(spark, []), items).collect() == []


def test_query_flags_sample_documents_containing_benchmark_items(spark, samples):
    def read_normalized(table: str) -> list[tuple]:
        rows = queries.read_table(spark, samples / "sf0.01", table).collect()
        return [
            (row[0], " ".join(["", *re.findall(r"\w+", row.text.upper()), ""]))
            for row in rows
        ]

    items = read_normalized("benchmark")
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized("documents")
        if any(item in text for _, item in items)
    }
    flagged = (
        queries.decontamination(spark, samples / "sf0.01")
        .filter("contaminated")
        .collect()
    )
    assert (
        expected_ids
        and {row.doc_id for row in flagged if row.similarity == 1} == expected_ids
    )

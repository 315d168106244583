"""Tests that chunked encoding matches SentencePiece's encoding of the full text."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.piece_encoding import decode_token_ids, encode_and_verify
from tillhouse.llm.piece_lattice import Lattice, PieceModel, find_best_states

EDGE_CASE_TEXTS = [
    generate_text(1, 300),
    generate_text(2, 200).replace(" ", ""),
    "internationalization" * 20,
    f"{' ' * 150}a{'-' * 131}\n\n{'a' * 97}  ",
    "".join(random.Random(3).choices("ab e\n\t梦é𝄞\x00", k=600)),
]
# Appending this protobuf field to a serialized model sets its type to unigram.
AS_UNIGRAM = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.TOKENIZER_FILE)


def encode_in_chunks(lattice: Lattice, text: str, chunk_size: int) -> list[int]:
    chunks = lattice.chunks(lattice.normalize(text), chunk_size)
    states = find_best_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    return np.concatenate(
        [
            lattice.backtrace(chunk, *state_pair)
            for chunk, state_pair in zip(chunks, pairwise(states))
        ]
    ).tolist()


def test_chunked_bpe_encoding_matches_sentencepiece_across_chunk_sizes(model):
    lattice = Lattice(model)
    processor = model.processor()
    for text, chunk_size in product(EDGE_CASE_TEXTS, (32, 33, 47, 200)):
        assert encode_in_chunks(lattice, text, chunk_size) == processor.encode(text)


def test_chunked_unigram_encoding_reaches_optimal_score(model):
    unigram = PieceModel(model.proto + AS_UNIGRAM)
    lattice = Lattice(unigram)
    processor = unigram.processor()
    assert processor.encode(EDGE_CASE_TEXTS[1]) != model.processor().encode(
        EDGE_CASE_TEXTS[1]
    )
    for text, chunk_size in product(EDGE_CASE_TEXTS[:3], (32, 47)):
        ids = encode_in_chunks(lattice, text, chunk_size)
        assert processor.decode(ids) == text
        assert sum(processor.get_score(ids)) == sum(
            processor.get_score(processor.encode(text))
        )


@pytest.mark.parametrize(
    "sizes", [(1, 1), (1, 3, 1), (1, 2, 3, 2, 4, 1), (1, 3, 2, 3, 2, 3, 2, 1)]
)
def test_find_best_states_matches_brute_force(sizes):
    matrices = [
        np.random.default_rng(seed).normal(size=shape)
        for seed, shape in enumerate(pairwise(sizes))
    ]
    paths = product(*map(range, sizes))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(matrices, pairwise(path))
        ),
    )
    assert find_best_states(matrices) == list(best_path)


def test_token_ids_match_full_text_encoding_for_every_row(spark, model):
    long_text = generate_text(4, 30_000)
    processor = model.processor()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, long_text),
        (0, long_text),
        (None, long_text),
        (7, None),
        (8, ""),
        (9, " a"),
        (9, " a"),
    ]
    encoded = [(doc_id, text and processor.encode(text)) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids or []), [] if ids == "" else ids, True)
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        encode_and_verify(documents(spark, rows), model, chunk_size=256), expected
    )
    assert encode_and_verify(documents(spark, []), model).collect() == []


def test_decoding_skips_control_tokens_and_loses_literal_whitespace_marker(
    spark, model
):
    ids_with_bos_eos = [1, *model.processor().encode("é 𝄞"), 2]
    invalid_byte_ids = [model.processor().piece_to_id("<0xFF>")]
    ids_df = create_dataframe(
        spark,
        "ids array<int>",
        [(ids_with_bos_eos,), (invalid_byte_ids,), ([],), (None,)],
    )
    assert_same_rows(
        ids_df.select(decode_token_ids(F.col("ids"), model)),
        [("é 𝄞",), ("�",), ("",), (None,)],
    )
    assert (
        not encode_and_verify(documents(spark, [(1, "a▁b")]), model).first().round_trip
    )


def test_query_matches_sentencepiece_on_sample_documents(spark, samples, model):
    docs = queries.read_table(spark, samples / "sf0.01", "documents").collect()
    processor = model.processor()
    expected = [(doc.doc_id, processor.encode(doc.text), True) for doc in docs]
    assert_same_rows(
        queries.piece_encoding(spark, samples / "sf0.01").drop("n_tokens"), expected
    )

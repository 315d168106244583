"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

Long texts are split into chunks at fixed offsets, regardless of token boundaries. Each chunk yields a small transfer
matrix, a max-plus scan over a document's matrices resolves the piece at each boundary, and the chunks are then
backtraced independently. The token ids match those from encoding the whole text; see ``piece_lattice`` for why.
"""

from collections.abc import Callable
from dataclasses import astuple
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY_COLUMNS, document_key
from tillhouse.llm.piece_lattice import (
    SPACE,
    Chunk,
    Lattice,
    PieceModel,
    find_best_states,
)
from tillhouse.llm.tasks import Records, map_records
from tillhouse.operators.joins import join_null_safe
from tillhouse.runtime import written

_KEY_SCHEMA = "doc_id long, text_hash long"


def encode(
    docs: DataFrame, model: PieceModel, chunk_size: int = 32_768, verify: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and the token ``ids``.

    Null text gives null ids and empty text an empty array. Duplicate rows are preserved and other columns ignored.
    Texts of up to ``chunk_size`` bytes are encoded map-side as a single chunk, with no scan. Only the chunks of longer
    texts are shuffled. A unigram model may break exact ties differently across a chunk boundary, and a model without
    byte fallback encodes a run of unknown characters as one id per chunk that it overlaps.

    ``verify`` adds a ``round_trip`` flag for whether the ids decode to exactly the original text. The check runs in
    the Python worker that does the encoding, whereas ``decode_token_ids`` would need a second worker per task.
    """
    texts = docs.select(*document_key(), F.col("text").cast("binary"))
    is_long = F.coalesce(F.octet_length("text") > chunk_size, F.lit(False))
    encode_short = partial(
        _encode_documents, model, _make_decoder(model) if verify else None
    )
    short_docs = map_records(
        texts.filter(~is_long),
        encode_short,
        f"{_KEY_SCHEMA}, ids array<int>, round_trip boolean",
        batch=256,
    )

    schema = f"{_KEY_SCHEMA}, number int, text string, start int, stop int"
    raw_chunks = map_records(
        texts.filter(is_long),
        partial(_split_into_chunks, model, chunk_size),
        schema,
        batch=64,
    )
    # The deduplication shuffle also distributes each document's chunks across tasks.
    chunks = written(
        raw_chunks.groupBy(*raw_chunks.columns).agg(F.count("*").alias("copies"))
    )
    schema = f"{_KEY_SCHEMA}, number int, matrix array<array<double>>"
    matrices = map_records(
        chunks.drop("copies"), partial(_compute_transfer_matrices, model), schema
    )
    chains = matrices.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        _collect_ordered("matrix").alias("matrices")
    )
    states = map_records(
        chains,
        _resolve_boundary_states,
        f"{_KEY_SCHEMA}, number int, entry_state int, exit_state int",
    )

    chunks_with_states = join_null_safe(
        chunks, states, [*DOCUMENT_KEY_COLUMNS, "number"]
    )
    encoded_chunks = map_records(
        chunks_with_states,
        partial(_backtrace_chunks, model),
        f"{_KEY_SCHEMA}, copies long, number int, ids array<int>",
        batch=64,
    )
    reassembled = encoded_chunks.groupBy(*DOCUMENT_KEY_COLUMNS, "copies").agg(
        F.flatten(_collect_ordered("ids")).alias("ids")
    )
    if verify:
        reassembled = reassembled.withColumn(
            "round_trip",
            F.xxhash64(decode_token_ids(F.col("ids"), model)) == F.col("text_hash"),
        )
    long_docs = reassembled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copy", "copies")
    return short_docs.select(*long_docs.columns).union(long_docs)


def decode_token_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to the original text as normalized by the model.

    Null ids decode to null, control pieces to an empty string, and invalid UTF-8 to the replacement character. The
    model's whitespace marker, U+2581, decodes to a space. An out-of-vocabulary id raises an error.
    """
    decode = _make_decoder(model)

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            (decode(row.values) if row.is_valid else None for row in id_lists),
            pa.string(),
        )

    return decode_pieces(ids)


def encode_and_verify(docs: DataFrame, model: PieceModel, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and a ``round_trip`` flag for lossless decoding."""
    n_tokens = F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens")
    encoded = encode(docs, model, verify=True, **options)
    return encoded.select(
        "doc_id", n_tokens, F.col("ids").alias("token_ids"), "round_trip"
    )


def _make_decoder(model: PieceModel) -> Callable[[np.ndarray | pa.Array], str]:
    processor = model.processor()

    def token_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        is_special = processor.is_control(token_id) or processor.is_unknown(token_id)
        return (
            processor.decode([token_id]) if is_special else piece.replace(SPACE, " ")
        ).encode()

    token_bytes = pa.array(map(token_to_bytes, range(len(processor))), pa.binary())
    prefix = " " if processor.normalize("a").startswith(SPACE) else ""

    def decode(ids: np.ndarray | pa.Array) -> str:
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(ids)], token_bytes.take(ids)), b""
        ).to_pylist()
        return joined.decode(errors="replace").removeprefix(prefix)

    return decode


def _collect_ordered(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("number", column)))[column]


def _encode_documents(
    model: PieceModel, decode: Callable[[np.ndarray], str] | None, texts: Records
) -> Records:
    lattice = Lattice(model)
    for *key, text in texts:
        ids = (
            None
            if text is None
            else lattice.segment(lattice.normalize(text.decode(errors="replace")))
        )
        yield *key, ids, decode and (ids is None or decode(ids).encode() == text)


def _split_into_chunks(model: PieceModel, size: int, texts: Records) -> Records:
    lattice = Lattice(model)
    for *key, text in texts:
        for chunk_index, chunk in enumerate(
            lattice.chunks(lattice.normalize(text.decode(errors="replace")), size)
        ):
            yield *key, chunk_index, *astuple(chunk)


def _compute_transfer_matrices(model: PieceModel, chunks: Records) -> Records:
    lattice = Lattice(model)
    for *key, text, start, stop in chunks:
        yield *key, lattice.transfer_matrix(Chunk(text, start, stop)).tolist()


def _resolve_boundary_states(chains: Records) -> Records:
    for *key, matrices in chains:
        for chunk_index, boundary_states in enumerate(
            pairwise(find_best_states([np.array(matrix) for matrix in matrices]))
        ):
            yield *key, chunk_index, *boundary_states


def _backtrace_chunks(model: PieceModel, chunks: Records) -> Records:
    lattice = Lattice(model)
    for *key, chunk_index, text, start, stop, copies, entry_state, exit_state in chunks:
        yield *key, copies, chunk_index, lattice.backtrace(
            Chunk(text, start, stop), entry_state, exit_state
        )

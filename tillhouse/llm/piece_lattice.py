"""A SentencePiece segmentation lattice that can be split at arbitrary offsets.

The state at a chunk boundary is the piece that covers the next character. Each chunk has a transfer matrix holding the
best score from each entry state to each exit state, or negative infinity for an impossible transition. Matrices are
multiplied in the max-plus semiring, and the best path through the product matches the model's segmentation of the
whole text:

* A unigram model selects the highest-scoring path.
* A BPE model allows a transition only if applying merges to the chunk's text produces those two boundary pieces.
  Adjacent chunks then share a piece, so no merge can cross their boundary and exactly one path remains.
"""

import os
import re
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

Span = tuple[int, int]

SPACE = "▁"
_WORD = f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"
_WORD_END = f"[^{SPACE}](?={SPACE})"
# Appending this protobuf field to a model clears its character map and disables its whitespace handling.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_CACHED_WORDS, _CACHED_WORD_CHARS = 400_000, 48


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model."""

    proto: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "PieceModel":
        """Load a model file from ``directory`` on the submitting machine, defaulting to ``TOKENIZER_DIR``."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)


@dataclass(frozen=True)
class Chunk:
    """Normalized text with overlap. ``start`` and ``stop`` are the boundary offsets, or None at the document's ends."""

    text: str
    start: int | None
    stop: int | None


class _WordIdCache(dict):
    """A bounded cache from normalized words to their token ids as bytes. Only short words are stored."""

    def __init__(self, model: PieceModel):
        self._processor = PieceModel(
            model.proto + _IDENTITY_NORMALIZER_SPEC
        ).processor()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._processor.encode(word), np.int32).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_WORD_CHARS:
            self[word] = ids
        return ids


class Lattice:
    """Per-task state for chunking, scoring and segmenting text with a model."""

    def __init__(self, model: PieceModel):
        processor = model.processor()
        vocab_ids = list(range(len(processor)))
        is_special = np.any(
            [
                processor.is_byte(vocab_ids),
                processor.is_control(vocab_ids),
                processor.is_unknown(vocab_ids),
            ],
            axis=0,
        )
        self._pieces = {
            piece: token_id
            for token_id, piece in enumerate(processor.id_to_piece(vocab_ids))
            if not is_special[token_id]
        }
        self._scores = np.array(processor.get_score(vocab_ids))
        self._longest = max(map(len, self._pieces))
        self._by_merging = not _supports_nbest(processor)
        self._by_words = not any(map(re.compile(_WORD_END).search, self._pieces))
        self._word_ids = _WordIdCache(model)
        self.normalize = processor.normalize

    def segment(self, text: str) -> np.ndarray:
        """Encode normalized text as token ids."""
        words = re.findall(_WORD, text) if self._by_words else [text]
        return np.frombuffer(b"".join(map(self._word_ids.__getitem__, words)), np.int32)

    def chunks(self, text: str, size: int) -> list[Chunk]:
        """Split normalized text every ``size`` characters, increasing ``size`` if boundary states could overlap."""
        size, overlap = max(size, 2 * self._longest), self._longest

        def make_chunk(offset: int) -> Chunk:
            left_overlap = min(offset, overlap)
            stop = left_overlap + size if offset + size < len(text) else None
            return Chunk(
                text[offset - left_overlap : offset + size + overlap],
                left_overlap if offset else None,
                stop,
            )

        return [make_chunk(offset) for offset in range(0, max(len(text), 1), size)]

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Compute the score from each entry state to each exit state, up to an additive constant."""
        chunk = self._without_inner_words(chunk)
        entries, exits = self._states(chunk)
        ids = {span: self._ids_of(chunk, span) for span in entries + exits}

        @cache
        def encode_range(start: int, stop: int) -> tuple[bytes, float]:
            token_ids = self.segment(chunk.text[start:stop])
            return token_ids.tobytes(), self._scores[token_ids].sum()

        def score_transition(entry_span: Span, exit_span: Span) -> float:
            if not self._by_merging:
                return (
                    self._scores[ids[entry_span]].sum()
                    + encode_range(entry_span[1], exit_span[0])[1]
                )
            merged, total = encode_range(entry_span[0], exit_span[1])
            if merged.startswith(ids[entry_span].tobytes()) and merged.endswith(
                ids[exit_span].tobytes()
            ):
                return total - self._scores[ids[exit_span]].sum()
            return -np.inf

        return np.array(
            [
                [score_transition(entry_span, exit_span) for exit_span in exits]
                for entry_span in entries
            ]
        )

    def backtrace(self, chunk: Chunk, entry_state: int, exit_state: int) -> np.ndarray:
        """Return a chunk's token ids, from its entry piece up to but excluding the next chunk's entry piece."""
        entries, exits = self._states(chunk)
        entry_span = entries[entry_state]
        exit_span = exits[exit_state]
        return np.concatenate(
            [
                self._ids_of(chunk, entry_span),
                self.segment(chunk.text[entry_span[1] : exit_span[0]]),
            ]
        )

    def _states(self, chunk: Chunk) -> tuple[list[Span], list[Span]]:
        def find_covering_spans(
            boundary: int | None, default_offset: int
        ) -> list[Span]:
            if boundary is None:
                return [(default_offset, default_offset)]
            starts = range(max(boundary + 1 - self._longest, 0), boundary + 1)
            spans = (
                (a, b)
                for a in starts
                for b in range(
                    boundary + 1, min(a + self._longest, len(chunk.text)) + 1
                )
            )
            return [
                (a, b)
                for a, b in spans
                if b - a == 1 or chunk.text[a:b] in self._pieces
            ]

        return find_covering_spans(chunk.start, 0), find_covering_spans(
            chunk.stop, len(chunk.text)
        )

    def _ids_of(self, chunk: Chunk, span: Span) -> np.ndarray:
        piece = chunk.text[slice(*span)]
        return (
            np.array([self._pieces[piece]], np.int32)
            if piece in self._pieces
            else self.segment(piece)
        )

    def _without_inner_words(self, chunk: Chunk) -> Chunk:
        """Drop whole words that overlap no boundary state, since they add the same score to every path."""
        low = (chunk.start or 0) + self._longest
        high = (chunk.stop or len(chunk.text)) - self._longest
        first = (
            re.compile(_WORD_END).search(chunk.text, low, high)
            if self._by_words
            else None
        )
        if first is None:
            return chunk
        last = re.compile(f"(?s).*{_WORD_END}").match(chunk.text, low, high)
        stop = chunk.stop and chunk.stop - (last.end() - first.end())
        return Chunk(
            chunk.text[: first.end()] + chunk.text[last.end() :], chunk.start, stop
        )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state before each matrix and after the last, assuming one start and one end state.

    The up-sweep multiplies adjacent matrices level by level into a single product. The down-sweep uses each product's
    known entry and exit states to resolve the state between its two factors.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    states = [0]
    for factors, (entry_state, exit_state) in zip(
        pairs, pairwise(find_best_states([reduce(max_plus, pair) for pair in pairs]))
    ):
        if len(factors) == 2:
            states.append(
                int(np.argmax(factors[0][entry_state] + factors[1][:, exit_state]))
            )
        states.append(exit_state)
    return states


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best segmentation, which only unigram models do."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False

"""MinHash signatures, with Bayesian pruning and exact Jaccard verification of candidate pairs."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

VALUE_BYTES = 2
_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHash:
    """Configuration and similarity tests for near-duplicate detection.

    Two texts are near duplicates if their sets of shingles (``shingle_words`` consecutive words) have a Jaccard
    similarity of at least ``threshold``. Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    A text with fewer than ``shingle_words`` words is a single shingle.

    A pair becomes a candidate if it matches in any of ``bands`` LSH bands of ``band_rows`` values. With the defaults,
    about one in eight million pairs exactly at the threshold is missed. Signatures are then compared ``batch`` values
    at a time, and a pair is pruned once its posterior probability of reaching the threshold falls below
    ``miss_probability`` (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search").
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bands: int = 40,
        band_rows: int = 5,
        batch: int = 40,
        miss_probability: float = 1e-8,
    ):
        if min(shingle_words, bands, band_rows, batch) < 1 or not (
            0 < threshold <= 1 and 0 < miss_probability < 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold and miss probability between 0 and 1"
            )
        self.shingle_words = shingle_words
        self.bands = bands
        self.band_rows = band_rows
        self.threshold = Fraction(str(threshold))
        num_hashes = bands * band_rows
        self._multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=num_hashes, dtype=np.uint32)
            | 1
        )
        batch_slices = [
            slice(start, min(start + batch, num_hashes))
            for start in range(0, num_hashes, batch)
        ]
        self._looks = [
            (
                batch_slice,
                min_required_matches(
                    batch_slice.stop, self.threshold, miss_probability
                ),
            )
            for batch_slice in batch_slices
        ]

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes without building the shingles themselves."""
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, hashes: np.ndarray) -> bytes:
        """Compute the MinHash signature, keeping only the low bytes of each minimum.

        Truncated values may collide, but that can only send extra pairs to exact verification.
        """
        min_hashes = np.full(len(self._multipliers), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            chunk = hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
            min_hashes = np.minimum(min_hashes, (chunk * self._multipliers).min(axis=0))
        return min_hashes.astype(f"<u{VALUE_BYTES}").tobytes()

    def plausible(
        self, query: np.ndarray, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` (row indexes in ``signatures``) that pass the sequential test against ``query``."""
        matches = np.zeros(len(candidates), np.int64)
        for batch_slice, min_matches in self._looks:
            if not len(candidates):
                break
            matches += (signatures[candidates, batch_slice] == query[batch_slice]).sum(
                axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates

    def are_similar(self, shingles: set[bytes], other_shingles: set[bytes]) -> bool:
        intersection_size = len(shingles & other_shingles)
        union_size = len(shingles) + len(other_shingles) - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def survivors(
        self, tile: dict, members: list[dict]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left-block member's index with its unpruned right-block candidates from other components.

        Pairs that match in an earlier band than the tile's are skipped, since that band handles them.
        """
        buffer = b"".join(member["signature"] for member in members)
        signatures = np.frombuffer(buffer, f"<u{VALUE_BYTES}").reshape(len(members), -1)
        earlier_bands = np.frombuffer(
            buffer, f"S{VALUE_BYTES * self.band_rows}"
        ).reshape(len(members), -1)[:, : tile["band"]]
        blocks, components = (
            np.array([member[name] for member in members])
            for name in ("block", "component")
        )
        right_indexes = np.flatnonzero(blocks == tile["right"])
        for position, left_index in enumerate(
            np.flatnonzero(blocks == tile["left"]).tolist()
        ):
            candidates = (
                right_indexes[position + 1 :]
                if tile["left"] == tile["right"]
                else right_indexes
            )
            candidates = self.plausible(
                signatures[left_index],
                signatures,
                candidates[components[candidates] != components[left_index]],
            )
            if len(
                candidates := candidates[
                    ~(earlier_bands[candidates] == earlier_bands[left_index]).any(
                        axis=1
                    )
                ]
            ):
                yield left_index, candidates


def min_required_matches(
    num_compared: int, threshold: Fraction, miss_probability: float
) -> int:
    """Return the minimum matches out of ``num_compared`` for which P(similarity >= threshold) >= ``miss_probability``.

    With a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass above t equals the
    CDF of Binomial(n + 1, t) at m.
    """
    trials = num_compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, cdf in enumerate(accumulate(pmf)) if cdf >= miss_probability),
        num_compared,
    )

"""Order MinHash: fingerprints sensitive to edit distance, unlike plain MinHash, which ignores k-mer order.

Each k-mer of a text is tagged with its occurrence index, so that duplicates are counted. For each of many random
permutations, the smallest few tagged k-mers are selected, sorted by position and hashed as a tuple (Marçais et al.,
"Locality-sensitive hashing for the edit distance"). Two texts match on a tuple only if the same k-mers are selected
and appear in the same order.

The permutations are rotations of a single hash, each starting at a different offset on the hash ring. Each is
uniformly random, and one sort order serves all of them. These are column expressions, so no shuffle is required.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bind, count_below, indexes

WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"(?s)."

# Pack each k-mer into a non-negative long (hash in the high bits, position in the low bits) to avoid sorting structs.
# 28 position bits suffice because Spark arrays hold fewer than 2^28 longs.
_HASH_BITS, _POSITION_BITS = 35, 28
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MASK = ((1 << _HASH_BITS) - 1) << _POSITION_BITS


def order_minhash(
    text: Column,
    k: int = 2,
    tuple_size: int = 2,
    tuples: int = 64,
    tokens: str = WORD_PATTERN,
) -> Column:
    """Compute the Order MinHash signature of the full text as an array of ``tuples`` integers.

    A k-mer is ``k`` consecutive matches of the regex ``tokens``; use ``CHARACTER_PATTERN`` for scripts without spaces.
    A text with fewer than ``k`` tokens yields a single k-mer, so null, empty and blank texts have the same signature.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError("k, tuple_size and tuples must be positive")

    def build_kmers(token_array: Column) -> Column:
        start_positions = indexes(F.greatest(F.size(token_array) - k + 1, F.lit(1)))
        return F.transform(
            start_positions,
            lambda pos: _pack_hash_and_position(
                F.xxhash64(*(F.get(token_array, pos + i) for i in range(k))), pos
            ),
        )

    def build_signature(sorted_kmers: Column) -> Column:
        def select_min_kmers(start_index: Column) -> Column:
            return F.array(
                *(
                    sorted_kmers[(start_index + i) % F.size(sorted_kmers)]
                    for i in range(tuple_size)
                )
            )

        def hash_tuple(permutation_index: Column) -> Column:
            return _hash_in_text_order(
                bind(
                    count_below(
                        sorted_kmers, permutation_index * (_HASH_MASK // tuples)
                    ),
                    select_min_kmers,
                )
            )

        return F.transform(indexes(F.lit(tuples)), hash_tuple)

    token_array = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(tokens), 0)
    return bind(
        F.sort_array(
            bind(F.sort_array(bind(token_array, build_kmers)), _hash_with_occurrence)
        ),
        build_signature,
    )


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of matching tuples in two signatures: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(signature, other, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hexadecimal string with eight digits per tuple."""
    hex_values = F.transform(
        signature, lambda value: F.lpad(F.hex(value.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(hex_values, ""))


def with_signature(
    docs_df: DataFrame, text: str = "text", output_col: str = "signature", **options
) -> DataFrame:
    """Add the ``order_minhash`` signature of the ``text`` column to ``docs_df`` as ``output_col``.

    An existing column of that name is replaced. All other columns and all rows, including duplicates, are preserved.
    """
    return docs_df.withColumn(output_col, order_minhash(F.col(text), **options))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _hash_with_occurrence(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence index, the number of identical k-mers earlier in the text."""

    def rehash_kmer(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = F.when(
            F.get(kmers, index - 1) >= kmer_hash, index - count_below(kmers, kmer_hash)
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )

    return F.transform(kmers, rehash_kmer)


def _hash_in_text_order(kmers: Column) -> Column:
    position_hash_pairs = F.transform(
        kmers,
        lambda kmer: F.struct(
            kmer.bitwiseAND(_POSITION_MASK), kmer.bitwiseAND(_HASH_MASK).alias("hash")
        ),
    )
    return F.hash(F.sort_array(position_hash_pairs)["hash"])

"""Text normalization for fuzzy matching of names and ids."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented Latin letters to their ASCII base letters using Unicode NFD decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def words_of(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in ``text``, in order of appearance."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def folded(text: Column) -> Column:
    """Lowercase ``text`` and strip accents and non-alphanumeric characters. Return null if the result is empty."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.nullif(
        F.regexp_replace(
            unaccented, r"[^\p{L}\p{M}\p{Nd}]|\p{InCombiningDiacriticalMarks}", ""
        ),
        F.lit(""),
    )


def serial_number(identifier: Column) -> Column:
    """Extract the numeric suffix of an id such as ``IN-1002220``, or null if it is missing or exceeds 18 digits."""
    return F.nullif(
        F.regexp_extract(identifier, r"(?<!\d)(\d{1,18}+) *+\z", 1), F.lit("")
    ).cast("bigint")

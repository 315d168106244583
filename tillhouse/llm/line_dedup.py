"""Deletes runs of lines that have already appeared, in an earlier document or higher up in the same one.

A run is long enough to go if it has ``min_lines`` lines or ``min_words`` words, so a stray short line stays and a
copied paragraph doesn't. Lines are compared without the white space around them, and blank ones are passed over.

Runs are found by winnowing (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting"). A window
is a long enough run of at most ``min_lines`` lines, and its smallest line hash is a fingerprint. Two copies of a run
share their windows, and so their fingerprints. Each position of a fingerprint is joined to the earliest one, and the
match is extended both ways as far as a window reaches; the neighbouring fingerprints carry on from there. Every line
of every long enough repeat is found, without forming the pairs of a common line. Only built-in functions run.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bind, indexes
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_join_side,
    join_findings,
)
from tillhouse.llm.line_parts import ProtectedWordsFinder, remove_repeated_windows
from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import written

_WHITE_SPACE = " \t\x0b\f\r"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Stretches that repeat earlier text: ``doc_id``, ``text_hash``, ``first_line``, ``last_line``, ``source_doc_id``.

    Lines count from 0, and a long run comes as several stretches that touch or overlap. Documents are ordered by
    ``doc_id``, with null last and ties broken by a hash of the text. Repeated rows are one document, and so are not
    repeats of each other.
    """
    if min_lines < 2 or min_words < 1:
        raise ValueError(
            "min_lines must be at least 2; min_words=1 deletes every repeated line"
        )
    reach = min_lines - 1
    positions = written(_fingerprints(docs, min_lines, min_words))
    repeated = (
        positions.groupBy("fingerprint")
        .agg(F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    # The earliest use of a common line may stand in other company, so such a line is split up by its windows.
    company = F.when(F.col("uses") > 2, _window_hashes(min_lines, min_words)).otherwise(
        F.array(F.lit(0).cast("long"))
    )
    place = F.struct(
        F.isnull("doc_id").alias("unnumbered"),
        *DOCUMENT_KEY_COLUMNS,
        F.col("around")[reach]["number"].alias("line")
    )
    uses = skew_aware_join(
        positions, materialize_join_side(repeated), ["fingerprint"]
    ).select(
        "fingerprint",
        "around",
        place.alias("place"),
        F.explode(company).alias("company"),
    )
    source = F.min(F.struct("place", F.col("around.hash").alias("hashes"))).alias(
        "source"
    )
    earliest = uses.groupBy("fingerprint", "company").agg(source)
    matches = skew_aware_join(uses, earliest, ["fingerprint", "company"]).filter(
        "place > source.place"
    )

    up = _match_extension_length(reach, -1)
    down = _match_extension_length(reach, 1)
    runs = matches.withColumn("run", F.slice("around", reach + 1 - up, up + 1 + down))
    words = F.aggregate("run", F.lit(0), lambda total, line: total + line["words"])
    return runs.filter((F.size("run") >= min_lines) | (words >= min_words)).select(
        "place.doc_id",
        "place.text_hash",
        F.array_min("run.number").alias("first_line"),
        F.array_max("run.number").alias("last_line"),
        F.col("source.place.doc_id").alias("source_doc_id"),
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50, within_lines: bool = False
) -> DataFrame:
    """For every row: ``doc_id``, its ``text`` without the repeated runs, and ``n_lines_removed``.

    Blank lines inside a run go with it. A null text stays null, and a text that is wholly a repeat is left empty or
    blank. Repeated rows stay, and other columns are ignored.

    ``within_lines`` then also cuts every run of ``min_words`` words that came earlier in what is left, wherever in a
    line it begins and ends, and counts those in ``n_words_removed``. Look for near duplicates and benchmark leaks
    before using it, since it cuts out what they are recognised by.
    """
    whole = _remove_repeated_runs(
        docs, min_lines=min_lines, min_words=min_words
    ).select("doc_id", "text", "n_lines_removed")
    if not within_lines:
        return whole
    cut = remove_repeated_windows(written(whole), min_words)
    return cut.select("row.doc_id", "text", "row.n_lines_removed", "n_words_removed")


def drop_repeated_lines(
    docs: DataFrame,
    length_column: str | None = None,
    min_lines: int = 3,
    min_words: int = 50,
    spare: ProtectedWordsFinder | None = None,
) -> DataFrame:
    """``docs`` with all its columns, cut as by ``dedup_lines`` with ``within_lines``, less the rows this leaves blank.

    Where a text has changed, ``length_column`` is set to its number of characters. The cuts within lines leave the
    words that ``spare`` names, for a later step that has to recognise them.
    """
    whole = _apply_deduplicated_text(
        _remove_repeated_runs(docs, min_lines=min_lines, min_words=min_words),
        "n_lines_removed",
        length_column,
    )
    return _apply_deduplicated_text(
        remove_repeated_windows(written(whole), min_words, spare),
        "n_words_removed",
        length_column,
    )


def _apply_deduplicated_text(
    cut: DataFrame, count_column: str, length_column: str | None
) -> DataFrame:
    """The columns of each ``row`` with its new ``text``, unless the cut has left that blank."""
    changed = F.col(count_column) > 0
    row = F.col("row").withField("text", F.col("text"))
    if length_column:
        row = row.withField(
            length_column,
            F.when(changed, F.length("text")).otherwise(F.col("row")[length_column]),
        )
    kept = cut.filter(~changed | F.col("text").rlike(r"\S"))
    return kept.select(row.alias("row")).select("row.*")


def _remove_repeated_runs(docs: DataFrame, **options) -> DataFrame:
    numbers = find_repeated_runs(docs, **options).withColumn(
        "line", F.explode(F.sequence("first_line", "last_line"))
    )
    removed = numbers.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set("line").alias("removed")
    )

    def remaining(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(indexes(F.size(lines)), "removed"), lambda at: lines[at]
            ),
            "\n",
        )

    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        bind(F.split("row.text", "\n"), remaining)
    )
    count = F.coalesce(F.array_size("removed"), F.lit(0)).cast("long")
    return join_findings(docs, removed).withColumns(
        {"text": text, "n_lines_removed": count}
    )


def _fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The lines that are the minimum of some window, each in the middle of the array ``around`` of its neighbours."""

    def describe(line: Column, number: Column) -> Column:
        def of_trimmed(trimmed: Column) -> Column:
            words = _word_count(trimmed, min_words).alias("words")
            return F.when(
                trimmed != "",
                F.struct(
                    number.alias("number"), F.xxhash64(trimmed).alias("hash"), words
                ),
            )

        return bind(F.btrim(line, F.lit(_WHITE_SPACE)), of_trimmed)

    def surroundings(lines: Column) -> Column:
        steps = range(1 - min_lines, min_lines)
        return F.transform(
            lines, lambda _, at: F.array(*(F.get(lines, at + step) for step in steps))
        )

    lines = F.array_compact(F.transform(F.split("text", "\n"), describe))
    keyed = docs.select(*document_key(), "text")
    placed = keyed.select(
        *DOCUMENT_KEY_COLUMNS, F.explode(bind(lines, surroundings)).alias("around")
    )
    minima = placed.filter(F.size(_window_hashes(min_lines, min_words)) > 0)
    return minima.withColumn("fingerprint", F.col("around")[min_lines - 1]["hash"])


def _word_count(trimmed: Column, most: int) -> Column:
    """A line's words, up to ``most``. Where single spaces part them, counting those saves making the words."""
    has_other_gaps = reduce(
        or_, map(trimmed.contains, ["  ", *_WHITE_SPACE.replace(" ", "")])
    )
    spaces = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(" ")))
    return F.when(has_other_gaps, F.size(F.split(trimmed, r"\s+", most))).otherwise(
        F.least(spaces + 1, F.lit(most))
    )


def _window_hashes(min_lines: int, min_words: int) -> Column:
    """Hashes of the windows whose rightmost minimum is the middle line of ``around``."""
    middle = min_lines - 1
    lines = [F.col("around")[at] for at in range(2 * min_lines - 1)]

    def window(first: int, last: int) -> Column:
        own = lines[middle]["hash"]
        inside = lines[first : last + 1]
        tests = [line["hash"] >= own for line in lines[first : middle + 1]]
        tests += [line["hash"] > own for line in lines[middle + 1 : last + 1]]
        if len(inside) < min_lines:
            tests.append(sum(line["words"] for line in inside) >= min_words)
        return F.when(
            reduce(and_, tests), F.xxhash64(*(line["hash"] for line in inside))
        )

    ends = (
        (first, last)
        for first in range(min_lines)
        for last in range(middle, first + min_lines)
    )
    return F.array_compact(F.array(*(window(first, last) for first, last in ends)))


def _match_extension_length(reach: int, direction: int) -> Column:
    """For how many lines a match goes on from its fingerprint, upwards (-1) or downwards (1)."""
    length = F.lit(reach)
    for step in range(reach, 0, -1):
        at = reach + direction * step
        length = F.when(
            F.col("around")[at]["hash"] == F.col("source.hashes")[at], length
        ).otherwise(step - 1)
    return length

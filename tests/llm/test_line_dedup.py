"""Tests comparing line deduplication with a brute-force reference implementation."""

import random
import re

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, strip_extra_columns, generate_text
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    find_repeated_runs,
)


def brute_force(
    rows: list[tuple], min_lines: int = 3, min_words: int = 50
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for run in (
                nonblank_indices[start:stop]
                for stop in range(start + 1, len(nonblank_indices) + 1)
            ):
                content = tuple(lines[i].strip() for i in run)
                if content in seen and (
                    len(run) >= min_lines or len(" ".join(content).split()) >= min_words
                ):
                    removed.update(range(run[0], run[-1] + 1))
                seen.add(content)
        results.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(removed),
            )
        )
    return results


def brute_force_within_lines(rows: list[tuple], min_words: int = 50) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text, n_lines_removed in brute_force(rows, min_words=min_words):
        words, output, prev_removed = text.split(), [], False
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        removed = set()
        for i, window in enumerate(windows):
            if window in seen:
                removed.update(range(i, i + min_words))
            seen.add(window)
        raw_words = re.findall(r"\s*\S+\s*", text)
        for i, word in enumerate(raw_words):
            if i not in removed:
                needs_newline = (
                    output
                    and prev_removed
                    and "\n" in raw_words[i - 1]
                    and "\n" not in output[-1].lstrip()
                )
                output.append(f"\n{word}" if needs_newline else word)
            prev_removed = i in removed
        results.append(
            (
                doc_id,
                "".join(output) if removed else text,
                n_lines_removed,
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize("min_lines, min_words", [(3, 9), (5, 14), (2, 1)])
def test_removes_all_repeated_runs_with_skewed_line_frequencies(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = [
        "",
        " \r",
        "menu",
        " menu\r",
        *(generate_text(i, 1 + i % 10) for i in range(200)),
    ]
    weights = [1 / (1 + i) for i in range(len(lines))]
    rows = [
        (i, "\n".join(rng.choices(lines, weights, k=rng.randint(1, 25))))
        for i in range(400)
    ]
    rows += [
        (400 + i, f"{generate_text(('top', i), 3)}\n{text}") for i, text in rows[:40]
    ]
    result = dedup_lines(
        documents(spark, rows), min_lines=min_lines, min_words=min_words
    )
    assert_same_rows(result, brute_force(rows, min_lines, min_words))


def test_match_extends_in_both_directions_and_reports_source_document(spark):
    runs = find_repeated_runs(
        documents(spark, [(7, "x\na\nb\nc\ny"), (9, "p\nq\na\n\nb\nc\nz")])
    )
    assert_same_rows(runs.drop("text_hash").distinct(), [(9, 2, 5, 7)])


def test_edge_cases_preserve_columns_and_first_occurrence(spark):
    passage = generate_text(1, 51)
    many_lines = "\n".join(map(str, range(30_000)))
    unchanged = [
        (1, None, None),
        (2, "", 0),
        (3, "\n \n", 3),
        (4, passage, 7),
        (4, passage, 7),
        (6, many_lines, 0),
    ]
    changed = [
        (None, f"{passage}\nown", None),
        (5, f"{passage}\n", 0),
        (7, f"{many_lines}\nend", 0),
        (8, "ha\n" * 20_000, 0),
    ]
    docs = documents(
        spark, unchanged + changed, "doc_id long, text string, n_chars long"
    )
    expected = [*unchanged, (None, "own", 3), (7, "end", 3), (8, "ha\n", 3)]
    assert_same_rows(
        strip_extra_columns(drop_repeated_lines(docs, "n_chars")), expected
    )
    assert dedup_lines(documents(spark, [])).collect() == []


def test_keeps_one_occurrence_when_documents_share_an_id(spark):
    result = dedup_lines(documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")]))
    assert_same_rows(result.select("n_lines_removed"), [(0,), (3,)])


@pytest.mark.parametrize(
    "min_words, vocabulary", [(1, 3000), (9, 3), (50, 2), (50, 400)]
)
def test_removes_windows_seen_in_earlier_documents_at_any_offset(
    spark, min_words, vocabulary
):
    rng = random.Random(vocabulary)

    def sample_words(count: int) -> list[str]:
        return [f"é{rng.randrange(vocabulary)}" for _ in range(count)]

    def generate_document() -> str:
        start = rng.randrange(len(source_words))
        copied = source_words[start : start + min_words + rng.randint(-2, 30)]
        words = (
            sample_words(rng.choice([0, 5, 70]))
            + copied
            + sample_words(rng.choice([0, 5, 70]))
        )
        return "".join(
            rng.choices([" ", "\t ", "\n"], [30, 1, 1])[0] + word for word in words
        )

    source_words = sample_words(600)
    rows = [(i, generate_document()) for i in range(150)]
    result = dedup_lines(documents(spark, rows), min_words=min_words, within_lines=True)
    assert_same_rows(result, brute_force_within_lines(rows, min_words))


def test_removes_repeats_within_a_document_including_overlaps(spark):
    passage = generate_text("passage", 50)
    cases = [
        (period, length)
        for period in range(1, 60)
        for length in (49 + period, 50 + period, 200)
    ]
    periodic_rows = [
        (i, " ".join((generate_text(i, period).split() * 200)[:length]))
        for i, (period, length) in enumerate(cases)
    ]
    result = dedup_lines(
        documents(spark, [(-1, f"a {passage} b {passage} c"), *periodic_rows]),
        within_lines=True,
    )
    assert_same_rows(
        result,
        [(-1, f"a {passage} b c", 0, 50), *brute_force_within_lines(periodic_rows)],
    )


def test_removes_only_repeated_passages_from_edge_case_rows(spark):
    passage = generate_text(1, 50)
    short_text = generate_text(2, 49)
    long_text = generate_text(3, 100_000)
    repetitive_text = "ha " * 20_000
    source_row = (4, f"a {passage} b {passage} c {short_text}")
    unchanged = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, f"d {short_text} e"),
        (6, long_text),
    ]
    changed = [
        (None, f"f {passage}\ng"),
        (5, f"h {passage} i"),
        *[(8, f"j {long_text}")] * 2,
        (9, f"{repetitive_text}k"),
    ]
    expected = [
        (None, "f \ng", 0, 50),
        (5, "h i", 0, 50),
        *[(8, "j ", 0, 100_000)] * 2,
        (9, "k", 0, 20_000),
    ]
    changed += [source_row, source_row, (7, repetitive_text)]
    expected += [
        *[(4, f"a {passage} b c {short_text}", 0, 50)] * 2,
        (7, "ha ", 0, 19_999),
    ]
    result = dedup_lines(documents(spark, unchanged + changed), within_lines=True)
    assert_same_rows(result, [(*row, 0, 0) for row in unchanged] + expected)
    assert dedup_lines(documents(spark, []), within_lines=True).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, samples):
    docs = queries.read_table(spark, samples / "sf0.01", "documents").select(
        "doc_id", "text"
    )
    assert_same_rows(dedup_lines(docs), brute_force(docs.collect()))
    assert_same_rows(
        queries.line_dedup(spark, samples / "sf0.01"),
        brute_force_within_lines(docs.collect()),
    )

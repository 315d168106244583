"""Tests for personal data (PII) span detection. All names, numbers and addresses are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents
from tillhouse.llm import queries
from tillhouse.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    summarize_personal_data,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def expected_base_summary(doc_id: int | None, text: str | None) -> tuple:
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_rules_on_random_and_edge_case_rows(spark):
    parts = [
        "4111 1111-1111 1111",
        "4111111111111111",
        "+1 (555) 010-9999",
        "10.0.0255.1",
        "a@b.c",
        "256",
        "00",
    ]
    parts += list("@.+- (0179_%x𝄞é\n")
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 40)))) for i in range(1500)]
    rows += [(None, "a@b.c_d@e.f"), (0, "1.2.3.4.5.6.7.8"), rows[1], (2, None), (3, "")]
    summary = summarize_personal_data(documents(spark, rows)).collect()
    assert_same_rows(
        [row[:-1] for row in summary], [expected_base_summary(*row) for row in rows]
    )
    for row in summary:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.partition(":")[0] in REFERENCE_RULES
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_handles_long_runs_and_large_span_counts(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "a@b" + ".c" * 200_000,
        "7" * 300_000,
        "é a@b.c" * 20_000,
    ]
    summary = summarize_personal_data(documents(spark, enumerate(texts)))
    expected = [(0, 0, 0), (1, 0, 0), (2, 1, 0), (3, 0, 0), (4, 20_000, 0)]
    assert_same_rows(summary.select("doc_id", "n_email", "n_card"), expected)
    assert summarize_personal_data(documents(spark, [])).collect() == []


def test_voting_detects_additional_spans_without_false_positives(spark):
    positives = {
        "Call me on 555.010.9999 today": ("local_phone", "555.010.9999"),
        "a letter by Maria Schmidt came": ("person", "Maria Schmidt"),
        "ask Dr. Zork Blem about it": ("person", "Zork Blem"),
        "my ssn is 123-45-6789": ("national_id", "123-45-6789"),
        "she lives at 12 Quince Road now": ("address", "12 Quince Road"),
        "try jo [at] mail [dot] org": ("masked_email", "jo [at] mail [dot] org"),
        "amex 3714 496353 98431": ("likely_card", "3714 496353 98431"),
    }
    negatives = [
        "the General Public License",
        "order 123.456.7890",
        "a Zork Blem",
        "4111 1111 1111 1112",
        "v 1.2.300.4",
    ]
    texts = [*positives, *negatives]
    spans = find_personal_data(documents(spark, enumerate(texts))).collect()
    assert_same_rows(
        [(span.kind, texts[span.doc_id][span.start : span.end]) for span in spans],
        positives.values(),
    )


def test_classifier_generalizes_to_similar_spans_without_votes(spark):
    texts = [
        "thanks to Zork Blem",
        "seen near Zork Blem",
        *["thanks to Anna Blem"] * 400,
        *["near Oak Hill"] * 50,
    ]
    spans = find_personal_data(documents(spark, enumerate(texts))).filter("doc_id < 2")
    assert_same_rows(spans.select("doc_id", "kind"), [(0, "person")])


def test_estimates_reliabilities_from_vote_agreement_alone():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.85, 0.75, 0.6])
    labels = np.where(rng.random((50_000, 1)) < 0.35, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracy, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracy, abs=0.02)


def test_query_finds_spans_in_sample_data_and_none_in_clean_documents(spark, samples):
    docs = queries.read_table(spark, samples / "sf0.01", "documents").collect()
    summary = queries.personal_data(spark, samples / "sf0.01").collect()
    assert_same_rows(
        [row[:-1] for row in summary],
        [expected_base_summary(doc.doc_id, doc.text) for doc in docs],
    )
    assert [row for row in summary if row.spans and not any(row[1:5])] == []

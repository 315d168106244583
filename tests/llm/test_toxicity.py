"""Tests for toxicity severity grading, using held-out labels and synthetic texts with placeholder insults."""

import random

import numpy as np
import pytest

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, strip_extra_columns, generate_text
from tillhouse.llm.queries import read_table
from tillhouse.llm.toxicity import drop_toxic, fit_severity, grade_severity

GRADE_SCHEMA = "doc_id long, grade int"
TRUE_WEIGHTS = {"daft": 2.0, "vile": 4.0}
TRUE_THRESHOLDS = [2.0, 3.5, 5.5]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a severity model to grades sampled from a known cumulative-link model."""
    rng, texts, grades = random.Random(1), [], []
    for doc_id in range(4000):
        insults = [word for word in TRUE_WEIGHTS if rng.random() < 0.4]
        latent_score = sum(map(TRUE_WEIGHTS.get, insults)) + np.log(
            1 / rng.random() - 1
        )
        texts.append(
            (doc_id, " ".join([*insults, *["ok"] * (8 - len(insults)), f"{doc_id}"]))
        )
        grades.append((doc_id, int(np.searchsorted(TRUE_THRESHOLDS, latent_score))))
    edge_case_grades = [(None, 3), (0, None), grades[1], (5000, 3), (6000, 3)]
    docs_df = documents(spark, [*texts, texts[2], (None, "unlabelled"), (5000, None)])
    return fit_severity(
        docs_df, create_dataframe(spark, GRADE_SCHEMA, grades + edge_case_grades)
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds(model):
    assert model.grades == [0, 1, 2, 3]
    assert model.term_weights == pytest.approx(TRUE_WEIGHTS, abs=0.3)
    assert model.thresholds == pytest.approx(TRUE_THRESHOLDS, abs=0.3)


def test_expected_severity_sums_probabilities_of_exceeding_each_threshold(spark, model):
    graded_df = grade_severity(
        documents(spark, enumerate(["ok", "Daft!", "VILE", "daft,vile"])), model
    ).sort("doc_id")
    expected = [
        sum(1 / (1 + np.exp(threshold - score)) for threshold in TRUE_THRESHOLDS)
        for score in (0, 2, 4, 6)
    ]
    assert [row.expected_severity for row in graded_df.collect()] == pytest.approx(
        expected, abs=0.1
    )
    assert [row.grade for row in graded_df.filter("doc_id != 1").collect()] == [0, 2, 3]


def test_edge_case_rows_are_classified_on_full_text(spark, model):
    clean_docs = [
        (1, None),
        (2, ""),
        (3, " \n!"),
        (None, "ok"),
        (4, "ok"),
        (4, "ok"),
        (5, generate_text(5, 100_000)),
    ]
    toxic_docs = [
        (4, "vile"),
        (None, "vile"),
        (6, generate_text(6, 100_000) + " vile" * 50),
    ]
    docs_df = documents(spark, clean_docs + toxic_docs)
    assert_same_rows(strip_extra_columns(drop_toxic(docs_df, model)), clean_docs)
    graded_df = grade_severity(docs_df, model)
    assert_same_rows(graded_df.filter("toxic").select("doc_id"), [(4,), (None,), (6,)])
    assert_same_rows(
        graded_df.filter("doc_id < 4"),
        [(doc_id, False, 0.0, 0.0, 0) for doc_id in (1, 2, 3)],
    )


def test_drops_nothing_with_fewer_than_two_grades_or_no_predictive_terms(spark):
    docs_df = documents(spark, [(1, "vile"), (2, "ok"), (3, "")])
    for grades in ([], [(1, 0)], [(1, 1), (2, 0), (3, 0)]):
        model = fit_severity(
            docs_df, create_dataframe(spark, GRADE_SCHEMA, grades), degrees=3
        )
        assert drop_toxic(docs_df, model).count() == 3
    assert grade_severity(documents(spark, []), model).collect() == []


def test_max_examples_is_enforced_with_duplicate_ids(spark):
    docs_df = documents(
        spark, [(i % 2, f"{('ok', 'vile')[i % 2]} {i}") for i in range(200)]
    )
    grades_df = create_dataframe(spark, GRADE_SCHEMA, [(0, 0), (1, 1)])
    assert list(fit_severity(docs_df, grades_df, max_examples=40).term_weights) == [
        "vile"
    ]
    assert fit_severity(docs_df, grades_df, max_examples=4).term_weights == {}


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, samples):
    docs_df, labels_df = (
        read_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    model = fit_severity(
        docs_df,
        labels_df.filter("doc_id % 4 != 1").selectExpr("doc_id", "toxic AS grade"),
        degrees=3,
    )
    held_out_df = labels_df.filter("doc_id % 4 = 1").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions = (
        grade_severity(docs_df.join(held_out_df, "doc_id"), model)
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert model.grades == [0, 1, 2, 3]
    assert np.mean([row.toxic for row in predictions if row.truth]) > 0.9
    assert np.mean([row.toxic for row in predictions if not row.truth]) < 0.01

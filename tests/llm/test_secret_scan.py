"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import find_secrets, summarize_secrets

REPO_DOCUMENT_SCHEMA = "doc_id long, text string, owner string, repository string"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def expected_base_summary(doc_id: int | None, text: str | None) -> tuple:
    matches_by_rule = [
        [
            (m.start(), rule_index, f"{kind}:{m.start()}:{m.end()}")
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= min_length
        ]
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
    ]
    serialized_spans = ",".join(span for *_, span in sorted(sum(matches_by_rule, [])))
    return (
        doc_id,
        *map(len, matches_by_rule),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def summarize(spark, rows):
    return summarize_secrets(
        documents(spark, rows, REPO_DOCUMENT_SCHEMA),
        F.col("owner"),
        F.col("repository"),
    )


def test_base_spans_match_reference_regexes_on_random_and_edge_case_rows(spark):
    fragments = [
        "Token",
        "api_KEY=",
        "passwd: ",
        "ſecret=",
        "AKIA",
        "0123abcd",
        "Q7W8E9R0",
        "12345678",
        *"=:\"' 𝄞\n/",
    ]
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 40))), "a", None)
        for i in range(1500)
    ]
    rows += [
        (None, "f" * 300_000, None, None),
        (0, "é AKIAQ7W8E9R0Q7W8E9" * 10_000, "b", "c"),
        rows[1],
    ]
    rows += [
        (2, None, None, "c"),
        (3, "", "a", "c"),
        (4, "token=secret: Q7W8E9R0Q7W8E9R0", "a", "c"),
    ]
    assert_same_rows(
        [row[:5] for row in summarize(spark, rows).collect()],
        [expected_base_summary(*row[:2]) for row in rows],
    )
    assert summarize(spark, []).collect() == []


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token, live_token, shared_token = (
        f"ghp_{letter}Zk3mQ9vT2xW7bN5cR8dF1" for letter in "ABC"
    )
    rows = [
        *((1, example_token, owner, "site") for owner in ("ann", "bo", None)),
        *(
            (2, live_token, "ann", repository)
            for repository in ["site"] * 50 + ["app", "tools", None]
        ),
        *((3, shared_token, owner, "site") for owner in ("ann", "bo")),
        (4, "password=aaaaaaaaaaaaXX", "ann", "site"),
        (5, "db://me:changeme_Zk3mQ9@host", "ann", "site"),
    ]
    secrets_df = find_secrets(
        documents(spark, rows, REPO_DOCUMENT_SCHEMA),
        F.col("owner"),
        F.col("repository"),
    )
    expected = [(1, 3, 3, "example"), (2, 1, 4, "live"), (3, 2, 2, "shared")]
    expected += [(doc_id, 1, 1, "placeholder") for doc_id in (4, 5)]
    assert_same_rows(
        secrets_df.select("doc_id", "n_owners", "n_repositories", "verdict").distinct(),
        expected,
    )
    assert "Zk3m" not in str(secrets_df.collect())

    span = "vendor:0:26"
    spans_df = (
        summarize(spark, rows)
        .select("doc_id", "spans", "live_spans", "example_spans")
        .distinct()
    )
    expected = [
        (1, "", "", span),
        (2, span, span, ""),
        (3, span, "", ""),
        (4, "assign:0:23", "", ""),
        (5, "", "", ""),
    ]
    assert_same_rows(spans_df, expected)


def test_detects_additional_secret_types(spark):
    body = "Zk3mQ9vT2xW7bN5cR8dF1hJ4"
    texts = {
        "jwt": f"eyJ{body}.{body}.{body}",
        "url_password": f"db://me:{body}@host",
        "bearer": f"Bearer {body}==",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----",
    }
    secrets_df = find_secrets(
        documents(spark, enumerate(texts.values())), F.lit("ann"), F.lit("site")
    )
    assert_same_rows(
        secrets_df.filter("verdict = 'live'").select("doc_id", "kind"), enumerate(texts)
    )


def test_query_finds_secrets_in_sample_documents(spark, samples):
    docs = queries.read_table(spark, samples / "sf0.01", "documents").collect()
    summary = queries.secret_scan(spark, samples / "sf0.01").collect()
    assert_same_rows(
        [row[:5] for row in summary],
        [expected_base_summary(doc.doc_id, doc.text) for doc in docs],
    )

"""Tests that findings join back to the correct documents, whether or not they are small enough to broadcast."""

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import documents
from tillhouse.llm.documents import document_key, join_findings


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_fallback_for_large_findings_matches_broadcast_join(spark, how):
    edge_cases = [
        (None, "a"),
        (None, "b"),
        (None, None),
        (7, None),
        (7, "a"),
        (7, "a"),
        (8, ""),
    ]
    docs = documents(spark, edge_cases + [(i, f"text {i}") for i in range(10, 2000)])
    findings = (
        docs.filter("doc_id % 7 = 0 OR text = 'a'")
        .select(*document_key(), "text")
        .distinct()
    )
    fallback_df = join_findings(docs, findings, how, max_bytes=200)
    broadcast_df = join_findings(docs, findings, how)
    assert fallback_df.dtypes == broadcast_df.dtypes
    assert_same_rows(
        *(df.selectExpr("to_json(struct(*))") for df in (fallback_df, broadcast_df))
    )

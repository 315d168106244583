"""End-to-end pipeline tests on a synthetic corpus with one targeted case per stage."""

import pytest

import corpus_pipeline
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    strip_extra_columns,
    generate_text,
)
from tests.llm.test_line_dedup import brute_force_within_lines
from tillhouse.runtime import written

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)


def make_document(doc_id: int | None, text: str) -> tuple:
    return doc_id, text, "en", None, len(text)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    training_docs = [
        make_document(i, f"{generate_text(i, 10)}{' vile' * (i % 3 == 0)}")
        for i in range(90)
    ]
    tables = {
        "documents": create_dataframe(spark, DOCUMENT_SCHEMA, training_docs),
        "labels": create_dataframe(
            spark,
            "doc_id long, quality int, toxic int",
            [(i, 1, int(i % 3 == 0)) for i in range(90)],
        ),
        "benchmark": create_dataframe(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_handles_its_target_case_and_preserves_edge_case_rows(
    spark, data_dir
):
    original = make_document(1, generate_text("original", 200))
    clean_docs = [
        original,
        make_document(2, PASSAGE),
        (3, None, None, None, None),
        make_document(4, ""),
        make_document(None, "no id"),
    ]
    clean_docs.append(make_document(5, generate_text("long", 20_000)))
    toxic = make_document(6, "so vile")
    contaminated = make_document(7, f"{generate_text(7, 9)} {ITEM}")
    repeated_line = make_document(8, f"own words\n{PASSAGE}")
    repeated_line_deduped = make_document(8, "own words")
    # One edit leaves long duplicate passages to remove. Editing every 50th word leaves none, but is still a near-duplicate.
    single_edit = make_document(9, replace_words(original[1], 1, 1))
    single_edit_deduped = make_document(
        9, brute_force_within_lines([original[:2], single_edit[:2]])[1][1]
    )
    near_duplicate_text = " ".join(
        "other" if i % 50 == 49 else word for i, word in enumerate(original[1].split())
    )
    duplicates = [original, make_document(10, near_duplicate_text)]
    deduped = [repeated_line_deduped, single_edit_deduped]
    expected_by_stage = [
        [repeated_line, single_edit, *duplicates, contaminated],
        [*deduped, *duplicates, contaminated],
        [*deduped, contaminated],
        deduped,
    ]

    docs_df = documents(
        spark, [*clean_docs, toxic, *expected_by_stage[0]], DOCUMENT_SCHEMA
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        output_df = written(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(
            strip_extra_columns(docs_df := output_df), clean_docs + expected
        )
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).selectExpr(
        "doc_id", "n_tokens > 0", "round_trip"
    )
    assert_same_rows(
        tokens_df,
        [(doc_id, bool(text), True) for doc_id, text, *_ in [*clean_docs, *deduped]],
    )


def test_contaminated_document_is_still_dropped_after_inline_passage_dedup(
    spark, data_dir
):
    quiz = f"{generate_text('before', 30)} it's a so-called - quiz:{ITEM}? {generate_text('after', 30)}"
    originals = [make_document(1, f"a {PASSAGE} b"), make_document(2, f"c {quiz} d")]
    duplicates = [
        make_document(3, f"e {PASSAGE} f"),
        make_document(4, PASSAGE),
        make_document(None, f"g {quiz} answer"),
    ]
    docs_df = documents(spark, originals + duplicates, DOCUMENT_SCHEMA)
    deduped_df = written(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, data_dir)
    )
    assert_same_rows(
        strip_extra_columns(deduped_df),
        [
            *originals,
            make_document(3, "e f"),
            make_document(None, f"g quiz:{ITEM}? answer"),
        ],
    )
    clean_df = corpus_pipeline.remove_benchmark_leaks(spark, deduped_df, data_dir)
    assert_same_rows(
        strip_extra_columns(clean_df), [originals[0], make_document(3, "e f")]
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, documents(spark, [], DOCUMENT_SCHEMA), data_dir).collect()
            == []
        )


def test_run_encodes_only_clean_documents(spark, data_dir):
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id"),
        [(i,) for i in range(90) if i % 3],
    )

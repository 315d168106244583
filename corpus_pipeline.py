"""Corpus preprocessing pipeline: toxicity filtering, line and near deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output, and all but the last preserve the input columns, including extra ones.
Rows with null or empty text pass every filter and produce no tokens. Null IDs are retained and sort last, duplicate
rows are collapsed in the near-deduplication stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated, find_leaked_words
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.piece_encoding import encode_and_verify
from tillhouse.llm.piece_lattice import PieceModel
from tillhouse.llm.queries import (
    TOKENIZER_FILE,
    read_documents,
    read_table,
    train_severity_model,
)
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.runtime import new_scratch_path, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 3-line or 50-word span, update ``n_chars``, and drop documents left empty.

    Within-line deduplication preserves words matching a benchmark item, so decontamination still drops the document.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_repeated_lines(
        docs, length_column="n_chars", spare=lambda df: find_leaked_words(df, benchmark)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and flag whether the token IDs decode back to the original text."""
    return encode_and_verify(docs, PieceModel.load(TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from pathlib import Path
from string import ascii_lowercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_dataframe

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = "row text_hash removed first node count score spans base kind ids signature places host rule".split()
CONFLICTING_COLUMNS += ["a.b", "two words"]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    return create_dataframe(spark, schema, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def words(seed, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def generate_text(seed, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def replace_words(text: str, seed, count: int) -> str:
    """Replace ``count`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for i, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), count),
        words(("edit", seed), count),
    ):
        tokens[i] = word
    return " ".join(tokens)


def strip_extra_columns(df: DataFrame) -> list[tuple]:
    """Assert that the extra columns are unchanged and return the rows without them."""
    assert df.columns[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS
    rows = df.collect()
    assert all(
        row[-len(CONFLICTING_COLUMNS) :] == ("extra",) * len(CONFLICTING_COLUMNS)
        for row in rows
    )
    return [row[: -len(CONFLICTING_COLUMNS)] for row in rows]


def fetch_sql_rows(data_dir: Path, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(query).fetchall()

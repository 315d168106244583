"""Queries that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import flag_contaminated
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.personal_data import summarize_personal_data
from tillhouse.llm.piece_encoding import encode_and_verify
from tillhouse.llm.piece_lattice import PieceModel
from tillhouse.llm.secret_scan import summarize_secrets
from tillhouse.llm.toxicity import SeverityModel, fit_severity, grade_severity
from tillhouse.llm.url_filter import apply_url_rules, create_rule_table
from tillhouse.sources.folder import Folder

TOKENIZER_FILE = "piece_bpe_32k.model"

# Crawl policy rules as (verdict, host, path prefix). A host also matches its subdomains.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents. A single file often has only one row group, so it is repartitioned across all cores."""
    docs = read_table(spark, data_dir, "documents")
    is_single_file = Folder(spark, str(data_dir)).is_file("documents.parquet")
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_file
        else docs
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a four-grade severity model on the labeled documents: 0 for clean, 1 to 3 for terciles of toxic ones."""
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_severity(read_documents(spark, data_dir), grades, degrees=3)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return grade_severity(
        read_documents(spark, data_dir), train_severity_model(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict and the matching rule."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, CRAWL_RULES)
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode to the original text."""
    return encode_and_verify(
        read_documents(spark, data_dir), PieceModel.load(TOKENIZER_FILE)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in each document."""
    return summarize_personal_data(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using ``source`` as the owner and ``lang`` as the repository."""
    return summarize_secrets(
        read_documents(spark, data_dir), F.col("source"), F.col("lang")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sequences of three lines, or of fifty words at any position, from each document."""
    return dedup_lines(read_documents(spark, data_dir), within_lines=True)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )

"""Secret scanning that distinguishes leaked credentials from widely copied examples.

A tutorial key appears under many unrelated owners, while a real key appears under one. Candidates are therefore hashed,
and the distinct repositories and owners of each hash are counted across the corpus. Plaintext secrets never leave the
scan stage. Only built-in functions are used, and frequent values are partially aggregated before every shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, join_findings
from tillhouse.llm.spans import count_spans, find_spans, format_span_list
from tillhouse.operators.joins import skew_aware_join
from tillhouse.runtime import written


@dataclass(frozen=True)
class _SecretPattern:
    """A regex ``pattern``, prefiltered by ``hint``, whose ``group`` captures a secret of at least ``least_chars``."""

    name: str
    pattern: str
    hint: str
    group: int = 0
    least_chars: int = 1


_SEPARATOR = "[:=_-]"
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]++-----"
)
_BASE_PATTERNS = (
    _SecretPattern("assign", _ASSIGNMENT, _SEPARATOR, group=2, least_chars=12),
    _SecretPattern("access", "AKIA[A-Z0-9]{14,}+", "AKIA"),
    _SecretPattern("hex", "[0-9a-f]{16,}+", "[0-9a-f]"),
)
# Publicly documented token prefixes, JWTs, passwords in URLs, authorization headers and PEM private keys.
_EXTENDED_PATTERNS = (
    _SecretPattern(
        "vendor",
        r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|npm_)[\w-]{20,}+",
        _SEPARATOR,
    ),
    _SecretPattern("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}+", "eyJ"),
    _SecretPattern(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)@",
        _SEPARATOR,
        group=1,
        least_chars=8,
    ),
    _SecretPattern("bearer", r"Bearer ([\w.~+/-]{20,}+=*+)", "Bearer ", group=1),
    _SecretPattern("private_key", _PRIVATE_KEY, _SEPARATOR, group=1),
)
# Common placeholders for real secrets.
_PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|x{5}|\$\{|0123456789|1234567890"


def find_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    example_owners: int = 3,
    min_entropy: float = 2.8,
) -> DataFrame:
    """Return one row per candidate in each row of ``docs``, with its span, ``secret_sha256``, counts and ``verdict``.

    ``n_owners`` and ``n_repositories`` count the owners and repositories with the same secret, treating null as a
    distinct value. The verdict is the first of these that applies:

    * ``example``: found under at least ``example_owners`` owners;
    * ``placeholder``: matches the placeholder pattern, or has under ``min_entropy`` bits per character;
    * ``live``: found under a single owner, in any number of repositories;
    * ``shared``: found under a few owners, for example after a fork.

    ``base`` flags assignments to a secret-like name, access key ids and long hexadecimal strings. Spans cover the whole
    match, and spans of different kinds may overlap.
    """
    rules = _BASE_PATTERNS + _EXTENDED_PATTERNS

    def extract_secret(rule: _SecretPattern) -> Column:
        secret = F.regexp_extract("value", rule.pattern, rule.group)
        return F.when(
            (F.col("kind") == rule.name) & (F.length(secret) >= rule.least_chars),
            secret,
        )

    spans = F.concat(
        *(
            find_spans(F.col("text"), rule.name, rule.pattern, rule.hint)
            for rule in rules
        )
    )
    texts = docs.select(
        *document_key(), owner.alias("owner"), repository.alias("repository"), "text"
    )
    matches = texts.select(
        *DOCUMENT_KEY_COLUMNS, "owner", "repository", F.inline(spans)
    )
    secret = F.col("secret")
    derived_columns = {
        "base": F.col("kind").isin([rule.name for rule in _BASE_PATTERNS]),
        "secret_sha256": F.sha2(secret, 256),
        "looks_live": ~secret.rlike(_PLACEHOLDER) & (_entropy(secret) >= min_entropy),
    }
    valid_matches = matches.withColumn(
        "secret", F.coalesce(*map(extract_secret, rules))
    ).filter(secret.isNotNull())
    candidates = written(
        valid_matches.withColumns(derived_columns).drop("value", "before", "secret")
    )

    locations = candidates.select("secret_sha256", "owner", "repository").distinct()
    owners_by_secret = (
        locations.groupBy("secret_sha256", "owner").count().groupBy("secret_sha256")
    )
    secret_counts = owners_by_secret.agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    verdict = (
        F.when(F.col("n_owners") >= example_owners, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    return (
        skew_aware_join(candidates, secret_counts, ["secret_sha256"])
        .withColumn("verdict", verdict)
        .drop("looks_live")
    )


def summarize_secrets(
    docs: DataFrame, owner: Column, repository: Column, **options
) -> DataFrame:
    """Return each row's ``doc_id``, base span counts by kind, base span list hash (``base_sha256``) and span lists.

    ``spans`` contains all base spans plus any others that are live or shared. ``live_spans`` and ``example_spans`` are
    filtered by verdict. Spans are formatted as ``kind:start:end`` and sorted by position, then kind. Null or empty text
    has no spans. Duplicate rows are preserved and other columns ignored.
    """
    rule_names = [rule.name for rule in _BASE_PATTERNS + _EXTENDED_PATTERNS]
    order_by = ["start", F.array_position(F.lit(rule_names), F.col("kind"))]
    span_filters = {
        "base": "base",
        "spans": "base OR verdict IN ('live', 'shared')",
        "live_spans": "verdict = 'live'",
        "example_spans": "verdict = 'example'",
    }
    secrets_by_doc = find_secrets(docs, owner, repository, **options).groupBy(
        *DOCUMENT_KEY_COLUMNS
    )
    findings = secrets_by_doc.agg(
        *(
            format_span_list(order_by, F.expr(predicate)).alias(name)
            for name, predicate in span_filters.items()
        )
    )
    counts = (count_spans(rule.name, F.col("base")) for rule in _BASE_PATTERNS)
    docs_with_findings = join_findings(docs, findings).fillna("", list(span_filters))
    return docs_with_findings.select(
        "doc_id",
        *counts,
        F.sha2("base", 256).alias("base_sha256"),
        *list(span_filters)[1:]
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text's character distribution, in bits per character."""

    def char_frequency(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    frequencies = F.transform(F.array_distinct(F.split(text, "")), char_frequency)
    return F.aggregate(frequencies, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

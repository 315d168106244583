"""Rule-based URL filtering that uses an inverted index to avoid testing every rule against every URL.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining on a URL's tokens yields
its candidate rules, and only their regular expressions are evaluated. Uses only built-in Spark functions.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import materialize_join_side
from tillhouse.operators.joins import skew_aware_join

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Catch-all token added to every URL, used to index rules that have no literal token.
_ANY_URL = ""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from a small list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(rule_array.cast(f"array<struct<{RULE_SCHEMA}>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    The host is the part of ``url`` after the first ``://``, with ASCII letters lowercased. The path follows it, up to
    any query or fragment. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved and extra
    columns are ignored.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches URLs on its host or any subdomain whose path starts with the
    rule's path. ``*`` is a wildcard, and a null path matches any path. The longest rule takes precedence, and ties go
    to blocking rules. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with no host or with
    a verdict outside ``VERDICTS`` are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("location", F.concat("host", "path"))
    tokens = parsed_urls.select(
        "location", F.explode(_tokens(F.col("location"))).alias("token")
    )

    candidates = skew_aware_join(
        tokens, materialize_join_side(index_rules(rules, tokens)), ["token"]
    )
    best_rule = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("won")
    best_matches = (
        candidates.filter(F.regexp_like("location", "pattern"))
        .groupBy("location")
        .agg(best_rule)
    )
    return skew_aware_join(parsed_urls, best_matches, ["location"], "left").select(
        "page_id",
        "host",
        "path",
        "won.rule",
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``pattern`` and least frequent ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _glob_to_regex(path, ".*"),
    )
    # Skip tokens next to a wildcard or at the end of the path prefix, as they may match only part of a URL token.
    prefix_glob = F.concat(host, F.lit("/"), path, F.lit("*"))
    complete_tokens = _tokens(
        F.regexp_replace(prefix_glob, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "/")
    )
    rule_tokens = rules.filter(
        F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    ).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        F.explode(complete_tokens).alias("token"),
    )
    matched_tokens = url_tokens.join(
        materialize_join_side(rule_tokens.select("token").distinct()),
        "token",
        "left_semi",
    )
    rule_token_counts = skew_aware_join(
        rule_tokens,
        matched_tokens.groupBy("token").agg(F.count("*").alias("urls")),
        ["token"],
        "left",
    )
    rarest_token = F.min_by(
        "token", F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    )
    return rule_token_counts.groupBy("rule", "verdict", "pattern").agg(
        rarest_token.alias("token")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _tokens(text: Column) -> Column:
    return F.array_union(F.split(text, "[^A-Za-z0-9]+"), F.lit([_ANY_URL]))


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))

"""Finds personal data without labelled examples, by weak supervision (Ratner et al., "Data Programming").

Patterns propose spans generously. Six labelers vote on each or abstain: two by regular expression or checksum, two
by gazetteer, two by the words before the span. Expectation-maximisation estimates how reliable each labeler is from
how they agree over the whole corpus, and the resulting soft labels train a logistic span classifier.

Only built-in functions touch texts and spans. The models are fitted on a table of how often each combination of
features occurs, whose size the features bound whatever the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY_COLUMNS, document_key, join_findings
from tillhouse.llm.fitting import minimize_adam, logit, sigmoid
from tillhouse.llm.personal_data_kinds import (
    IMPERSONAL_CUES,
    KINDS,
    PersonalDataKind,
    any_of,
)
from tillhouse.llm.spans import count_spans, find_spans, format_span_list
from tillhouse.runtime import written

LABELERS = (
    "regex_layout",
    "regex_check",
    "gazetteer_known",
    "gazetteer_harmless",
    "context_cue",
    "context_impersonal",
)

# Beside the votes, the classifier sees a span's kind, and within the kind its hashed shape and preceding word.
_FEATURE_COLUMNS = ("kind_trait", "shape_trait", "word_trait")
_BUCKETS = 16
_NUM_FEATURE_VALUES = len(KINDS) * (1 + 2 * _BUCKETS)
# Before any evidence, a proposed span is more likely harmless, and a labeler counts as right in 18 of 20 votes.
_PRIOR, _PRIOR_RIGHT, _PRIOR_VOTES = 0.35, 18, 20
_EM_STEPS = 100
_MASKED_VOTES_WEIGHT = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """Each labeler's estimated share of right votes, and the logistic model trained on their soft labels."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]

    def probability(self) -> Column:
        """That a row of ``propose_spans`` is personal data."""
        trait_weights = F.from_json(F.lit(str(self.trait_weights)), "array<double>")
        terms = [
            F.col(name) * weight for name, weight in zip(LABELERS, self.vote_weights)
        ]
        terms += [F.get(trait_weights, name) for name in _FEATURE_COLUMNS]
        return 1 / (1 + F.exp(-sum(terms, F.lit(float(logit(_PRIOR))))))


def find_personal_data(docs: DataFrame, cutoff: float = 0.65) -> DataFrame:
    """Each row's spans: ``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    ``base`` spans are always reported: email addresses, IP addresses, card numbers of 16 to 19 digits that pass
    Luhn's check, and international phone numbers. Others are added where the classifier's probability reaches
    ``cutoff``, as ``likely_card`` and so on if they are of those four kinds. Spans of different kinds may overlap.
    """
    proposed = written(propose_spans(docs))
    scored = proposed.withColumn(
        "probability", fit_span_classifier(proposed).probability()
    )
    is_near_miss = ~F.col("base") & F.col("kind").isin(_base_kinds())
    kind = (
        F.when(is_near_miss, F.concat(F.lit("likely_"), "kind"))
        .otherwise(F.col("kind"))
        .alias("kind")
    )
    accepted = scored.filter(F.col("base") | (F.col("probability") >= cutoff))
    return accepted.select(
        *DOCUMENT_KEY_COLUMNS, kind, "start", "end", "base", "probability"
    )


def summarize_personal_data(docs: DataFrame, **options) -> DataFrame:
    """For every row: ``doc_id``, the number of base spans of each kind, their ``base_sha256``, and all ``spans``.

    Spans are listed as ``kind:start:end``: the base kinds first, then the others by name, each by position.
    A null or empty text has none. Repeated rows stay, and other columns are ignored.
    """
    place = F.when(
        F.col("base"), F.array_position(F.lit(_base_kinds()), F.col("kind"))
    ).otherwise(len(KINDS))
    order = [place, "kind", "start"]
    spans = find_personal_data(docs, **options).groupBy(*DOCUMENT_KEY_COLUMNS)
    found = spans.agg(
        format_span_list(order, F.col("base")).alias("base"),
        format_span_list(order).alias("spans"),
    )
    counts = (count_spans(kind, F.col("base")) for kind in _base_kinds())
    rows = join_findings(docs, found).fillna("", ["base", "spans"])
    return rows.select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def propose_spans(docs: DataFrame) -> DataFrame:
    """Every candidate span with the labelers' votes (1, -1, or 0 to abstain) and its traits, but not its text."""
    spans = F.concat(
        *(
            find_spans(F.col("text"), kind.name, kind.pattern, kind.hint)
            for kind in KINDS
        )
    )
    proposed = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY_COLUMNS, F.inline(spans)
    )
    value, lowered = F.col("value"), F.lower("value")
    checked = proposed.withColumn(
        "passes", _by_kind(lambda kind: kind.check and kind.check(value))
    )

    def matches(field: str) -> Column:
        return _by_kind(
            lambda kind: getattr(kind, field) and lowered.rlike(getattr(kind, field))
        )

    def announced(cues: list[str]) -> Column:
        return F.lower("before").rlike(rf"(?U)\b{any_of(cues)}\W+(?:\w+\W+){{0,2}}$")

    # Looking right is no evidence for a number that fails its own check.
    possible = F.coalesce("passes", F.lit(True))
    votes = (
        F.when(possible & matches("usual"), 1),
        F.when(F.col("passes"), 1).when(~F.col("passes"), -1),
        F.when(possible & matches("known"), 1),
        F.when(matches("harmless"), -1),
        F.when(_by_kind(lambda kind: announced(kind.cues)), 1),
        F.when(announced(IMPERSONAL_CUES), -1),
    )
    first = _by_kind(lambda kind: F.lit(KINDS.index(kind) * (1 + 2 * _BUCKETS)))
    shape = F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "9")
    word = F.regexp_extract(F.lower("before"), r"(?U)(\w*)\W*$", 1)
    shape_bucket, word_bucket = (
        F.pmod(F.hash(trait), F.lit(_BUCKETS)) for trait in (shape, word)
    )
    traits = (first, first + 1 + shape_bucket, first + 1 + _BUCKETS + word_bucket)
    return checked.select(
        *DOCUMENT_KEY_COLUMNS,
        "kind",
        "start",
        "end",
        F.coalesce(
            _by_kind(lambda kind: kind.certain and kind.certain(value)), F.lit(False)
        ).alias("base"),
        *(
            F.coalesce(vote, F.lit(0)).alias(name)
            for name, vote in zip(LABELERS, votes)
        ),
        *(trait.alias(name) for name, trait in zip(_FEATURE_COLUMNS, traits)),
    )


def fit_span_classifier(proposed: DataFrame) -> SpanClassifier:
    """Fit both models to all rows of ``propose_spans``. Without any, they keep their prior values.

    The classifier also sees each span with one family of labelers silenced. That teaches it what such spans look like
    and follow, so that it can accept one which those labelers miss.
    """
    combinations = sorted(
        proposed.groupBy(*LABELERS, *_FEATURE_COLUMNS).count().collect()
    )
    table = np.array(combinations, np.int64).reshape(
        -1, len(LABELERS) + len(_FEATURE_COLUMNS) + 1
    )
    votes = table[:, : len(LABELERS)]
    traits = table[:, len(LABELERS) : -1]
    counts = table[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)
    labels = _posterior(votes, reliabilities)

    families = np.array([name.partition("_")[0] for name in LABELERS])
    views = [(votes, counts)] + [
        (votes * (families != f), counts * _MASKED_VOTES_WEIGHT)
        for f in np.unique(families)
    ]
    start = np.concatenate([logit(reliabilities), np.zeros(_NUM_FEATURE_VALUES)])

    def gradient(point: np.ndarray) -> np.ndarray:
        vote_weights, trait_weights = np.split(point, [len(LABELERS)])
        by_traits = logit(_PRIOR) + trait_weights[traits].sum(axis=1)
        slope = point - start
        for seen, weights in views:
            errors = weights * (sigmoid(seen @ vote_weights + by_traits) - labels)
            per_trait = np.bincount(
                traits.ravel(),
                np.repeat(errors, len(_FEATURE_COLUMNS)),
                _NUM_FEATURE_VALUES,
            )
            slope += np.concatenate([errors @ seen, per_trait])
        return slope

    vote_weights, trait_weights = np.split(
        minimize_adam(gradient, start), [len(LABELERS)]
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())),
        vote_weights.tolist(),
        trait_weights.tolist(),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each labeler's chance of being right, by expectation-maximisation over rows of votes and their counts.

    Only spans with several votes tell how labelers agree. All are taken to be better than chance and short of perfect.
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        personal = _posterior(votes, reliabilities)[:, None]
        right = weights @ ((votes > 0) * personal + (votes < 0) * (1 - personal))
        reliabilities = np.clip(
            (right + _PRIOR_RIGHT) / (weights @ (votes != 0) + _PRIOR_VOTES), 0.55, 0.98
        )
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(logit(_PRIOR) + votes @ logit(reliabilities))


def _base_kinds() -> list[str]:
    return [kind.name for kind in KINDS if kind.certain]


def _by_kind(value_for: Callable[[PersonalDataKind], Column | None]) -> Column:
    """Each span's value by the rule of its own kind; null for kinds that have none."""
    values = ((kind.name, value_for(kind)) for kind in KINDS)
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, value)
            for name, value in values
            if value is not None
        )
    )

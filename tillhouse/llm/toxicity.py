"""Toxicity grading with cumulative-link ordinal regression (McCullagh, "Regression Models for Ordinal Data").

Each text gets a single score, a weighted sum over its terms. Terms are words and word prefixes, which let the model
generalize to unseen word forms. All grades share the same weights and differ only in their ordered thresholds:
P(grade above the k-th) = sigmoid(score - threshold k).

Term weights are sparse and non-negative, so benign words cannot offset toxic ones. Text length is an additional
feature, because longer texts are more likely to contain any given term by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.fitting import minimize_adam, logit, sigmoid
from tillhouse.llm.tasks import use_small_batches
from tillhouse.runtime import written

_STEM_LETTERS = (4, 6, 8)
_REFERENCE_WORD_COUNT = 500
# In a large sample even common words differ significantly between grades, so also require a minimum lift.
_MIN_LIFT = 1.4


class _Features(NamedTuple):
    """Log-scaled term ``counts`` as a sparse COO matrix sorted by row, plus the log-scaled length of each text."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def scores(self, weights: np.ndarray, length_weight: float) -> np.ndarray:
        term_scores = np.bincount(
            self.rows, self.counts * weights[self.columns], len(self.lengths)
        )
        return term_scores + length_weight * self.lengths


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: the training ``grades`` in ascending order, the thresholds between them, and weights."""

    grades: list[int]
    thresholds: list[float]
    term_weights: dict[str, float]
    length_weight: float = 0.0

    def score(self, text: Column) -> Column:
        """Score the full text. Null texts and texts without words score -inf, which maps to the lowest grade."""
        terms = pa.array(self.term_weights, pa.string())
        weights = np.array(list(self.term_weights.values()))
        length_weight = self.length_weight

        @F.arrow_udf("double")
        def severity_score(texts: pa.Array) -> pa.Array:
            features, _ = _count_terms(texts, terms)
            return pa.array(
                np.where(
                    features.lengths > 0,
                    features.scores(weights, length_weight),
                    -np.inf,
                )
            )

        return severity_score(F.make_valid_utf8(text))


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    degrees: int = 1,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    min_log_likelihood_ratio: float = 4.0,
    l1_penalty: float = 0.3,
) -> SeverityModel:
    """Fit a severity model on ``docs``, joined on ``doc_id`` to the integer ``grade`` labels in ``grades``.

    Samples at most ``max_examples`` texts by hash. Spark counts their terms and selects up to ``max_terms`` that are
    overrepresented above the lowest grade and reach ``min_log_likelihood_ratio``. Only those features are passed to
    the optimizer, where ``l1_penalty`` prunes them further. For binary labels, ``degrees`` splits the highest grade
    into that many quantile bins, using the scores from an initial fit.

    Rows with a null id, grade or text are skipped. Texts are deduplicated, keeping the highest grade.
    With fewer than two distinct grades, the model always predicts the only grade seen, or 0 if there is none.
    """
    use_small_batches(docs.sparkSession)
    examples = _sample_training_examples(docs, grades, max_examples)
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel(list(grade_counts) or [0], [], {})
    labelled = examples.select(
        "text", (F.col("grade") > min(grade_counts)).alias("raised")
    )
    terms = _select_informative_terms(
        labelled,
        1 - grade_counts[min(grade_counts)] / sum(grade_counts.values()),
        max_terms,
        min_log_likelihood_ratio,
    )
    features, labels = _build_design_matrix(examples, terms)

    weights, length_weight, thresholds = _maximize_likelihood(
        features, labels, len(terms), l1_penalty
    )
    if degrees > 1:
        scores = features.scores(weights, length_weight)
        is_top_grade = labels == labels.max()
        labels = labels + is_top_grade * np.searchsorted(
            np.quantile(scores[is_top_grade], np.arange(1, degrees) / degrees), scores
        )
        weights, length_weight, thresholds = _maximize_likelihood(
            features, labels, len(terms), l1_penalty
        )
    nonzero_weights = {
        term: weight
        for term, weight in zip(terms.to_pylist(), weights.tolist())
        if weight > 0
    }
    return SeverityModel(
        np.unique(labels).tolist(), thresholds.tolist(), nonzero_weights, length_weight
    )


def grade_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and the median ``grade`` per row.

    ``toxic_probability`` is the probability of any grade above the lowest. A row is ``toxic`` if that exceeds
    ``cutoff``. Duplicate rows are preserved and extra columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    exceedance_probs = _exceedance_probabilities(F.col("score"), model)
    grade_steps = [
        (higher - lower, prob)
        for (lower, higher), prob in zip(pairwise(model.grades), exceedance_probs)
    ]
    min_grade = F.lit(model.grades[0])
    return docs.select("doc_id", model.score(F.col("text")).alias("score")).select(
        "doc_id",
        (exceedance_probs[0] > cutoff).alias("toxic"),
        exceedance_probs[0].alias("toxic_probability"),
        sum(
            (step * prob for step, prob in grade_steps), min_grade.cast("double")
        ).alias("expected_severity"),
        sum(
            (step * (prob > 0.5).cast("int") for step, prob in grade_steps), min_grade
        ).alias("grade"),
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out the rows of ``docs`` that ``grade_severity`` would flag as toxic, keeping all columns."""
    use_small_batches(docs.sparkSession)
    return docs.filter(
        _exceedance_probabilities(model.score(F.col("text")), model)[0] <= cutoff
    )


def _exceedance_probabilities(score: Column, model: SeverityModel) -> list[Column]:
    """Return P(grade > g) for each grade g of the model."""
    return [
        *(1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds),
        F.lit(0.0),
    ]


def _sample_training_examples(
    docs: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    max_grade = F.max(F.col("grade").cast("int")).alias("grade")
    doc_grades = (
        grades.dropna(subset=["doc_id", "grade"]).groupBy("doc_id").agg(max_grade)
    )
    sampled_grades = F.broadcast(
        doc_grades.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_grades, "doc_id")
        .filter("text IS NOT NULL")
    )
    deduplicated = written(
        texts.groupBy(F.make_valid_utf8("text").alias("text")).agg(max_grade)
    )
    if deduplicated.count() <= max_examples:
        return deduplicated
    # Texts can outnumber the sampled ids only when doc_id has duplicates.
    hashes = (
        deduplicated.select(F.xxhash64("text").alias("hash"))
        .orderBy("hash")
        .limit(max_examples)
    )
    return deduplicated.filter(
        F.xxhash64("text") <= hashes.agg(F.max("hash")).first()[0]
    )


def _select_informative_terms(
    examples: DataFrame,
    positive_rate: float,
    max_terms: int,
    min_log_likelihood_ratio: float,
) -> pa.Array:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, terms = _count_terms(batch["text"])
            is_positive = batch["raised"].to_numpy(zero_copy_only=False)[features.rows]
            class_counts = [
                np.bincount(features.columns[mask], minlength=len(terms))
                for mask in (is_positive, ~is_positive)
            ]
            yield pa.record_batch([terms, *class_counts], ["term", "raised", "lowest"])

    def class_log_ratio(count_col: str, prior: float) -> Column:
        return F.when(
            F.col(count_col) > 0,
            F.col(count_col) * F.log(F.col(count_col) / (doc_freq * prior)),
        ).otherwise(0.0)

    doc_freq = F.col("raised") + F.col("lowest")
    log_likelihood_ratio = class_log_ratio("raised", positive_rate) + class_log_ratio(
        "lowest", 1 - positive_rate
    )
    batch_counts = examples.mapInArrow(
        count_doc_frequencies, "term string, raised long, lowest long"
    )
    totals = batch_counts.groupBy("term").agg(
        F.sum("raised").alias("raised"), F.sum("lowest").alias("lowest")
    )
    exceeds_min_lift = F.col("raised") / positive_rate > _MIN_LIFT * F.col("lowest") / (
        1 - positive_rate
    )
    informative_terms = totals.filter(
        exceeds_min_lift & (log_likelihood_ratio >= min_log_likelihood_ratio)
    )
    return (
        informative_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .combine_chunks()
    )


def _build_design_matrix(
    examples: DataFrame, terms: pa.Array
) -> tuple[_Features, np.ndarray]:
    """Collect the term features and grades of the sample, sorted by hash so order is independent of partitioning."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, _ = _count_terms(batch["text"], terms)
            row_offsets = np.searchsorted(
                features.rows, np.arange(len(batch) + 1)
            ).astype(np.int32)
            sparse_arrays = [
                pa.ListArray.from_arrays(row_offsets, values)
                for values in (features.columns, features.counts)
            ]
            names = ["hash", "grade", "length", "columns", "counts"]
            yield pa.record_batch(
                [batch["hash"], batch["grade"], features.lengths, *sparse_arrays], names
            )

    schema = (
        "hash long, grade int, length double, columns array<long>, counts array<double>"
    )
    table = (
        examples.withColumn("hash", F.xxhash64("text"))
        .mapInArrow(extract_features, schema)
        .toArrow()
        .sort_by("hash")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")
    )
    return (
        _Features(rows, columns, counts, table["length"].to_numpy()),
        table["grade"].to_numpy(),
    )


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[_Features, pa.Array]:
    """Count ``terms`` (all terms by default) in a batch of texts. Words are lowercased runs of letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM\pN\s]+", " "
    )
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.not_equal(tokens.flatten(), "")
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word)
    encoded = words.dictionary_encode()

    def extract_prefixes(length: int) -> pa.Array:
        is_longer = pc.greater(pc.utf8_length(encoded.dictionary), length)
        return pc.if_else(
            is_longer,
            pc.utf8_replace_slice(encoded.dictionary, length, 2**31, "*"),
            None,
        )

    word_forms = pa.concat_arrays(
        [encoded.dictionary, *map(extract_prefixes, _STEM_LETTERS)]
    )
    terms = word_forms.drop_null().unique() if terms is None else terms
    term_indices = (
        pc.index_in(word_forms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LETTERS), -1)
    )
    columns = term_indices[:, encoded.indices.to_numpy()]
    in_vocab = columns >= 0
    packed_indices, counts = np.unique(
        np.broadcast_to(rows, in_vocab.shape)[in_vocab] << 32 | columns[in_vocab],
        return_counts=True,
    )
    lengths = np.log1p(np.bincount(rows, minlength=len(texts)) / _REFERENCE_WORD_COUNT)
    return (
        _Features(
            packed_indices >> 32,
            packed_indices & 0xFFFFFFFF,
            1 + np.log(counts),
            lengths,
        ),
        terms,
    )


def _maximize_likelihood(
    features: _Features, labels: np.ndarray, n_terms: int, l1_penalty: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit the term weights, length weight and thresholds.

    Thresholds are parameterized as the first threshold plus positive increments, which keeps them ordered.
    """
    grades, ranks = np.unique(labels, return_inverse=True)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        return (
            params[:n_terms],
            float(params[n_terms]),
            np.cumsum(params[n_terms + 1 :]),
        )

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, length_weight, thresholds = unpack(params)
        scores = features.scores(weights, length_weight)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_cdf = sigmoid(edges[ranks] - scores)
        upper_cdf = sigmoid(edges[ranks + 1] - scores)
        gap_correction = (-1 / np.expm1(-np.diff(edges)) - 1)[ranks]
        score_grad = 1 - lower_cdf - upper_cdf
        threshold_grad = (
            np.bincount(ranks, lower_cdf + gap_correction)[1:]
            - np.bincount(ranks, 1 - upper_cdf + gap_correction)[:-1]
        )
        term_grad = (
            np.bincount(
                features.columns, features.counts * score_grad[features.rows], n_terms
            )
            + l1_penalty
        )
        return np.concatenate(
            [
                term_grad,
                [score_grad @ features.lengths + length_weight],
                np.cumsum(threshold_grad[::-1])[::-1],
            ]
        )

    marginal_logits = logit(np.cumsum(np.bincount(ranks))[:-1] / len(ranks))
    initial_params = np.concatenate(
        [np.zeros(n_terms + 1), np.diff(marginal_logits, prepend=0)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_terms), [-np.inf, -np.inf], np.full(len(grades) - 2, 0.01)]
    )
    return unpack(minimize_adam(gradient, initial_params, lower_bounds))

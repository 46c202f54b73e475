"""Toxicity severity classification using cumulative-link ordinal regression (McCullagh, 1980).

Word and prefix features give each text a latent score, which ordered thresholds map to grades:
``P(grade > k) = sigmoid(weights . features - thresholds[k])``. The weights are shared across grades
and constrained to be non-negative, so padding abusive text with harmless words cannot lower its score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, zeroifnull

from shelfcast.llm.classify.examples import (
    MAX_EXAMPLES,
    SparseRows,
    sample_labelled_texts,
    sigmoid,
)
from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.core.batches import (
    distribute_package,
    ensure_min_partitions,
    to_struct_array,
    make_text_udf,
    slice_texts,
    sanitize_text,
    with_struct_fields,
)
from shelfcast.llm.core.words import (
    WordSpans,
    make_byte_mask,
    uint64_windows,
    keep_low_bytes,
    mix64,
)
from shelfcast.sources.scratch import ObservedTable, stage

# Word prefixes of these byte lengths are also terms, so inflections of the same stem share features.
PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8)

_WORD_BYTES = make_byte_mask(
    bytes(byte for byte in range(256) if byte >= 128 or chr(byte).isalnum())
)
_TERM_COUNT_SLICE_BYTES = 1 << 22
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Hyperparameters for training a toxicity model.

    Attributes:
        max_examples: Maximum number of labelled documents to train on.
        max_terms: Maximum vocabulary size. Terms with the highest G statistic are selected.
        min_evidence: Minimum G statistic for a term's association with toxic texts.
        min_lift: Minimum ratio of a term's relative document frequency in toxic texts to that in clean texts.
        penalty: L1 regularization strength, relative to the loss summed over all examples.
        flag_grades: Number of quantile grades to bin toxic examples into, by latent score, when the
            labels are binary.
    """

    max_examples: int = MAX_EXAMPLES
    max_terms: int = 8192
    min_evidence: float = 10.0
    min_lift: float = 3.0
    penalty: float = 1.0
    steps: int = 400
    flag_grades: int = 3


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the terms used as features, in ascending order."""

    terms: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Return ``log(1 + count)`` for each vocabulary term in each text."""
        term_hashes = _extract_term_hashes(texts)
        term_hashes = term_hashes.where(
            self._sieve.take(term_hashes.values & _PREFILTER_SIZE - 1)
        )
        term_indices = np.searchsorted(self.terms, term_hashes.values)
        matched = term_hashes.like(term_indices).where(
            self.terms.take(term_indices, mode="clip") == term_hashes.values
        )
        feature_count = max(len(self.terms), 1)
        counts = SparseRows.count(
            matched.rows * feature_count + matched.values, len(texts), feature_count
        )
        return counts.with_values(np.log1p(counts.values.values))

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the low hash bits that rejects most out-of-vocabulary terms before the binary search."""
        return (
            np.bincount(self.terms & _PREFILTER_SIZE - 1, minlength=_PREFILTER_SIZE) > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted ordinal model. Grade 0 is clean, and each higher grade has one threshold, in ascending order."""

    vocabulary: Vocabulary
    weights: np.ndarray
    thresholds: np.ndarray

    def rate(self, documents: DataFrame) -> DataFrame:
        """Score each row's full ``text`` and add prediction columns, replacing any with the same names.

        ``score`` is the probability of a grade above 0, and ``toxic`` is true when ``score >= 0.5``.
        ``grade`` is the median grade, ``expected_severity`` is the mean, and ``grade_probabilities`` is the
        full distribution. Null text is treated as empty. Scoring itself requires no shuffle.
        """
        fields_ddl = "score double, toxic boolean, grade int, expected_severity double, grade_probabilities array<double>"
        prediction = make_text_udf(
            documents.sparkSession, self._rate, f"struct<{fields_ddl}>"
        )(sanitize_text())
        field_names = (
            "score",
            "toxic",
            "grade",
            "expected_severity",
            "grade_probabilities",
        )
        return with_struct_fields(
            ensure_min_partitions(documents), prediction, *field_names
        )

    def _rate(self, texts: pa.Array) -> pa.Array:
        exceedance = _exceedance_probabilities(
            self.vocabulary.features(texts).times(self.weights), self.thresholds
        )
        return to_struct_array(
            {
                "score": exceedance[:, 1],
                "toxic": exceedance[:, 1] >= 0.5,
                "grade": (exceedance[:, 1:] >= 0.5).sum(axis=1),
                "expected_severity": exceedance[:, 1:].sum(axis=1),
                "grade_probabilities": list(-np.diff(exceedance)),
            }
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train a model on ``labels``, where ``grade_col`` is 0 for a clean ``doc_id`` and 1, 2, ... by severity.

    Term counting and vectorization run in Spark; only the selected features are collected to the driver.
    Null or negative labels and null ids are ignored. A document with multiple labels takes the highest.
    Unless there are both clean and toxic examples, the model returns the same prediction for every text.
    """
    max_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.max(col(grade_col).cast("int")).alias("label"))
        .where("label >= 0")
    )
    is_toxic = col("label") > 0
    sample_df = sample_labelled_texts(documents, max_labels_df, settings.max_examples)
    class_counts = ObservedTable(
        sample_df, toxic=count_if(is_toxic), clean=count_if(~is_toxic)
    )
    examples_df = stage(class_counts.table, "examples")
    vocabulary = _select_vocabulary(
        examples_df, class_counts["toxic"], class_counts["clean"], settings
    )
    features, grades = _collect_features(examples_df, vocabulary)

    weights, thresholds = fit_cumulative_link(
        features, grades, len(vocabulary.terms), settings
    )
    if grades.max(initial=0) == 1 and settings.flag_grades > 1:
        grades = _flags_to_grades(features.times(weights), grades, settings.flag_grades)
        weights, thresholds = fit_cumulative_link(
            features, grades, len(vocabulary.terms), settings
        )
    return ToxicityModel(vocabulary, weights, thresholds)


def fit_cumulative_link(
    features: SparseRows,
    grades: np.ndarray,
    feature_count: int,
    settings: ToxicityTrainingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimizing the L1-penalized negative log-likelihood with projected Adam.

    The parameter vector holds the weights, the first threshold and the gaps between consecutive
    thresholds. Constraining the gaps to be positive keeps the thresholds ordered.
    """
    threshold_count = int(grades.max(initial=0))
    example_indices = np.arange(len(grades))
    parameters = np.concatenate([np.zeros(feature_count), np.ones(threshold_count)])
    lower_bounds = np.concatenate(
        [
            np.zeros(feature_count),
            np.where(np.arange(threshold_count) == 0, -np.inf, 0.01),
        ]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(settings.steps):
        exceedance = _exceedance_probabilities(
            features.times(parameters[:feature_count]),
            np.cumsum(parameters[feature_count:]),
        )
        p_at_least = exceedance[example_indices, grades]
        p_above = exceedance[example_indices, grades + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(grades, lower_term, threshold_count + 2)
            - np.bincount(grades + 1, upper_term, threshold_count + 2)
        )[1:-1]
        weight_grad = (
            features.weighted_sum(upper_term - lower_term, feature_count)
            + settings.penalty
        )
        gradient = np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / settings.steps)
        parameters = np.maximum(
            parameters - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9),
            lower_bounds,
        )
    return parameters[:feature_count], np.cumsum(parameters[feature_count:])


def _exceedance_probabilities(
    latent_scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return ``P(grade >= k)`` in column ``k``. The last column is past the highest grade and is always 0."""
    return sigmoid(
        latent_scores[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
    )


def _flags_to_grades(
    latent_scores: np.ndarray, flags: np.ndarray, grade_count: int
) -> np.ndarray:
    bin_edges = np.unique(
        np.quantile(latent_scores[flags > 0], np.arange(1, grade_count) / grade_count)
    )
    return flags * (1 + np.searchsorted(bin_edges, latent_scores))


def _extract_term_hashes(texts: pa.Array) -> RaggedArray:
    """Hash every lowercased word and its prefixes."""
    words = WordSpans.of(RaggedArray.of_bytes(pc.utf8_lower(texts)), _WORD_BYTES)
    leading_bytes = uint64_windows(words.data)[words.starts]
    lengths = words.lengths
    terms = np.column_stack(
        [
            words.hashes(),
            *(
                mix64(keep_low_bytes(leading_bytes, size))
                for size in PREFIX_BYTE_LENGTHS
            ),
        ]
    )
    length_mask = lengths[:, None] >= np.array([1, *PREFIX_BYTE_LENGTHS])
    return RaggedArray(
        terms.view(np.int64).ravel(), words.offsets * terms.shape[1]
    ).where(length_mask.ravel())


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean texts, per slice."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], _TERM_COUNT_SLICE_BYTES):
            doc_terms = _extract_term_hashes(batch["text"][row_slice]).distinct()
            terms, doc_counts = np.unique(doc_terms.values, return_counts=True)
            toxic_terms = doc_terms.values[
                batch["label"][row_slice].to_numpy()[doc_terms.rows] > 0
            ]
            toxic_counts = np.bincount(
                np.searchsorted(terms, toxic_terms), minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )


def _select_vocabulary(
    examples_df: DataFrame,
    toxic_total: int,
    clean_total: int,
    settings: ToxicityTrainingSettings,
) -> Vocabulary:
    if not toxic_total or not clean_total:
        return Vocabulary(np.zeros(0, np.int64))
    distribute_package(examples_df.sparkSession)
    toxic_count = col("toxic")
    clean_count = col("clean")

    def compute_g_component(observed: Column, class_size: int) -> Column:
        expected = (
            (toxic_count + clean_count) * class_size / (toxic_total + clean_total)
        )
        return zeroifnull(2 * observed * log(observed / expected))

    top_terms_df = (
        examples_df.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn(
            "evidence",
            compute_g_component(toxic_count, toxic_total)
            + compute_g_component(clean_count, clean_total),
        )
        .where(
            toxic_count / toxic_total >= settings.min_lift * clean_count / clean_total
        )
        .where(col("evidence") >= settings.min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(settings.max_terms)
    )
    return Vocabulary(
        np.array(sorted(row.term for row in top_terms_df.collect()), np.int64)
    )


def _collect_features(
    examples_df: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseRows, np.ndarray]:
    def vectorize(texts: pa.Array) -> pa.Array:
        rows = vocabulary.features(texts)
        return to_struct_array(
            {"features": rows.features.to_lists(), "values": rows.values.to_lists()}
        )

    vectorize_udf = make_text_udf(
        examples_df.sparkSession,
        vectorize,
        "struct<features array<int>, values array<float>>",
    )
    features_df = with_struct_fields(
        examples_df, vectorize_udf("text"), "features", "values"
    ).drop("text")
    table = features_df.toArrow().sort_by("doc_id")
    features, values = (
        RaggedArray.of_lists(table[name].combine_chunks())
        for name in ("features", "values")
    )
    return SparseRows(features, values), table["label"].to_numpy()

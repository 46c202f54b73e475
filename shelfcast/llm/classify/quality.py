"""Document quality scoring from pairwise preferences (Bradley and Terry, 1952), thresholded at a corpus quantile.

Each text has a raw score (the ``merit`` column) that is linear in its style features, and
``P(a is preferred to b)`` is the sigmoid of the difference in raw scores. Preferences only determine the
ranking. The threshold is selected separately, from the raw score distribution of the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, floor

from shelfcast.llm.classify.examples import MAX_EXAMPLES, sample_labelled_texts, sigmoid
from shelfcast.llm.classify.style import extract_style_features
from shelfcast.llm.core.batches import (
    ensure_min_partitions,
    make_text_udf,
    sanitize_text,
)
from shelfcast.operators.joins import join_on_keys

# Raw scores are log-odds. Clipping and binning them bounds the histogram size for any corpus.
MAX_RAW_SCORE = 64
BINS_PER_UNIT = 128

_NEWTON_STEPS = 25


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model whose raw score is ``(style features - centre) . weights``."""

    centre: np.ndarray
    weights: np.ndarray

    def with_merit(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``merit``, the raw score of each row's full ``text``. Null text is treated as empty."""
        score_udf = make_text_udf(documents.sparkSession, self._merits, "double")
        return ensure_min_partitions(documents).withColumn(
            "merit", score_udf(sanitize_text())
        )

    def _merits(self, texts: pa.Array) -> pa.Array:
        raw_scores = ((extract_style_features(texts) - self.centre) * self.weights).sum(
            axis=1
        )
        return pa.array(np.clip(raw_scores, -MAX_RAW_SCORE, MAX_RAW_SCORE))


def fit_ranker(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    pairs_per_doc: int = 4,
    penalty: float = 3.0,
) -> QualityRanker:
    """Fit a ranker on ``labels``, where a ``doc_id`` with ``quality`` 1 is preferred to one with 0.

    At most ``max_examples`` labelled documents are used, and only their features are collected to the driver.
    Each is paired with at least ``pairs_per_doc`` documents of the opposite class. Null labels and IDs are
    ignored, and a document with multiple labels takes the lowest. If either class is missing, all texts get
    the same score.
    """
    features_udf = make_text_udf(
        documents.sparkSession, _extract_feature_arrays, "array<double>"
    )
    examples_df = sample_labelled_texts(
        documents, _deduplicate_labels(labels), max_examples
    )
    table = (
        examples_df.select("doc_id", "label", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = extract_style_features(pa.array([""])).shape[1]
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    positives, negatives = (
        np.flatnonzero((table["label"].to_numpy() > 0) == is_positive)
        for is_positive in (True, False)
    )
    if not len(positives) or not len(negatives):
        return QualityRanker(np.zeros(num_features), np.zeros(num_features))
    num_pairs = pairs_per_doc * max(len(positives), len(negatives))
    rejected_idx = np.random.default_rng(0).permutation(np.resize(negatives, num_pairs))
    return fit_pairwise_ranker(
        features, np.resize(positives, num_pairs), rejected_idx, penalty
    )


def fit_pairwise_ranker(
    features: np.ndarray,
    chosen_idx: np.ndarray,
    rejected_idx: np.ndarray,
    penalty: float,
) -> QualityRanker:
    """Minimize the L2-regularized logistic loss on pairwise feature differences using Newton's method."""
    scale = features.std(axis=0) + 0.01
    differences = (features[chosen_idx] - features[rejected_idx]) / scale
    weights = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        misrank_probs = sigmoid(-differences @ weights)
        hessian = (
            differences.T * (misrank_probs * (1 - misrank_probs))
        ) @ differences + penalty * np.eye(len(scale))
        weights += np.linalg.solve(
            hessian, misrank_probs @ differences - penalty * weights
        )
    return QualityRanker(features.mean(axis=0), weights / scale)


def classify_by_quantile(
    scored_df: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns of a DataFrame with ``doc_id`` and ``merit``.

    The threshold is the ``reject_fraction`` quantile of ``merit`` over all rows; ties are never split. By
    default, the fraction minimizes the number of misclassified labelled rows, and is 0 if there are no labels.
    ``score`` is the probability of being preferred to a document at the threshold, and ``predicted`` is 1 if
    ``score`` is at least 0.5. ``scored_df`` is evaluated twice, so stage it first if it is narrow.
    """
    threshold = _select_threshold(
        _build_score_histogram(scored_df, _deduplicate_labels(labels)), reject_fraction
    )
    score = 1 / (1 + exp(threshold - col("merit")))
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_style_features(texts)))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("doc_id")
        .agg(F.min(col("quality").cast("int")).alias("label"))
        .dropna()
    )


def _build_score_histogram(scored_df: DataFrame, labels: DataFrame) -> pa.Table:
    """Count total ``rows`` and ``good`` and ``poor`` labels per non-empty raw score ``bin``, in ascending order."""
    label = col("label")
    return (
        join_on_keys(scored_df.select("doc_id", "merit"), labels, ["doc_id"], "left")
        .groupBy(floor(col("merit") * BINS_PER_UNIT).alias("bin"))
        .agg(
            count("*").alias("rows"),
            count_if(label > 0).alias("good"),
            count_if(label <= 0).alias("poor"),
        )
        .toArrow()
        .sort_by("bin")
    )


def _select_threshold(histogram: pa.Table, reject_fraction: float | None) -> float:
    """Select the raw score threshold from the histogram.

    Candidate ``i`` rejects the first ``i`` bins and lies midway between the last rejected bin and the next one.
    """
    if not len(histogram):
        return 0.0
    bins = histogram["bin"].to_numpy()
    thresholds = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2])
        / BINS_PER_UNIT
    )
    cum_rows, cum_pos, cum_neg = (
        np.append(0, histogram[name].to_numpy().cumsum())
        for name in ("rows", "good", "poor")
    )
    if reject_fraction is not None:
        return float(
            thresholds[np.abs(cum_rows - reject_fraction * cum_rows[-1]).argmin()]
        )
    if not cum_neg[-1]:
        return float(thresholds[0])
    error_counts = cum_pos + cum_neg[-1] - cum_neg
    best_thresholds = thresholds[error_counts == error_counts.min()]
    return float(
        best_thresholds[
            np.abs(
                best_thresholds - (best_thresholds[0] + best_thresholds[-1]) / 2
            ).argmin()
        ]
    )

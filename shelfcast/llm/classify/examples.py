"""Sampling of labelled training examples, and sparse feature vectors for texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from shelfcast.llm.core.arrays import RaggedArray, run_start_mask
from shelfcast.llm.core.batches import sanitize_text

MAX_EXAMPLES = 40_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null for a null ID."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows of ``doc_id``, ``label`` and ``text`` by hashing the ID.

    ``labels`` must have one row per ``doc_id``. The limit keeps the labels small enough to broadcast, which
    avoids shuffling the corpus. Duplicate IDs resolve to the lexicographically greatest text.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in which row ``i`` holds ``values[i]`` at the ascending feature indices ``features[i]``."""

    features: RaggedArray
    values: RaggedArray

    @classmethod
    def count(
        cls, flat_indices: np.ndarray, num_rows: int, num_features: int
    ) -> SparseRows:
        """Build a count matrix from occurrences encoded as ``row * num_features + feature``."""
        flat_indices = np.sort(
            flat_indices.astype(
                np.min_scalar_type((num_rows + 1) * num_features), copy=False
            )
        )
        run_starts = np.flatnonzero(run_start_mask(flat_indices))
        rows, features = np.divmod(flat_indices[run_starts], num_features)
        row_features = RaggedArray.by_row(features, rows, num_rows)
        return cls(
            row_features,
            row_features.like(
                np.diff(run_starts, append=len(flat_indices)).astype(np.float32)
            ),
        )

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(self.features, self.values.like(values))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return self.values.like(
            self.values.values * weights[self.features.values]
        ).sums()

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        weighted_values = self.values.values * np.repeat(
            row_weights, self.values.lengths
        )
        return np.bincount(self.features.values, weighted_values, num_features)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))

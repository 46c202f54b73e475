"""Time-series cross-validation for hyperparameter tuning."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.model.learner import (
    fit_trees,
    prepare_training_vectors,
    compute_validation_losses,
)
from shelfcast.operators.accuracy import ZERO_TOLERANCE, exact_variance
from shelfcast.operators.encoding import TargetEncodings
from shelfcast.operators.folds import FoldPlan, assign_folds
from shelfcast.schemas import LABEL
from shelfcast.session import side_by_side, create_small_dataframe
from shelfcast.settings import FeatureSpec, GridSearch, TreeSettings


class FoldedVectors:
    """Training feature vectors, materialized once. Each fold is a filter that keeps partitions balanced."""

    def __init__(
        self,
        train_df: DataFrame,
        encodings: TargetEncodings,
        spec: FeatureSpec,
        folds: int,
    ) -> None:
        indexed_df, self.plan = assign_folds(train_df, spec, folds)
        self.all = prepare_training_vectors(
            encodings.apply(indexed_df),
            spec,
            self.plan.rows,
            ["row_position"],
            keep=["row_position", "valid_fold"],
        )

    def train(self, fold: int) -> DataFrame:
        return self.all.where(col("row_position") < self.plan.train_rows(fold))

    def valid(self, fold: int) -> DataFrame:
        return self.all.where(col("valid_fold") == fold)

    @cached_property
    def label_variance(self) -> dict[int, float]:
        """The population variance of each fold's validation labels."""
        return dict(self.all.groupBy("valid_fold").agg(exact_variance(LABEL)).collect())


@dataclass(frozen=True)
class SearchResult:
    """Log-scale grid search scores, indexed by candidate and then by fold.

    R2 is ``None`` when each fold has a single validation row, in which case all candidates tie.
    """

    search: GridSearch
    plan: FoldPlan
    scores: tuple[tuple[float | None, ...], ...]

    @property
    def mean_scores(self) -> list[float | None]:
        return [
            None if None in fold_scores else fmean(fold_scores)
            for fold_scores in self.scores
        ]

    @property
    def best_index(self) -> int:
        means = self.mean_scores
        if None in means:
            return 0
        return means.index(min(means) if self.search.metric == "mae" else max(means))

    @property
    def best(self) -> TreeSettings:
        return self.search.candidates[self.best_index]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold, with candidates numbered from 1."""
        metric = self.search.metric
        means = self.mean_scores
        best_index = self.best_index
        plan = self.plan
        rows = [
            (
                index + 1,
                fold,
                candidate.learning_rate,
                candidate.min_leaf_rows,
                candidate.trees,
                candidate.leaves,
            )
            + (
                plan.train_rows(fold),
                plan.valid_rows,
                score,
                means[index],
                index == best_index,
            )
            for index, candidate in enumerate(self.search.candidates)
            for fold, score in enumerate(self.scores[index])
        ]
        return create_small_dataframe(
            spark,
            rows,
            "candidate int, fold int, learning_rate double, min_leaf_rows int, trees int, leaves int, "
            f"train_rows bigint, valid_rows bigint, {metric} double, mean_{metric} double, is_best boolean",
        )


def cross_validate(
    vectors: FoldedVectors, search: GridSearch, parallel_fits: int
) -> SearchResult:
    """Score every candidate on every fold, fitting each fold on earlier rows only.

    A smaller ensemble is a prefix of a larger one, so candidates that differ only in tree count
    share one fit. Fits within a fold share passes over the data, and folds run concurrently.
    """
    largest_ensembles: dict[TreeSettings, TreeSettings] = {}
    for candidate in sorted(search.candidates, key=lambda settings: settings.trees):
        largest_ensembles[_without_tree_count(candidate)] = candidate
    fit_settings = list(largest_ensembles.values())
    loss_exponent = 1 if search.metric == "mae" else 2

    def compute_loss_curves(fold: int) -> dict[TreeSettings, list[float]]:
        row_count = vectors.plan.train_rows(fold)
        return compute_validation_losses(
            vectors.train(fold),
            row_count,
            vectors.valid(fold),
            fit_settings,
            loss_exponent,
            search.folds,
        )

    loss_curves = side_by_side(
        vectors.all.sparkSession,
        compute_loss_curves,
        range(search.folds),
        parallel_fits,
    )

    def score_candidate(candidate: TreeSettings, fold: int) -> float | None:
        mean_loss = loss_curves[fold][
            largest_ensembles[_without_tree_count(candidate)]
        ][candidate.trees - 1]
        return (
            mean_loss
            if search.metric == "mae"
            else _r2(mean_loss, vectors.label_variance[fold], vectors.plan)
        )

    scores = tuple(
        tuple(score_candidate(candidate, fold) for fold in range(search.folds))
        for candidate in search.candidates
    )
    return SearchResult(search, vectors.plan, scores)


def compute_error_curve(vectors: FoldedVectors, settings: TreeSettings) -> DataFrame:
    """Compute train and validation RMSE per boosting iteration from a single fit on the last fold."""
    plan, fold = vectors.plan, vectors.plan.folds - 1
    model = fit_trees(vectors.train(fold), settings)
    train_rmse, valid_rmse = (
        [math.sqrt(loss) for loss in model.evaluateEachIteration(df, "squared")]
        for df in (vectors.train(fold), vectors.valid(fold))
    )
    best_index = valid_rmse.index(min(valid_rmse))
    return create_small_dataframe(
        vectors.all.sparkSession,
        [
            (
                index + 1,
                plan.train_rows(fold),
                plan.valid_rows,
                *errors,
                index == best_index,
            )
            for index, errors in enumerate(zip(train_rmse, valid_rmse))
        ],
        "trees int, train_rows bigint, valid_rows bigint, train_rmse double, valid_rmse double, is_best boolean",
    )


def _without_tree_count(settings: TreeSettings) -> TreeSettings:
    return replace(settings, trees=0)


def _r2(mean_squared_error: float, variance: float, plan: FoldPlan) -> float | None:
    if plan.valid_rows < 2:
        return None
    if variance > 0:
        return 1 - mean_squared_error / variance
    return float(math.sqrt(mean_squared_error) < ZERO_TOLERANCE)

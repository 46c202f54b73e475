"""A global demand model for all series: gradient-boosted trees and the target encodings they were trained on."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from shelfcast.errors import NotEnoughHistory, ShelfcastError
from shelfcast.functions.numbers import whole_units
from shelfcast.model.learner import (
    VECTOR,
    fit_trees,
    compute_split_gains,
    prepare_training_vectors,
    assemble_features,
)
from shelfcast.model.tuning import FoldedVectors, SearchResult, cross_validate
from shelfcast.operators.accuracy import split_metrics
from shelfcast.operators.encoding import TargetEncodings, fit_encodings
from shelfcast.operators.folds import time_order_columns
from shelfcast.schemas import PREDICTION
from shelfcast.session import create_small_dataframe
from shelfcast.settings import FeatureSpec, Settings, TreeSettings

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AccuracyMetrics:
    """A model's error metrics in sales units, for each non-empty split."""

    splits: Mapping[str, Row]

    @classmethod
    def of(cls, scored_df: DataFrame) -> AccuracyMetrics:
        """Compute and log metrics for scored examples."""
        splits = {
            row.split: row
            for row in sorted(split_metrics(scored_df).collect(), reverse=True)
        }
        for row in splits.values():
            r2 = "undefined" if row.r2 is None else f"{row.r2:.3f}"
            logger.info(
                "%s: %d rows, MAE %.3f, RMSE %.3f, R2 %s",
                row.split,
                row.n,
                row.mae,
                row.rmse,
                r2,
            )
        return cls(splits)

    def rows(self, split: str) -> int:
        return self.figure(split, "n") or 0

    def figure(self, split: str, name: str) -> float | None:
        return self.splits[split][name] if split in self.splits else None

    def figures(self) -> dict[str, float | None]:
        """Return the metrics keyed by their persisted names, such as ``train_mae`` and ``test_r2``."""
        return {
            f"{split}_{name}": row[name]
            for split, row in self.splits.items()
            for name in ("mae", "rmse", "r2")
        }

    def table(self, spark: SparkSession) -> DataFrame:
        schema = "split string, n bigint, actual_variance double, mae double, rmse double, r2 double"
        return create_small_dataframe(spark, self.splits.values(), schema)


@dataclass(frozen=True)
class Forecaster:
    """A model fitted on ``train_rows`` rows of ``company_id`` from before ``split_date``.

    ``encodings`` and ``metrics`` are ``None`` if it was saved without them. For a standalone Spark ML
    model, the company and split date are unknown and ``train_rows`` is 0.
    """

    trees: GBTRegressionModel
    spec: FeatureSpec
    learner: TreeSettings
    company_id: int | None
    split_date: date | None
    train_rows: int
    encodings: TargetEncodings | None
    metrics: dict[str, float | None] | None = None

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the encodings and ``prediction_log`` to feature rows."""
        if self.encodings is None:
            raise ShelfcastError("this model has no encodings; call ready_for() first")
        return self.score_encoded(self.encodings.apply(features_df))

    def score_encoded(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction_log`` to feature rows that already have this model's encodings."""
        return self.trees.transform(assemble_features(encoded_df, self.spec)).drop(
            VECTOR
        )

    def forecast(self, future_df: DataFrame) -> DataFrame:
        """Score rows for a future month, adding that month as ``date`` and the units as ``predicted_quantity``."""
        return as_forecast(self.score(future_df))

    def ready_for(
        self, settings: Settings, get_train_df: Callable[[], DataFrame]
    ) -> Forecaster:
        """Validate a loaded model against the settings, and rebuild its encodings if they are missing."""
        if self.company_id not in (None, settings.scope.company_id):
            raise ShelfcastError(
                f"the saved model is company {self.company_id}'s; give each company its own folder"
            )
        if self.spec.model_columns != settings.features.model_columns:
            raise ShelfcastError(
                f"the saved model expects other features than the settings give: {self.spec}"
            )
        if self.encodings:
            return self
        logger.warning(
            "The saved model has no encodings; rebuilding them from the rows before the split date"
        )
        encodings = fit_encodings(get_train_df(), self.spec)
        if encodings.global_mean is None:
            raise NotEnoughHistory(
                "there are no training rows to rebuild the encodings from"
            )
        return replace(self, encodings=encodings)

    def measure(self, examples_df: DataFrame) -> AccuracyMetrics:
        """Score the examples once, then log and return the metrics for each split."""
        return AccuracyMetrics.of(self.score(examples_df))

    def with_metrics(self, accuracy: AccuracyMetrics) -> Forecaster:
        """Return a copy of the model with the given metrics."""
        return replace(self, metrics=accuracy.figures())

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by total split gain (reduction in squared error)."""
        gains_by_index = compute_split_gains(spark, self.trees)
        gains = {
            name: gains_by_index.get(index, 0.0)
            for index, name in enumerate(self.spec.model_columns)
        }
        total_gain = sum(gains.values())
        rows = [
            (
                name,
                gains[name],
                100 * gains[name] / total_gain if total_gain else None,
                rank,
            )
            for rank, name in enumerate(
                sorted(gains, key=lambda name: (-gains[name], name)), start=1
            )
        ]
        return create_small_dataframe(
            spark, rows, "feature string, gain double, pct double, gain_rank int"
        )


def as_forecast(scored_df: DataFrame) -> DataFrame:
    """Add the forecast month as ``date`` and the units to buy as ``predicted_quantity`` to scored rows."""
    return scored_df.withColumns(
        {"date": col("month_start"), "predicted_quantity": whole_units(PREDICTION)}
    )


def fit_forecaster(
    train_df: DataFrame, settings: Settings, concurrent_fits: int = 1
) -> Forecaster:
    """Fit encodings and trees on complete feature rows, using the configured hyperparameters.

    ``concurrent_fits`` is the number of fits running in parallel; higher values give each fewer, larger tasks.
    """
    encodings = fit_encodings(train_df, settings.features)
    if encodings.train_rows == 0:
        raise NotEnoughHistory("there are no training rows")
    return fit_encoded(encodings.apply(train_df), encodings, settings, concurrent_fits)


def fit_encoded(
    encoded_df: DataFrame,
    encodings: TargetEncodings,
    settings: Settings,
    concurrent_fits: int = 1,
) -> Forecaster:
    """Fit trees on already encoded training rows. ``encodings`` must have been fitted on the same rows."""
    spec = settings.features
    vectors_df = prepare_training_vectors(
        encoded_df, spec, encodings.train_rows, time_order_columns(encoded_df, spec)
    )
    return _fit(vectors_df, settings.learner, encodings, settings, concurrent_fits)


def tune_forecaster(
    train_df: DataFrame, settings: Settings
) -> tuple[Forecaster, SearchResult]:
    """Tune hyperparameters on time-ordered folds, then refit the best candidate on all of ``train_df``."""
    spec = settings.features
    encodings = fit_encodings(train_df, spec)
    vectors = FoldedVectors(train_df, encodings, spec, settings.search.folds)
    result = cross_validate(vectors, settings.search, settings.parallel_fits)
    logger.info(
        "Best of %d candidates, with mean %s %s: %s",
        len(result.scores),
        result.search.metric,
        result.mean_scores[result.best_index],
        result.best,
    )
    return _fit(vectors.all, result.best, encodings, settings), result


def _fit(
    vectors_df: DataFrame,
    tree_settings: TreeSettings,
    encodings: TargetEncodings,
    settings: Settings,
    concurrent_fits: int = 1,
) -> Forecaster:
    return Forecaster(
        trees=fit_trees(vectors_df, tree_settings, concurrent_fits),
        spec=settings.features,
        learner=tree_settings,
        company_id=settings.scope.company_id,
        split_date=settings.split_date,
        train_rows=encodings.train_rows,
        encodings=encodings,
    )

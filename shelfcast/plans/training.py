"""Jobs that fit and tune the production model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.model.bundle import ModelStore
from shelfcast.model.tuning import FoldedVectors, compute_error_curve
from shelfcast.operators.encoding import fit_encodings
from shelfcast.plans.history import SalesHistory, TrainingHistory
from shelfcast.schemas import LABEL, PREDICTION, SERIES_MONTH_KEYS
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder


def fit_and_score(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Fit one model without tuning and score every train and test row on the log scale."""
    history = TrainingHistory.stored(spark, data_dir, settings)
    return (
        history.fit()
        .score(history.examples)
        .select(*SERIES_MONTH_KEYS, "split", LABEL, PREDICTION)
    )


def train_forecaster(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Tune, train and save the demand model, and return its train and test accuracy in units."""
    history = SalesHistory.stored(spark, data_dir, settings)
    return history.tune_and_save(
        ModelStore(resolve_output_folder(spark, model_dir))
    ).table(spark)


def grid_search_mae(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Run the production grid search and return the MAE per candidate and time-series fold, flagging the best candidate."""
    scores = SalesHistory.stored(spark, data_dir, settings).search("mae", model_dir)
    return scores.select(
        "leaves",
        "min_leaf_rows",
        "fold",
        "trees",
        "train_rows",
        "valid_rows",
        "mae",
        "mean_mae",
        "is_best",
    )


def boosting_curve(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compute train and validation error at each boosting iteration, to choose the number of trees."""
    train = SalesHistory.stored(spark, data_dir, settings).train
    spec = settings.features
    return compute_error_curve(
        FoldedVectors(train, fit_encodings(train, spec), spec, settings.search.folds),
        settings.learner,
    )

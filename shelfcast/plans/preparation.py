"""Jobs that expose the model inputs: features, splits, target encodings, CV folds and next month's rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.encoding import fit_encodings
from shelfcast.operators.features import TRAIN
from shelfcast.operators.folds import assign_folds, time_order_columns
from shelfcast.plans.history import SalesHistory
from shelfcast.schemas import LABEL, SERIES_MONTH_KEYS
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import stage


def build_features(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Build calendar, log, lag and rolling-mean features for every monthly row, keeping rows with nulls."""
    return SalesHistory.stored(spark, data_dir, settings).features


def features_by_raw_name(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Build features from an extract grouped by raw product name, matching a database-side rollup.

    Name variants of a product remain in one series. Within a month they are sorted in code-point order,
    so a lag can refer to another variant in the same month.
    """
    return build_features(
        spark,
        data_dir,
        settings=replace(settings, scope=replace(settings.scope, by_raw_name=True)),
    )


def split_complete_rows(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the feature rows without nulls, assigned to train or test by the split date."""
    return SalesHistory.stored(spark, data_dir, settings).complete_rows


def target_encode_fit(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Fit target encodings on the training set: smoothed mean log demand per company, product, branch and warehouse."""
    encodings = fit_encodings(
        _training_rows(SalesHistory.stored(spark, data_dir, settings)),
        settings.features,
    )
    return encodings.with_global_mean(encodings.table())


def model_input(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the model features and label for the train and test periods."""
    return encode_examples(SalesHistory.stored(spark, data_dir, settings))


def time_series_folds(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each training row's chronological position and validation fold."""
    train = _training_rows(SalesHistory.stored(spark, data_dir, settings))
    spec = settings.features
    folds, _ = assign_folds(
        stage(train.select(*time_order_columns(train, spec)), "train-keys"),
        spec,
        settings.search.folds,
    )
    return folds


def active_series(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return a next-month placeholder row with the last known price for each series with recent sales."""
    return SalesHistory.stored(spark, data_dir, settings).placeholders


def next_month_model_input(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Build next month's features for every active series from its full history."""
    history = SalesHistory.stored(spark, data_dir, settings)
    encodings = fit_encodings(_training_rows(history), settings.features)
    return encodings.apply(history.upcoming).select(
        *SERIES_MONTH_KEYS, *settings.features.model_columns
    )


def encode_examples(history: SalesHistory) -> DataFrame:
    """Convert the complete rows to model input, using target encodings fitted on the training set."""
    spec = history.settings.features
    encoded = fit_encodings(history.train, spec).apply(history.examples)
    return encoded.select(
        "month_start", *spec.series_columns, "split", *spec.model_columns, LABEL
    )


def _training_rows(history: SalesHistory) -> DataFrame:
    """Return the training rows without staging them, for jobs that read them only once."""
    return history.complete_rows.where(col("split") == TRAIN)

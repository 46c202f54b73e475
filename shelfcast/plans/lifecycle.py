"""Model lifecycle jobs: restoring saved models, rebuilding encodings, health checks and promotion."""

from __future__ import annotations

import logging
import operator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.errors import NotEnoughHistory
from shelfcast.functions.dates import shift_month
from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import Forecaster
from shelfcast.operators.features import TEST
from shelfcast.operators.quality import retraining_verdicts, with_health
from shelfcast.plans.history import SalesHistory, lines_after_changes
from shelfcast.schemas import PREDICTION, SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.session import side_by_side, create_small_dataframe
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import read_table

logger = logging.getLogger(__name__)


def model_bundle_round_trip(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Fit, save and reload a model, and return each series' next-month prediction before and after reloading."""
    history = SalesHistory.stored(spark, data_dir, settings)
    model_store = ModelStore(resolve_output_folder(spark, model_dir))
    encoded_columns = settings.features.encoded_columns
    fitted_model = history.fit_and_save(model_store)
    restored_model = model_store.load()
    before_df = (
        fitted_model.score(history.upcoming)
        .withColumnRenamed(PREDICTION, "prediction_before")
        .drop(*encoded_columns)
    )
    after_df = restored_model.score(before_df).withColumnRenamed(
        PREDICTION, "prediction_after"
    )
    return restored_model.encodings.with_global_mean(after_df).select(
        *SERIES_KEYS,
        *encoded_columns,
        "global_mean",
        "prediction_before",
        "prediction_after",
    )


def encodings_rebuild(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Encode the test rows with a saved model's encodings, refitting them on the training period if missing.

    If given, ``model_dir`` must contain a model. If omitted, a model is first fitted and saved without encodings.
    """
    history = SalesHistory.stored(spark, data_dir, settings)
    model_store = ModelStore(resolve_output_folder(spark, model_dir))
    if model_dir is None:
        model_store.save(replace(history.fit(), encodings=None))
    saved_model = model_store.load()
    encodings = history.adopt(saved_model).encodings
    encodings_source = lit("saved" if saved_model.encodings else "rebuilt")
    return encodings.with_global_mean(encodings.apply(history.test)).select(
        *SERIES_MONTH_KEYS,
        *settings.features.encoded_columns,
        "global_mean",
        encodings_source.alias("encodings_source"),
    )


def saved_model_health(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Check every registered model's stored metrics for overfitting and low quality."""
    health_df = with_health(
        read_table(spark, data_dir, "saved_model"), settings.quality
    )
    return health_df.select(
        "model_id", "company_id", "basis", "r2", "gap", "overfit", "low_quality"
    )


def retrain_queue(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Report whether each active company's latest model needs retraining, and why."""
    header_df = read_table(spark, data_dir, "sale_header")
    models_df = read_table(spark, data_dir, "saved_model")
    return retraining_verdicts(header_df, models_df, settings.scope, settings.quality)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
    trial_months: int = 3,
) -> DataFrame:
    """Retrain on the current sales, and replace the saved model only if MAE improves on the latest months.

    If ``model_dir`` contains no model yet, one is first fitted on the stored sales and saved there.
    """
    model_store = ModelStore(resolve_output_folder(spark, model_dir))
    existing_model = model_store.find()
    if existing_model:
        stored_history, current_history = None, SalesHistory.of_lines(
            lines_after_changes(spark, data_dir, settings.scope), settings
        )
    else:
        stored_history, current_history = SalesHistory.stored_and_current(
            spark, data_dir, settings
        )

    def get_or_fit_saved_model() -> Forecaster:
        return existing_model or stored_history.fit_and_save(model_store)

    def retrain() -> tuple[SalesHistory, Forecaster]:
        if current_history.latest_month is None:
            raise NotEnoughHistory("the current sales have no rows to retrain on")
        trial_start = shift_month(current_history.latest_month, 1 - trial_months)
        trial_history = SalesHistory(
            current_history.panel, replace(settings, split_date=trial_start)
        )
        return trial_history, trial_history.fit()

    saved_model, (trial_history, retrained_model) = side_by_side(
        spark, operator.call, [get_or_fit_saved_model, retrain], workers=2
    )
    saved_model = current_history.adopt(saved_model)
    retrained_metrics = retrained_model.measure(trial_history.examples)
    saved_mae = saved_model.measure(trial_history.test).figure(TEST, "mae")
    retrained_mae = retrained_metrics.figure(TEST, "mae")
    test_row_count = retrained_metrics.rows(TEST)

    should_promote = test_row_count > 0 and retrained_mae < saved_mae
    if should_promote:
        model_store.save(retrained_model.with_metrics(retrained_metrics))
    logger.info("Keeping the %s model", "retrained" if should_promote else "saved")
    candidates = [
        ("saved", saved_model, saved_mae, not should_promote),
        ("retrained", retrained_model, retrained_mae, should_promote),
    ]
    return create_small_dataframe(
        spark,
        [
            (
                name,
                model.split_date,
                model.train_rows,
                test_row_count,
                model.encodings.global_mean,
                mae,
                is_selected,
            )
            for name, model, mae, is_selected in candidates
        ],
        "model string, split_date date, train_rows bigint, test_rows bigint, "
        "global_mean double, mae double, kept boolean",
    )

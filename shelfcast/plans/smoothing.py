"""Seasonal exponential smoothing forecasts, which need only a few shuffles and no model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, zeroifnull

from shelfcast.functions.numbers import to_units, whole_units
from shelfcast.operators.accuracy import with_unit_columns, regression_metrics
from shelfcast.operators.features import (
    TEST,
    TRAIN,
    add_row_features,
    history_features,
    series_window,
    drop_nulls_and_split,
    train_test_split_column,
)
from shelfcast.operators.smoothing import (
    compute_seasonal_effects,
    with_smoothed_prediction,
)
from shelfcast.plans.forecasting import purchase_list
from shelfcast.plans.history import SalesHistory
from shelfcast.schemas import PREDICTION
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.csv_files import PURCHASE_LIST
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder, stage


def smoothed_forecast(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Forecast next month's demand per series as smoothed level plus seasonal effect, and publish a purchase list.

    A series with net returns in every month has no level, so its predicted quantity is zero.
    """
    history = SalesHistory.stored(spark, data_dir, settings)
    spec = settings.features
    past, future = (
        add_row_features(df, spec) for df in (history.panel, history.placeholders)
    )
    timelines = past.unionByName(
        future.withColumn("date", col("month_start")), allowMissingColumns=True
    )
    next_month = with_smoothed_prediction(
        timelines, compute_seasonal_effects(past, spec), spec, settings.half_life
    ).dropna(subset="date")
    units = zeroifnull(whole_units(PREDICTION)).alias("predicted_quantity")
    forecast = stage(
        next_month.select(
            "date", *spec.series_columns, "level", "season", PREDICTION, units
        ),
        "forecast",
    )
    if history.latest_month is not None:
        PURCHASE_LIST.publish(
            purchase_list(forecast, settings),
            resolve_output_folder(spark, output_dir) / "purchase_list",
        )
    return forecast


def smoothed_accuracy(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compute seasonal smoothing error metrics per test month, with the longest moving average as a baseline.

    Uses the same test rows as the tree model. Seasonal effects are estimated on the training period only.
    """
    spec = settings.features
    panel = add_row_features(SalesHistory.stored(spark, data_dir, settings).panel, spec)
    effects = compute_seasonal_effects(
        panel.where(train_test_split_column(settings.split_date) == TRAIN), spec
    )
    smoothed = with_smoothed_prediction(panel, effects, spec, settings.half_life)
    features = smoothed.withColumns(history_features(series_window(panel, spec), spec))
    test = drop_nulls_and_split(features, settings.split_date).where(
        col("split") == TEST
    )
    baseline_mae = avg(
        F.abs(col("actual") - to_units(f"roll_{max(spec.windows)}"))
    ).alias("moving_average_mae")
    metrics = regression_metrics(with_unit_columns(test), ["month_start"], baseline_mae)
    return metrics.select(
        "month_start", "n", "bias", "mae", "rmse", "moving_average_mae"
    )

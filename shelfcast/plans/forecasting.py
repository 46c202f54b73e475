"""Forecasting jobs: next month, next quarter, prediction intervals and order totals.

If ``model_dir`` is given, jobs use the model saved there, so results match its published purchase list.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, when

from shelfcast.functions.dates import date_literal
from shelfcast.functions.numbers import to_units
from shelfcast.model.forecaster import Forecaster
from shelfcast.operators.features import add_row_features
from shelfcast.operators.horizon import (
    build_features_from_state,
    build_series_state,
    get_lookback_rows,
)
from shelfcast.operators.ordering import exact_quantiles
from shelfcast.operators.purchasing import (
    baseline_units,
    in_list_order,
    order_totals,
    purchase_rows,
)
from shelfcast.plans.history import SalesHistory
from shelfcast.schemas import LABEL, PREDICTION, SERIES_KEYS
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.csv_files import PURCHASE_LIST
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder, stage


def forecast_next_month(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Forecast next month's demand in whole units for every recently sold series, using the saved model.

    If given, ``model_dir`` must contain a model. If omitted, a model is first fitted and saved to a new directory.
    """
    history = SalesHistory.stored(spark, data_dir, settings)
    return history.forecast(lambda: history.saved_model(model_dir))


def forecast_next_quarter(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast several months recursively, feeding each month's prediction back in as history."""
    history = SalesHistory.stored(spark, data_dir, settings)
    return recursive_forecast(history, history.model(model_dir), months_ahead)


def recursive_forecast(
    history: SalesHistory, model: Forecaster, months_ahead: int = 3
) -> DataFrame:
    """Return one forecast per series and ``horizon``. The panel is sorted once; each step uses one row per series."""
    settings = history.settings
    spec = history.settings.features
    latest_month = date_literal(history.latest_month)
    lookback_df = add_row_features(get_lookback_rows(history.panel, spec), spec)
    state_df = stage(
        build_series_state(lookback_df, spec, latest_month, settings.recency_months),
        "tails",
    )
    state_columns = state_df.drop("quantity").columns
    forecasts = []
    for horizon in range(1, months_ahead + 1):
        features_df = build_features_from_state(
            state_df, spec, add_months(latest_month, horizon)
        )
        forecast_df = model.forecast(features_df).withColumn("horizon", lit(horizon))
        if horizon < months_ahead:
            forecast_df = stage(forecast_df, "horizon")
            state_df = forecast_df.withColumnRenamed(PREDICTION, LABEL).select(
                *state_columns
            )
        forecasts.append(forecast_df)
    return reduce(DataFrame.unionByName, forecasts).select(
        *SERIES_KEYS,
        "horizon",
        "date",
        "lag_1",
        "roll_3",
        PREDICTION,
        "predicted_quantity",
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
    coverage_percent: int = 80,
) -> DataFrame:
    """Return next month's forecasts with prediction intervals estimated from the test residuals."""
    history = SalesHistory.stored(spark, data_dir, settings)
    model = history.model(model_dir)
    return compute_prediction_intervals(
        model.score(history.test), model.forecast(history.upcoming), coverage_percent
    )


def compute_prediction_intervals(
    scored_test_df: DataFrame, forecast_df: DataFrame, coverage_percent: int = 80
) -> DataFrame:
    """Compute interval bounds by adding the exact lower and upper test residual quantiles to each prediction."""
    residuals_df = scored_test_df.select(
        (col(LABEL) - col(PREDICTION)).alias("residual")
    )
    tail_probability = Fraction(100 - coverage_percent, 200)
    quantiles, residual_count = exact_quantiles(
        residuals_df, "residual", [tail_probability, 1 - tail_probability]
    )

    offsets = {
        side: lit(quantile).cast("double")
        for side, quantile in zip(("low", "high"), quantiles)
    }
    bounds = {
        side: to_units(col(PREDICTION) + offset) for side, offset in offsets.items()
    }
    return forecast_df.select(
        "date",
        *SERIES_KEYS,
        lit(residual_count).cast("bigint").alias("residual_rows"),
        PREDICTION,
        *(offset.alias(f"{side}_offset") for side, offset in offsets.items()),
        *(
            when(bound < 0, 0.0).otherwise(bound).alias(f"{side}_quantity")
            for side, bound in bounds.items()
        ),
    )


def purchase_totals(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Return the order quantity per warehouse and product, with subtotals per product and per warehouse."""
    history = SalesHistory.stored(spark, data_dir, settings)
    return order_totals(history.forecast(lambda: history.model(model_dir)))


def baseline_purchase_list(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Publish a purchase list from moving averages, as a fallback when no reliable model is available."""
    history = SalesHistory.stored(spark, data_dir, settings)
    forecast_df = history.upcoming.withColumns(
        {"date": col("month_start"), "predicted_quantity": baseline_units()}
    )
    purchases_df = purchase_list(forecast_df, settings)
    if history.latest_month is None:
        return purchases_df
    target = resolve_output_folder(spark, output_dir) / "purchase_list"
    PURCHASE_LIST.publish(purchases_df, target)
    return in_list_order(PURCHASE_LIST.read_back(target))


def purchase_list(forecast_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the sorted purchase list. Rows are staged first so the sort's sampling pass does not score them twice."""
    return in_list_order(
        stage(purchase_rows(forecast_df, settings.missing_name), "purchases")
    )

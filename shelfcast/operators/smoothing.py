"""Per-series exponential smoothing, with seasonality pooled across all sites of a product.

A single series has too few observations of each calendar month to estimate seasonality. Pooling across
sites and shrinking towards zero reduces the noise. All values are on the log scale.
Windows are partitioned by series, so partition size is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from shelfcast.operators.features import series_window
from shelfcast.operators.joins import join_on_keys
from shelfcast.schemas import LABEL, PREDICTION
from shelfcast.settings import FeatureSpec


def compute_seasonal_effects(history: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute ``season``, the smoothed deviation from the series mean, per company, product and calendar ``month``."""
    deviation = col(LABEL) - avg(LABEL).over(Window.partitionBy(*spec.series_columns))
    season = try_divide(F.sum("deviation"), count("deviation") + spec.smoothing)
    return (
        history.withColumn("deviation", deviation)
        .groupBy(*_season_keys(spec))
        .agg(season.alias("season"))
    )


def with_smoothed_prediction(
    df: DataFrame, seasonal_effects: DataFrame, spec: FeatureSpec, half_life: float
) -> DataFrame:
    """Add the seasonal effect ``season``, the series' prior ``level``, and their sum ``prediction_log``.

    The level is an exponentially weighted mean of the preceding deseasonalized labels, with weights halving
    every ``half_life`` rows. It is null if no preceding row has a label. Missing seasonal effects default to 0.
    """
    if half_life < 1:
        raise ValueError("half_life must be at least one row")
    with_season = join_on_keys(df, seasonal_effects, _season_keys(spec), "left").fillna(
        {"season": 0.0}
    )
    window = series_window(df, spec)
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    weight = col("_weight")
    level = F.sum(weight * (col(LABEL) - col("season"))).over(prior_window) / F.sum(
        weight
    ).over(prior_window)
    return (
        with_season.withColumn(
            "_weight",
            when(isnotnull(LABEL), F.pow(2, row_number().over(window) / half_life)),
        )
        .withColumn("level", level)
        .withColumn(PREDICTION, col("level") + col("season"))
        .drop("_weight")
    )


def _season_keys(spec: FeatureSpec) -> list[str]:
    return [
        *(
            column
            for column in spec.series_columns
            if column not in ("branch_id", "warehouse_id")
        ),
        "month",
    ]

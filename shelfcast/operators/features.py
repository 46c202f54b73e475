"""Calendar, log, lag and rolling-mean features of a monthly panel.

Lags and rolling means count rows, not calendar months: a month without sales has no row, so the model
learns demand conditional on a sale. A series has one row per month, so window partition size is
bounded by the number of months regardless of skew in the sale lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, month, when, year

from shelfcast.functions.dates import date_literal
from shelfcast.functions.names import product_key
from shelfcast.functions.numbers import to_log
from shelfcast.schemas import LABEL
from shelfcast.settings import FeatureSpec

TRAIN, TEST = "train", "test"


def tiebreak_columns(panel: DataFrame) -> list[str]:
    """Return the columns that order a series' rows within a month: ``raw_name``, if the panel was grouped by it."""
    return ["raw_name"] if "raw_name" in panel.columns else []


def series_window(panel: DataFrame, spec: FeatureSpec) -> WindowSpec:
    """Return a time-ordered window per series. Partitioning by id and name keeps unnamed products separate."""
    # Sort comparisons are fastest on the first key, so the most selective column goes first.
    partition_columns = sorted(
        spec.series_columns, key=lambda column: column != "product_id"
    )
    return Window.partitionBy(*partition_columns).orderBy(
        "month_start", *tiebreak_columns(panel)
    )


def add_calendar(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {"month": month("month_start"), "year": year("month_start")}
    )


def add_row_features(panel: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add row-level features: product key, calendar columns, and log-transformed quantity and price."""
    if spec.by_name:
        panel = panel.withColumn(
            "product_key", product_key(col("product_id"), col("product_name"))
        )
    return add_calendar(panel).withColumns(
        {LABEL: to_log(col("quantity")), "unit_price_log": to_log(col("unit_price"))}
    )


def history_features(
    window: WindowSpec, spec: FeatureSpec, rows_ahead: int = 0
) -> dict[str, Column]:
    """Return lags and rolling means of the label for the current row, or for the next row if ``rows_ahead=1``.

    Training and forecasting share this definition. A series with a null name or site has no
    reliable history, so its features are null.
    """
    has_series_keys = all_not_null(spec.series_columns)
    lags = [F.lag(LABEL, lag - rows_ahead).over(window) for lag in spec.lags]
    means = [
        avg(LABEL).over(window.rowsBetween(rows_ahead - size, rows_ahead - 1))
        for size in spec.windows
    ]
    return {
        name: when(has_series_keys, value)
        for name, value in zip(spec.history_columns, lags + means, strict=True)
    }


def add_features(panel: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add all features except target encodings, in one shuffle and one window pass. No rows are dropped."""
    return add_row_features(panel, spec).withColumns(
        history_features(series_window(panel, spec), spec)
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of ``columns`` are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def train_test_split_column(split_date: date) -> Column:
    """Return ``train`` for months before ``split_date`` and ``test`` otherwise."""
    return when(col("month_start") < date_literal(split_date), TRAIN).otherwise(TEST)


def drop_nulls_and_split(features: DataFrame, split_date: date) -> DataFrame:
    """Drop rows with nulls and add ``split``. Test rows keep the lags computed from training months."""
    return features.dropna().withColumn("split", train_test_split_column(split_date))

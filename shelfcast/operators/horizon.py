"""Series selection and feature generation for future forecast months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import date_literal, calendar_months_between
from shelfcast.functions.numbers import finite_or_null, to_log
from shelfcast.operators.features import (
    add_calendar,
    history_features,
    all_not_null,
    series_window,
    tiebreak_columns,
)
from shelfcast.schemas import LABEL
from shelfcast.settings import FeatureSpec

NEXT_FEATURES_COLUMN = "_outlook"
LABEL_HISTORY_COLUMN = "_tail"


def latest_month(panel: DataFrame) -> date | None:
    """Return the panel's latest month with sales, even if incomplete, or ``None`` if the panel is empty."""
    return panel.agg(F.max("month_start")).first()[0]


def is_recent(month: Column, latest: Column, recency_months: int) -> Column:
    """Check whether ``month`` is at most ``recency_months`` months before ``latest``."""
    return month >= add_months(latest, -recency_months)


def placeholders(
    panel: DataFrame, spec: FeatureSpec, latest: Column, recency_months: int
) -> DataFrame:
    """Return one row per recently sold series for the month after ``latest``, with zero quantity and the last price."""
    month = col("month_start")
    tiebreakers = tiebreak_columns(panel)
    last_price = max_by(
        "unit_price", struct(month, *tiebreakers) if tiebreakers else month
    )
    return (
        panel.where(is_recent(month, latest, recency_months))
        .groupBy(add_months(latest, 1).alias("_next_month"), *spec.series_columns)
        .agg(
            lit(0.0).alias("quantity"),
            _price_or_zero(last_price).alias("unit_price"),
            F.max(month).alias("last_month"),
        )
        .withColumnRenamed("_next_month", "month_start")
    )


def build_next_month_features(
    history: DataFrame, spec: FeatureSpec, latest: Column, recency_months: int
) -> DataFrame:
    """Build the features of every recently sold series for the month after ``latest``.

    ``history`` is a panel with row-level features. This is equivalent to appending :func:`placeholders`
    and recomputing features, but uses each series' last row to avoid a shuffle. History is never
    truncated by date, because twelve rows of a slow-moving product can span years.
    """
    return select_next_month_features(
        with_outlook(history, spec), spec, latest, recency_months
    )


def with_outlook(history: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add history features and, on each series' last row, the next row's features as ``NEXT_FEATURES_COLUMN``.

    This lets training and forecasting share a single window pass.
    """
    window = series_window(history, spec)
    next_features = struct(
        *(
            value.alias(name)
            for name, value in history_features(window, spec, rows_ahead=1).items()
        )
    )
    is_last = lead("month_start").over(window).isNull()
    return history.withColumns(
        {
            **history_features(window, spec),
            NEXT_FEATURES_COLUMN: when(is_last, next_features),
        }
    )


def select_next_month_features(
    rows: DataFrame, spec: FeatureSpec, latest: Column, recency_months: int
) -> DataFrame:
    """Extract the result of :func:`build_next_month_features` from the output of :func:`with_outlook`."""
    last_rows = rows.where(
        isnotnull(NEXT_FEATURES_COLUMN)
        & is_recent(col("month_start"), latest, recency_months)
    )
    features_df = last_rows.withColumns(
        {name: col(NEXT_FEATURES_COLUMN)[name] for name in spec.history_columns}
    ).drop(NEXT_FEATURES_COLUMN)
    return _shift_to_month(features_df, add_months(latest, 1))


def build_features_as_of(
    history: DataFrame, spec: FeatureSpec, months: Sequence[date], recency_months: int
) -> DataFrame:
    """Build point-in-time features for each of ``months`` in a single window pass.

    The result matches running :func:`build_next_month_features` just before each month. A row is carried
    forward until the next sale or until its series is no longer recent, so it covers at most
    ``recency_months + 1`` forecast months.
    """
    target_month = add_months("month_start", col("_ahead"))
    max_offset = least(
        calendar_months_between(col("month_start"), col("_next_sale")),
        lit(recency_months + 1),
    )
    is_in_range = is_recent(
        col("month_start"), date_literal(min(months, default=None)), recency_months + 1
    )
    window = series_window(history, spec)
    next_row_columns = {
        **history_features(window, spec, rows_ahead=1),
        "_next_sale": lead("month_start").over(window),
    }
    exploded_df = (
        history.withColumns(next_row_columns)
        .where(is_in_range)
        .withColumn(
            "_ahead", explode(when(max_offset > 0, sequence(lit(1), max_offset)))
        )
        .where(target_month.isin([date_literal(month) for month in months]))
    )
    return _shift_to_month(exploded_df, target_month).drop("_ahead", "_next_sale")


def get_lookback_rows(history: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the latest rows of each series, up to the maximum feature lookback."""
    lead_month = lead("month_start", _max_lookback(spec)).over(
        series_window(history, spec)
    )
    return (
        history.withColumn("_far_ahead", lead_month)
        .where(col("_far_ahead").isNull())
        .drop("_far_ahead")
    )


def build_series_state(
    history: DataFrame, spec: FeatureSpec, latest: Column, recency_months: int
) -> DataFrame:
    """Return the last row of every recently sold series, with the preceding labels in ``LABEL_HISTORY_COLUMN``.

    The labels are ordered newest first and cover the maximum feature lookback.
    """
    window = series_window(history, spec)
    lagged_labels = array(
        *(F.lag(LABEL, index + 1).over(window) for index in range(_max_lookback(spec)))
    )
    state_df = history.withColumn(
        LABEL_HISTORY_COLUMN,
        when(lead("month_start").over(window).isNull(), lagged_labels),
    )
    return state_df.where(
        isnotnull(LABEL_HISTORY_COLUMN)
        & is_recent(col("month_start"), latest, recency_months)
    )


def build_features_from_state(
    state_df: DataFrame, spec: FeatureSpec, month: Column
) -> DataFrame:
    """Build features for ``month`` from the output of :func:`build_series_state`, without a shuffle.

    The features match :func:`build_next_month_features`. Once labelled, the resulting rows are the
    state for the following month.
    """
    labels = [
        col(LABEL),
        *(col(LABEL_HISTORY_COLUMN)[index] for index in range(_max_lookback(spec) - 1)),
    ]
    values = [labels[lag - 1] for lag in spec.lags] + [
        _mean(labels[:size]) for size in spec.windows
    ]
    has_series_keys = all_not_null(spec.series_columns)
    features = {
        name: when(has_series_keys, value)
        for name, value in zip(spec.history_columns, values, strict=True)
    }
    return _shift_to_month(
        state_df.withColumns({**features, LABEL_HISTORY_COLUMN: array(*labels)}), month
    )


def _max_lookback(spec: FeatureSpec) -> int:
    return max((*spec.lags, *spec.windows), default=1)


def _mean(labels_newest_first: Sequence[Column]) -> Column:
    """Average the non-null labels, summing oldest first to match a window aggregate's floating-point rounding."""
    total = sum(coalesce(label, lit(0.0)) for label in reversed(labels_newest_first))
    return try_divide(
        total, sum(label.isNotNull().cast("int") for label in labels_newest_first)
    )


def _shift_to_month(features_df: DataFrame, month: Column) -> DataFrame:
    price = _price_or_zero(col("unit_price"))
    shifted_df = features_df.withColumns(
        {"month_start": month, "unit_price": price, "unit_price_log": to_log(price)}
    )
    return add_calendar(shifted_df).drop("quantity", LABEL)


def _price_or_zero(price: Column) -> Column:
    return coalesce(finite_or_null(price), lit(0.0))

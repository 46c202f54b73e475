"""DuckDB SQL for seasonal exponential smoothing, used as an independent reference implementation in tests."""

from shelfcast.plans.extraction_sql import MONTHLY_EXTRACT, SERIES_KEYS_SQL
from shelfcast.plans.preparation_sql import (
    FEATURES,
    complete_rows_sql,
    features_sql,
    with_placeholders_sql,
)


def seasonal_smoothing_sql(features_query: str, train_condition: str) -> str:
    """Build a query that adds season, level and prediction, fitting seasonality on rows matching ``train_condition``."""
    return f"""
        WITH aged AS (
            SELECT *, CASE WHEN {train_condition} THEN quantity_log END AS known,
                   count(*) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month_start DESC) AS age
            FROM ({features_query})
        ), seasons AS (
            SELECT *, coalesce(sum(deviation) OVER pool, 0) / (count(deviation) OVER pool + 15) AS season
            FROM (SELECT * EXCLUDE (known), known - avg(known) OVER (PARTITION BY {SERIES_KEYS_SQL}) AS deviation FROM aged)
            WINDOW pool AS (PARTITION BY company_id, product_id, product_name, month)
        )
        SELECT *, level + season AS prediction_log
        FROM (
            SELECT * EXCLUDE (age, deviation),
                   sum((quantity_log - season) * pow(0.5, age / 6)) OVER earlier
                       / sum(pow(0.5, age / 6)) FILTER (quantity_log IS NOT NULL) OVER earlier AS level
            FROM seasons
            WINDOW earlier AS (PARTITION BY {SERIES_KEYS_SQL} ORDER BY age ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        )
    """


SMOOTHED_FORECAST = f"""
    SELECT month_start AS date, {SERIES_KEYS_SQL}, level, season, prediction_log,
           CAST(coalesce(ceil(round_even((exp(prediction_log) - 1) * 100, 0) / 100), 0) AS BIGINT) AS predicted_quantity
    FROM ({seasonal_smoothing_sql(features_sql(with_placeholders_sql(MONTHLY_EXTRACT)), "NOT is_future")})
    WHERE is_future
"""

SMOOTHED_ACCURACY = f"""
    SELECT month_start, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
           avg(abs(quantity - (exp(roll_12) - 1))) AS moving_average_mae
    FROM (
        SELECT *, quantity - (exp(prediction_log) - 1) AS error
        FROM ({complete_rows_sql(seasonal_smoothing_sql(FEATURES, "month_start < DATE '2025-01-01'"))})
        WHERE split = 'test'
    )
    GROUP BY month_start
"""

"""DuckDB SQL for baseline forecast accuracy, used as an independent reference implementation in tests."""

from shelfcast.plans.preparation_sql import COMPLETE_ROWS

BASELINE_ACCURACY = f"""
    SELECT method, split, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
           CASE WHEN n < 2 THEN NULL
                WHEN min(quantity) < max(quantity) THEN 1 - avg(error * error) / var_pop(quantity)
                WHEN rmse < 1e-9 THEN 1 ELSE 0
           END AS r2,
           coalesce(r2 < 0.40, false) AS low_quality
    FROM (
        SELECT *, quantity - (exp(forecast) - 1) AS error
        FROM ({COMPLETE_ROWS}) UNPIVOT (forecast FOR method IN (lag_1, roll_3, roll_6, roll_12))
    )
    GROUP BY method, split
"""

"""DuckDB SQL for features, encodings and folds, used as an independent reference implementation in tests."""

from shelfcast.plans.extraction_sql import (
    MONTHLY_EXTRACT,
    RAW_NAME_EXTRACT,
    SERIES_KEYS_SQL,
)

HISTORY_FEATURES = "lag_1, lag_3, lag_6, roll_3, roll_6, roll_12"
CATEGORIES = ("company_id", "product_key", "branch_id", "warehouse_id")


def features_sql(
    panel_query: str,
    product_key: str = "CAST(product_id AS VARCHAR) || '_' || product_name",
    order: str = "month_start",
) -> str:
    """Build a query that adds feature columns to a monthly panel."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in CATEGORIES)
    window_exprs = {
        f"lag_{offset}": f"lag(quantity_log, {offset}) OVER series"
        for offset in (1, 3, 6)
    } | {
        f"roll_{size}": f"avg(quantity_log) OVER (series ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING)"
        for size in (3, 6, 12)
    }
    columns = ", ".join(
        f"CASE WHEN {keys_not_null} THEN {expr} END AS {name}"
        for name, expr in window_exprs.items()
    )
    return f"""
        SELECT *, {columns}
        FROM (
            SELECT *, {product_key} AS product_key,
                   CAST(month(month_start) AS INT) AS month, CAST(year(month_start) AS INT) AS year,
                   CASE WHEN quantity > -1 THEN ln(1 + quantity) END AS quantity_log,
                   CASE WHEN unit_price > -1 THEN ln(1 + unit_price) END AS unit_price_log
            FROM ({panel_query})
        )
        WINDOW series AS (PARTITION BY {", ".join(CATEGORIES)} ORDER BY {order})
    """


def complete_rows_sql(features_query: str) -> str:
    """Build a query that drops feature rows with nulls and assigns the train/test split."""
    return f"""
        SELECT *, CASE WHEN month_start < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split
        FROM ({features_query})
        WHERE COLUMNS(*) IS NOT NULL
    """


def target_encoding_sql(input_query: str, examples_query: str) -> str:
    """Build a query that adds the global mean and target encodings, fitted on the train split of ``examples_query``."""
    encoded_columns = ", ".join(
        f"""(SELECT (coalesce(sum(quantity_log), 0) + 15 * global_mean) / (count(*) + 15)
             FROM train WHERE train.{key} = given.{key}) AS {key}_te"""
        for key in CATEGORIES
    )
    return f"""
        WITH train AS MATERIALIZED (SELECT * FROM ({examples_query}) WHERE split = 'train'),
        given AS (SELECT *, (SELECT avg(quantity_log) FROM train) AS global_mean FROM ({input_query}))
        SELECT *, {encoded_columns} FROM given
    """


def placeholders_sql(panel_query: str) -> str:
    """Build a query that returns a next-month placeholder row for each series with recent sales."""
    return f"""
        WITH panel AS MATERIALIZED ({panel_query})
        SELECT CAST((SELECT max(month_start) FROM panel) + INTERVAL 1 MONTH AS DATE) AS month_start, {SERIES_KEYS_SQL},
               CAST(0 AS DOUBLE) AS quantity, coalesce(unit_price, 0) AS unit_price, panel.month_start AS last_month
        FROM panel
        WHERE panel.month_start >= (SELECT max(month_start) FROM panel) - INTERVAL 4 MONTH
        QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY panel.month_start DESC) = 1
    """


def with_placeholders_sql(panel_query: str) -> str:
    """Build a query that unions a panel with its placeholder rows, flagged by ``is_future``."""
    return f"""
        SELECT *, false AS is_future FROM ({panel_query})
        UNION ALL BY NAME
        SELECT * EXCLUDE (last_month), true AS is_future FROM ({placeholders_sql(panel_query)})
    """


def next_month_features_sql(panel_query: str) -> str:
    """Build a query that returns next month's features for each series with recent sales."""
    return f"SELECT * FROM ({features_sql(with_placeholders_sql(panel_query))}) WHERE is_future"


FEATURES = features_sql(MONTHLY_EXTRACT)
RAW_NAME_FEATURES = features_sql(RAW_NAME_EXTRACT, order="month_start, raw_name")
COMPLETE_ROWS = complete_rows_sql(FEATURES)
ACTIVE_SERIES = placeholders_sql(MONTHLY_EXTRACT)
NEXT_MONTH_FEATURES = next_month_features_sql(MONTHLY_EXTRACT)

_MODEL_FEATURES = f"""
    month, year, company_id_te, product_key_te, branch_id_te, warehouse_id_te, {HISTORY_FEATURES}, unit_price_log
"""
MODEL_INPUT = f"""
    SELECT month_start, {SERIES_KEYS_SQL}, split, {_MODEL_FEATURES}, quantity_log FROM ({target_encoding_sql(COMPLETE_ROWS, COMPLETE_ROWS)})
"""
NEXT_MONTH_MODEL_INPUT = f"""
    SELECT month_start, {SERIES_KEYS_SQL}, {_MODEL_FEATURES} FROM ({target_encoding_sql(NEXT_MONTH_FEATURES, COMPLETE_ROWS)})
"""

ENCODINGS = f"""
    WITH train AS (SELECT *, avg(quantity_log) OVER () AS global_mean FROM ({COMPLETE_ROWS}) WHERE split = 'train')
""" + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_name, CAST({key} AS VARCHAR) AS category, count(*) AS n,
           (sum(quantity_log) + 15 * global_mean) / (count(*) + 15) AS encoded_value, global_mean
    FROM train GROUP BY {key}, global_mean
    """ for key in CATEGORIES
)

VALIDATION_FOLDS = f"""
    SELECT month_start, company_id, product_key, branch_id, warehouse_id, row_position,
           CAST(CASE WHEN n - row_position <= 5 * (n // 6) THEN 4 - (n - 1 - row_position) // (n // 6) END AS INT)
               AS valid_fold
    FROM (
        SELECT *, count(*) OVER () AS n,
               row_number() OVER (ORDER BY month_start, {", ".join(CATEGORIES)}) - 1 AS row_position
        FROM ({COMPLETE_ROWS})
        WHERE split = 'train'
    )
"""

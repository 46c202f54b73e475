"""DuckDB SQL for data profiling, used as an independent reference implementation in tests."""

from shelfcast.plans.extraction_sql import (
    LINES_IN_SCOPE,
    MONTHLY_EXTRACT,
    PRODUCT_REGULARITY,
    SERIES_KEYS_SQL,
    STORED_LINES,
)
from shelfcast.plans.preparation_sql import (
    ACTIVE_SERIES,
    CATEGORIES,
    COMPLETE_ROWS,
    ENCODINGS,
    HISTORY_FEATURES,
)

_QUALITY_CHECKS = {
    "header_null_date": "created_at IS NULL",
    "header_null_site": "company_id IS NULL OR branch_id IS NULL OR warehouse_id IS NULL",
    "header_null_status": "status_id IS NULL",
    "header_without_lines": "NOT EXISTS (SELECT 1 FROM sale_detail WHERE sale_id = checked.sale_id)",
    "line_without_header": "NOT EXISTS (SELECT 1 FROM sale_header WHERE sale_id = checked.sale_id)",
    "line_null_product": "product_id IS NULL",
    "line_no_name": "product_name IS NULL OR replace(product_name, ' ', '') = ''",
    "line_no_quantity": "quantity IS NULL OR NOT isfinite(quantity)",
    "line_return": "isfinite(quantity) AND quantity < 0",
    "line_null_price": "unit_price IS NULL",
    "line_low_price": "unit_price <= 1",
    "line_repeated": "row_number() OVER (PARTITION BY sale_id, product_id, product_name, quantity, unit_price) > 1",
}

SOURCE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{name}' AS check_name, count(*) AS checked_rows, count(*) FILTER (fails) AS failing_rows
    FROM (SELECT {failure_condition} AS fails FROM {"sale_header" if name.startswith("header") else "sale_detail"} checked)
    """ for name, failure_condition in _QUALITY_CHECKS.items())

ELIGIBLE_LINES = f"""
    SELECT * FROM ({LINES_IN_SCOPE}) WHERE product_id IN (SELECT product_id FROM ({PRODUCT_REGULARITY}) WHERE eligible)
"""

_STAGES = {
    "detail_lines": "SELECT * FROM sale_detail",
    "joined_lines": STORED_LINES,
    "in_scope_lines": LINES_IN_SCOPE,
    "eligible_lines": ELIGIBLE_LINES,
    "monthly_rows": MONTHLY_EXTRACT,
    "complete_rows": COMPLETE_ROWS,
    "train_rows": f"SELECT * FROM ({COMPLETE_ROWS}) WHERE split = 'train'",
    "test_rows": f"SELECT * FROM ({COMPLETE_ROWS}) WHERE split = 'test'",
    "forecast_rows": ACTIVE_SERIES,
}

STAGE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS stage, {stage_no} AS stage_no, count(*) AS row_count FROM ({query})"
    for stage_no, (name, query) in enumerate(_STAGES.items(), start=1)
)

SERIES_PROFILES = f"""
    WITH months AS (
        SELECT *, date_diff('month', lag(month_start) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month_start), month_start)
                      AS step
        FROM ({MONTHLY_EXTRACT})
    ),
    facts AS (
        SELECT {SERIES_KEYS_SQL}, month_start, step FROM months
        UNION ALL BY NAME SELECT {SERIES_KEYS_SQL}, split FROM ({COMPLETE_ROWS})
        UNION ALL BY NAME SELECT {SERIES_KEYS_SQL}, true AS forecast FROM ({ACTIVE_SERIES})
    )
    SELECT {SERIES_KEYS_SQL}, min(month_start) AS first_month, max(month_start) AS last_month,
           count(month_start) AS months_sold,
           date_diff('month', first_month, last_month) + 1 - months_sold AS missing_months,
           coalesce(max(step) - 1, 0) AS longest_gap,
           count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows,
           count(forecast) > 0 AS active
    FROM facts
    GROUP BY {SERIES_KEYS_SQL}
"""

FALLBACK_RATES = f"""
    WITH known AS MATERIALIZED ({ENCODINGS}),
    test AS MATERIALIZED ({_STAGES["test_rows"]}),
    next_month AS MATERIALIZED (
        SELECT *, CAST(product_id AS VARCHAR) || '_' || product_name AS product_key FROM ({ACTIVE_SERIES})
    )
""" + " UNION ALL ".join(
    f"""
    SELECT '{population}' AS population, '{key}' AS key_name, count(*) AS row_count,
           count(*) - count({key}) AS null_rows, count({key}) FILTER (category IS NULL) AS unseen_rows,
           count(DISTINCT {key}) FILTER (category IS NULL) AS unseen_categories,
           (null_rows + unseen_rows) / nullif(row_count, 0) AS fallback_share
    FROM {population} LEFT JOIN known ON known.key_name = '{key}' AND category = CAST({key} AS VARCHAR)
    """ for population in ("test", "next_month") for key in CATEGORIES
)

FEATURE_DRIFT = f"""
    WITH observed AS (
        SELECT * FROM ({COMPLETE_ROWS})
        UNPIVOT (value FOR feature IN ({HISTORY_FEATURES}, unit_price_log, quantity_log))
    ),
    train AS (
        SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_stddev
        FROM observed WHERE split = 'train' GROUP BY feature
    ),
    months AS (
        SELECT month_start, feature, count(*) AS n, avg(value) AS month_mean
        FROM observed WHERE split = 'test' GROUP BY ALL
    )
    SELECT *, CASE WHEN train_stddev >= 1e-9 THEN (month_mean - train_mean) / train_stddev END AS shift
    FROM months LEFT JOIN train USING (feature)
"""

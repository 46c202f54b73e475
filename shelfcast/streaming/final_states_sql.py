"""Batch DuckDB queries for each stream's expected final state, used as an independent reference in tests."""

from shelfcast.plans.backtest_sql import GROUP_KEYS, groupable_lines_sql
from shelfcast.plans.extraction_sql import (
    FINITE_QUANTITY,
    LINES_IN_SCOPE,
    SERIES_KEYS_SQL,
    lines_in_scope_sql,
)
from shelfcast.plans.ingestion_sql import ACCEPTED_LINES
from shelfcast.plans.refresh_sql import CHANGED_LINES, LATEST_CHANGES, MERGED_LINES

SALE_STATES = f"""
    WITH counts AS (SELECT sale_id, count(DISTINCT change_id) AS change_count FROM sale_change GROUP BY sale_id),
    totals AS (SELECT sale_id, count(*) AS lines, sum({FINITE_QUANTITY}) AS units FROM ({CHANGED_LINES}) GROUP BY ALL)
    SELECT sale_id, change_count, change_id, change_type, changed_at, created_at, company_id, status_id,
           coalesce(lines, 0) AS line_count, coalesce(units, 0) AS quantity
    FROM ({LATEST_CHANGES}) JOIN counts USING (sale_id) LEFT JOIN totals USING (sale_id)
"""

LATE_CHANGES = """
    SELECT CAST(changed_at AS DATE) AS change_date, company_id,
           CAST(date_trunc('month', created_at) AS DATE) AS month_start,
           CAST(date_diff('month', created_at, changed_at) AS INT) AS months_late,
           count(DISTINCT change_id) AS change_count, count(DISTINCT sale_id) AS sale_count
    FROM sale_change
    WHERE created_at < date_trunc('month', changed_at)
    GROUP BY ALL
"""

FEED_ROLLUP = f"""
    SELECT month_start, {SERIES_KEYS_SQL}, sum({FINITE_QUANTITY}) AS quantity, avg(unit_price) AS unit_price,
           count(*) AS line_count
    FROM ({lines_in_scope_sql(CHANGED_LINES)})
    WHERE product_id IS NOT NULL
    GROUP BY ALL
"""

ELIGIBILITY_CHANGES = f"""
    SELECT product_id,
           count(DISTINCT month_start) FILTER (stored) AS months_before,
           count(DISTINCT month_start) FILTER (NOT stored) AS months_after,
           CASE WHEN months_before >= 6 AND months_after >= 6 THEN 'kept'
                WHEN months_after >= 6 THEN 'gained'
                WHEN months_before >= 6 THEN 'lost'
                ELSE 'none'
           END AS eligibility
    FROM (
        SELECT product_id, month_start, true AS stored FROM ({LINES_IN_SCOPE})
        UNION ALL
        SELECT product_id, month_start, false FROM ({lines_in_scope_sql(MERGED_LINES)})
    )
    WHERE product_id IS NOT NULL
    GROUP BY product_id
"""

UPLOAD_ROLLUP = f"""
    SELECT {GROUP_KEYS}, count(*) AS line_count, coalesce(sum(quantity), 0) AS quantity, avg(unit_price) AS unit_price
    FROM ({groupable_lines_sql(ACCEPTED_LINES)})
    WHERE file_name IN (SELECT max(file_name) FROM export_file GROUP BY csv_text)
    GROUP BY ALL
"""

"""DuckDB SQL for the intermediate tables, used as an independent reference implementation in tests."""

from shelfcast.plans.backtest_sql import DATED_EXPORT
from shelfcast.plans.extraction_sql import (
    FINITE_QUANTITY,
    LINES_IN_SCOPE,
    MONTHLY_EXTRACT,
    SERIES_KEYS_SQL,
)
from shelfcast.plans.ingestion_sql import FLAT_EXPORT_LINES
from shelfcast.plans.preparation_sql import with_placeholders_sql
from shelfcast.plans.profiling_sql import ELIGIBLE_LINES

SCOPED_SALE_LINES = f"SELECT * FROM ({FLAT_EXPORT_LINES}) SEMI JOIN ({LINES_IN_SCOPE}) USING (sale_detail_id)"

ELIGIBLE_SALE_LINES = f"""
    SELECT sale_detail_id, sale_id, month_start, {SERIES_KEYS_SQL}, quantity, unit_price FROM ({ELIGIBLE_LINES})
"""

ALL_PRODUCTS_ROLLUP = f"""
    SELECT month_start, {SERIES_KEYS_SQL}, sum({FINITE_QUANTITY}) AS quantity, avg(unit_price) AS unit_price,
           count(*) AS line_count
    FROM ({LINES_IN_SCOPE})
    WHERE product_id IS NOT NULL
    GROUP BY ALL
"""

FORECAST_CALENDAR = f"""
    SELECT company_id, max(month_start) AS last_month, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS forecast_month,
           CAST(last_month - INTERVAL 4 MONTH AS DATE) AS recent_from
    FROM ({MONTHLY_EXTRACT})
    GROUP BY company_id
"""

RECENT_MONTHLY_SALES = f"""
    SELECT * FROM ({MONTHLY_EXTRACT}) QUALIFY date_diff('month', month_start, max(month_start) OVER ()) <= 4
"""

SERIES_TIMELINES = with_placeholders_sql(MONTHLY_EXTRACT)

DATED_EXPORT_LINES = f"""
    SELECT create_date, company_id, branch_id, warehouse_id, product_id, quantity, unit_price, created_at
    FROM ({DATED_EXPORT})
"""

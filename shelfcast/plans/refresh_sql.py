"""DuckDB SQL that fully recomputes the sales with changes applied, used as an independent reference in tests."""

from shelfcast.plans.extraction_sql import (
    MONTHLY_EXTRACT,
    SERIES_KEYS_SQL,
    STORED_LINES,
    monthly_extract_sql,
)
from shelfcast.plans.preparation_sql import features_sql

LATEST_CHANGES = """
    SELECT * FROM sale_change QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY change_id DESC) = 1
"""

CHANGED_LINES = f"""
    SELECT sale_id, change_id, status_id, created_at, company_id, branch_id, warehouse_id, line.*
    FROM (SELECT *, unnest(details) AS line FROM ({LATEST_CHANGES}) WHERE change_type <> 'delete')
    WHERE line IS NOT NULL
"""

MERGED_LINES = f"""
    SELECT sale_id, sale_detail_id, change_id, status_id, created_at, {SERIES_KEYS_SQL}, quantity, unit_price
    FROM (
        SELECT * FROM ({STORED_LINES}) WHERE sale_id NOT IN (SELECT sale_id FROM sale_change)
        UNION ALL BY NAME
        SELECT * FROM ({CHANGED_LINES})
    )
"""

CURRENT_EXTRACT = monthly_extract_sql(MERGED_LINES)
CURRENT_FEATURES = features_sql(CURRENT_EXTRACT)

_SERIES_JOIN_CONDITION = " AND ".join(
    f"now.{key} IS NOT DISTINCT FROM earlier.{key}"
    for key in SERIES_KEYS_SQL.split(", ")
)

RESTATED_EXTRACT = f"""
    SELECT now.*, earlier.month_start IS NULL AS is_new, earlier.quantity AS previous_quantity
    FROM ({CURRENT_EXTRACT}) now
    LEFT JOIN ({MONTHLY_EXTRACT}) earlier ON now.month_start = earlier.month_start AND {_SERIES_JOIN_CONDITION}
"""

"""Independent DuckDB SQL reference implementation of the backtest panel, used to verify results in tests."""

from shelfcast.plans.extraction_sql import FINITE_QUANTITY
from shelfcast.plans.ingestion_sql import parse_timestamp_sql
from shelfcast.plans.preparation_sql import (
    HISTORY_FEATURES,
    complete_rows_sql,
    target_encoding_sql,
    features_sql,
)

GROUP_KEYS = "month_start, company_id, branch_id, warehouse_id, product_id"
_CALENDAR_COLUMNS = (
    "CAST(month(month_start) AS INT) AS month, CAST(year(month_start) AS INT) AS year"
)


def groupable_lines_sql(lines_sql: str) -> str:
    """Build a query that selects lines whose date and all four ids are non-null, and adds ``month_start``."""
    return f"""
        SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month_start
        FROM ({lines_sql})
        WHERE COLUMNS(['created_at', 'company_id', 'branch_id', 'warehouse_id', 'product_id']) IS NOT NULL
    """


DATED_EXPORT = (
    f"SELECT *, {parse_timestamp_sql('create_date')} AS created_at FROM sales_export"
)

EXPORT_MONTHS = f"""
    SELECT {GROUP_KEYS}, coalesce(sum({FINITE_QUANTITY}), 0) AS quantity,
           CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS unit_price
    FROM ({groupable_lines_sql(DATED_EXPORT)}) lines
    GROUP BY {GROUP_KEYS}
"""
_MONTHS_ABOVE_FLOOR = (
    f"{EXPORT_MONTHS} HAVING sum(lines.unit_price) > count(lines.unit_price)"
)

EXPORT_PANEL = f"SELECT *, {_CALENDAR_COLUMNS} FROM ({_MONTHS_ABOVE_FLOOR})"

EXPORT_PREVIEW = f"""
    SELECT *, {_CALENDAR_COLUMNS} FROM ({EXPORT_MONTHS})
    ORDER BY month_start, company_id, product_id, branch_id, warehouse_id
    LIMIT 5
"""

_COMPLETE_EXPORT_ROWS = complete_rows_sql(
    features_sql(_MONTHS_ABOVE_FLOOR, product_key="product_id")
)

EXPORT_MODEL_INPUT = f"""
    SELECT {GROUP_KEYS}, split, month, year, company_id_te, product_key_te AS product_id_te, branch_id_te,
           warehouse_id_te, {HISTORY_FEATURES}, unit_price_log, quantity_log
    FROM ({target_encoding_sql(_COMPLETE_EXPORT_ROWS, _COMPLETE_EXPORT_ROWS)})
"""

_FLOOR_RULE_AGGREGATES = ", ".join(f"""
    count(*) FILTER ({rule}) AS {rule}_lines,
    coalesce(sum({FINITE_QUANTITY}) FILTER ({rule}), 0) AS {rule}_quantity,
    avg(unit_price) FILTER ({rule}) AS {rule}_price
    """ for rule in ("line_rule", "month_rule"))

PRICE_FLOOR_DIFFERENCES = f"""
    SELECT {GROUP_KEYS}, {_FLOOR_RULE_AGGREGATES}
    FROM (
        SELECT *, unit_price > 1 AS line_rule, sum(unit_price - 1) OVER (PARTITION BY {GROUP_KEYS}) > 0 AS month_rule
        FROM ({groupable_lines_sql(DATED_EXPORT)})
    )
    GROUP BY {GROUP_KEYS}
    HAVING line_rule_lines <> month_rule_lines
"""

"""DuckDB SQL for the monthly extract, used as an independent reference implementation in tests."""

CLEAN_NAME = "lower(trim(regexp_replace(product_name, ' {1,8}', ' ', 'g'), ' '))"
FINITE_QUANTITY = "CASE WHEN isfinite(quantity) THEN quantity END"
SERIES_KEYS_SQL = "company_id, branch_id, warehouse_id, product_id, product_name"

STORED_LINES = "SELECT * FROM sale_detail JOIN sale_header USING (sale_id)"


def lines_in_scope_sql(lines_sql: str = STORED_LINES, company: str = "= 150") -> str:
    """Build a query for the in-scope sale lines, with their month and their normalized and raw product names."""
    return f"""
        SELECT * REPLACE ({CLEAN_NAME} AS product_name),
               product_name AS raw_name,
               CAST(date_trunc('month', created_at) AS DATE) AS month_start
        FROM ({lines_sql})
        WHERE company_id {company} AND status_id = 19 AND unit_price > 1 AND created_at >= TIMESTAMP '2023-01-01'
    """


def monthly_extract_sql(
    lines_sql: str, company: str = "= 150", names: str = "product_name"
) -> str:
    """Build the monthly extract query over the sale lines returned by ``lines_sql``."""
    return f"""
        WITH scoped AS ({lines_in_scope_sql(lines_sql, company)}),
        regular AS (
            SELECT company_id, product_id FROM scoped GROUP BY ALL HAVING count(DISTINCT month_start) >= 6
        )
        SELECT month_start, company_id, branch_id, warehouse_id, product_id, {names},
               sum({FINITE_QUANTITY}) AS quantity,
               CAST(sum(unit_price) AS DOUBLE) / count(*) AS unit_price
        FROM scoped JOIN regular USING (company_id, product_id)
        GROUP BY ALL
    """


LINES_IN_SCOPE = lines_in_scope_sql()
MONTHLY_EXTRACT = monthly_extract_sql(STORED_LINES)
RAW_NAME_EXTRACT = monthly_extract_sql(STORED_LINES, names="raw_name, product_name")
ALL_COMPANIES_EXTRACT = monthly_extract_sql(STORED_LINES, company="IS NOT NULL")

PRODUCT_REGULARITY = f"""
    SELECT product_id, count(*) AS line_count, count(DISTINCT month_start) AS months_sold,
           min(month_start) AS first_month, max(month_start) AS last_month, months_sold >= 6 AS eligible
    FROM ({LINES_IN_SCOPE})
    WHERE product_id IS NOT NULL
    GROUP BY product_id
"""

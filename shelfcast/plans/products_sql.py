"""DuckDB SQL for the catalogue reports, used as an independent reference implementation in tests."""

from shelfcast.plans.extraction_sql import CLEAN_NAME, LINES_IN_SCOPE, MONTHLY_EXTRACT

NAME_VARIANTS = f"""
    SELECT product_id, cleaned AS product_name, CAST(sum(lines) AS BIGINT) AS line_count, count(*) AS spellings,
           first(spelling ORDER BY lines DESC, spelling) AS usual_spelling, max(lines) AS usual_lines
    FROM (
        SELECT product_id, product_name AS spelling, {CLEAN_NAME} AS cleaned, count(*) AS lines
        FROM sale_detail
        WHERE product_id IS NOT NULL AND product_name IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
"""

REUSED_IDS = f"""
    SELECT product_id, product_name, CAST(product_id AS VARCHAR) || '_' || product_name AS product_key,
           count(*) OVER (PARTITION BY product_id) AS name_count,
           CAST(row_number() OVER (PARTITION BY product_id ORDER BY min(month_start), product_name) AS INT)
               AS name_order,
           min(month_start) AS first_month, max(month_start) AS last_month,
           count(DISTINCT month_start) AS months_sold, sum(quantity) AS quantity
    FROM ({MONTHLY_EXTRACT})
    WHERE product_name IS NOT NULL
    GROUP BY product_id, product_name
    QUALIFY name_count > 1
"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT product_id, nullif(product_name, '') AS name
        FROM ({LINES_IN_SCOPE})
        WHERE product_id IS NOT NULL
    ),
    reachable(product_id, other) AS (
        SELECT product_id, product_id FROM pairs
        UNION
        SELECT reachable.product_id, namesake.product_id
        FROM reachable
        JOIN pairs ON pairs.product_id = reachable.other
        JOIN pairs namesake ON namesake.name = pairs.name
    )
    SELECT product_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
    FROM reachable
    GROUP BY product_id
"""

"""DuckDB SQL for database and CSV ingestion, used as an independent reference implementation in tests."""

from shelfcast.plans.extraction_sql import (
    FINITE_QUANTITY,
    LINES_IN_SCOPE,
    SERIES_KEYS_SQL,
    STORED_LINES,
)


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a timestamp, returning null if it is invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
                  AND NOT starts_with({expr}, '0000')
             THEN TRY_CAST({expr} AS TIMESTAMP) END
    """


DATABASE_LINES = f"""
    SELECT sale_detail_id, sale_id, created_at, company_id, branch_id, warehouse_id, product_id,
           raw_name AS product_name, {FINITE_QUANTITY} AS quantity, unit_price
    FROM ({LINES_IN_SCOPE})
"""

FLAT_EXPORT_LINES = f"""
    SELECT sale_detail_id, sale_id, status_id, created_at, {SERIES_KEYS_SQL}, quantity, unit_price FROM ({STORED_LINES})
"""

_CSV_HEADERS = "CreateDate IdCompany IdBranchCompany IdWarehouse IdProduct NameProduct Quantity UnitPrice".split()
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

VALIDATED_LINES = rf"""
    WITH files AS (
        SELECT file_name,
               string_split(CASE WHEN starts_with(csv_text, chr(65279)) THEN csv_text[2:] ELSE csv_text END, chr(10))
                   AS parts
        FROM export_file
    ),
    lines AS (
        SELECT file_name, generate_subscripts(parts, 1) AS line_no, regexp_replace(unnest(parts), '\r$', '') AS raw_line
        FROM files
    ),
    records AS (
        SELECT *, CASE WHEN regexp_full_match(raw_line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
                   nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                   FOR field IN regexp_extract_all(raw_line || ',', '({_CSV_FIELD_PATTERN}),', 1)
               ] END AS fields
        FROM lines
    ),
    headers AS (
        SELECT file_name, fields AS names,
               coalesce(list_sort([name FOR name IN fields IF name IN {_CSV_HEADERS}]) = list_sort({_CSV_HEADERS}), false)
                   AS usable
        FROM records
        WHERE line_no = 1
    ),
    bound AS (
        SELECT *, {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in _CSV_HEADERS)}
        FROM records JOIN headers USING (file_name)
        WHERE CASE WHEN usable THEN line_no > 1 AND raw_line <> '' ELSE line_no = 1 END
    )
    SELECT *, {parse_timestamp_sql("CreateDate")} AS created_at,
           CASE WHEN NOT usable THEN 'bad_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN CreateDate IS NOT NULL AND created_at IS NULL THEN 'bad_date'
                WHEN list_contains([
                    regexp_full_match(id, '[0-9]{{1,18}}')
                    FOR id IN [IdCompany, IdBranchCompany, IdWarehouse, IdProduct]
                ], false) THEN 'bad_id'
                WHEN list_contains([
                    regexp_full_match(number, '-?[0-9]{{1,12}}(\.[0-9]{{1,6}})?') FOR number IN [Quantity, UnitPrice]
                ], false) THEN 'bad_number'
           END AS reason
    FROM bound
"""

ACCEPTED_LINES = f"""
    SELECT file_name, line_no, created_at,
           TRY_CAST(IdCompany AS BIGINT) AS company_id, TRY_CAST(IdBranchCompany AS BIGINT) AS branch_id,
           TRY_CAST(IdWarehouse AS BIGINT) AS warehouse_id, TRY_CAST(IdProduct AS BIGINT) AS product_id,
           NameProduct AS product_name, TRY_CAST(Quantity AS DOUBLE) AS quantity,
           TRY_CAST(UnitPrice AS DECIMAL(18, 6)) AS unit_price
    FROM ({VALIDATED_LINES})
    WHERE reason IS NULL
"""

QUARANTINED_LINES = f"SELECT file_name, line_no, reason, raw_line FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"

"""DuckDB SQL for saved model checks, used as an independent reference implementation in tests."""

from shelfcast.plans.extraction_sql import SERIES_KEYS_SQL
from shelfcast.plans.preparation_sql import COMPLETE_ROWS, target_encoding_sql

MODEL_HEALTH = """
    SELECT model_id, company_id, basis, r2, gap,
           coalesce(gap > CAST(0.15 AS DOUBLE), false) AS overfit,
           coalesce(r2 < CAST(0.40 AS DOUBLE), false) AS low_quality
    FROM (
        SELECT model_id, company_id,
               CASE WHEN last_metrics.test_r2 IS NOT NULL THEN 'test'
                    WHEN last_metrics.r2 IS NOT NULL THEN 'legacy'
                    ELSE 'no_metrics'
               END AS basis,
               coalesce(last_metrics.test_r2, last_metrics.r2) AS chosen,
               last_metrics.train_r2 - last_metrics.test_r2 AS difference,
               CASE WHEN NOT isnan(chosen) THEN chosen END AS r2,
               CASE WHEN NOT isnan(difference) THEN difference END AS gap
        FROM saved_model
    )
"""

RETRAINING_VERDICTS = f"""
    WITH trading AS (
        SELECT company_id, max(created_at) AS last_sale_at
        FROM sale_header
        WHERE company_id IS NOT NULL AND status_id = 19 AND created_at >= TIMESTAMP '2023-01-01'
        GROUP BY company_id
    ),
    latest AS (
        SELECT * FROM saved_model JOIN ({MODEL_HEALTH}) USING (model_id, company_id)
        QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY saved_at DESC NULLS LAST, model_id DESC) = 1
    )
    SELECT company_id, last_sale_at, model_id, saved_at,
           CASE WHEN model_id IS NULL THEN 'no_model'
                WHEN has_encodings IS NOT TRUE THEN 'no_encodings'
                WHEN basis = 'no_metrics' THEN 'no_metrics'
                WHEN low_quality THEN 'low_quality'
                WHEN overfit THEN 'overfit'
                ELSE 'ok'
           END AS verdict
    FROM trading LEFT JOIN latest USING (company_id)
"""

REBUILT_ENCODINGS = f"""
    SELECT month_start, {SERIES_KEYS_SQL}, company_id_te, product_key_te, branch_id_te, warehouse_id_te, global_mean,
           'rebuilt' AS encodings_source
    FROM ({target_encoding_sql(COMPLETE_ROWS, COMPLETE_ROWS)})
    WHERE split = 'test'
"""

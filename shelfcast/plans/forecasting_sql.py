"""DuckDB SQL for the moving-average purchase list, used as an independent reference implementation in tests."""

from shelfcast.plans.preparation_sql import NEXT_MONTH_FEATURES

BASELINE_PURCHASE_LIST = f"""
    SELECT month_start AS date, product_id, product_name, warehouse_id,
           CAST(ceil(round_even((exp(coalesce(roll_6, 0)) - 1) * 100, 0) / 100) AS BIGINT) AS predicted_quantity
    FROM ({NEXT_MONTH_FEATURES})
    WHERE predicted_quantity > 0
"""

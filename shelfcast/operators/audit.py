"""Data quality checks on stored sales, and counts of the rows dropped before modelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, trim, when

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.rollup import (
    is_line_in_scope,
    monthly_rollup,
    with_series_month,
)
from shelfcast.schemas import SALE_LINE_SCHEMA, SERIES_MONTH_KEYS
from shelfcast.settings import SalesScope


def run_data_quality_checks(
    header: DataFrame, detail: DataFrame, scope: SalesScope
) -> DataFrame:
    """Return one row per check, with its checked and failing row counts.

    Lines are pre-aggregated per sale before joining to the headers, so neither a very large sale nor
    a large number of orphaned lines skews the join.
    """
    quantity = finite_or_null(col("quantity"))
    price = col("unit_price")
    line_checks = {
        "line_null_product": isnull("product_id"),
        "line_no_name": isnull("product_name") | (trim("product_name") == ""),
        "line_no_quantity": quantity.isNull(),
        "line_return": quantity < 0,
        "line_null_price": price.isNull(),
        "line_low_price": price <= lit(scope.price_floor),
    }
    header_checks = {
        "header_null_date": isnull("created_at"),
        "header_null_site": isnull("company_id")
        | isnull("branch_id")
        | isnull("warehouse_id"),
        "header_null_status": isnull("status_id"),
        "header_without_lines": isnull("lines"),
    }
    distinct_lines = detail.groupBy(*detail.drop("sale_detail_id").columns).agg(
        count("*").alias("lines")
    )
    line_totals = distinct_lines.agg(
        F.sum("lines").alias("lines"),
        *_count_failures(line_checks, "lines"),
        F.sum(col("lines") - 1).alias("line_repeated"),
    )
    lines_per_sale = detail.groupBy("sale_id").agg(count("*").alias("lines"))
    sales = header.withColumn("headers", lit(1)).join(lines_per_sale, "sale_id", "full")
    sale_totals = sales.agg(
        F.sum("lines").alias("lines"),
        F.sum("headers").alias("headers"),
        *_count_failures(header_checks, "headers"),
        *_count_failures({"line_without_header": isnull("headers")}, "lines"),
    )
    report = sale_totals.unpivot(
        ["lines", "headers"], None, "check_name", "failing_rows"
    ).unionByName(
        line_totals.unpivot("lines", None, "check_name", "failing_rows"),
        allowMissingColumns=True,
    )
    checked_count = when(
        col("check_name").isin(*header_checks), col("headers")
    ).otherwise(col("lines"))
    return report.select(
        "check_name", checked_count.alias("checked_rows"), "failing_rows"
    ).fillna(0)


def rollup_with_out_of_scope(lines: DataFrame, scope: SalesScope) -> DataFrame:
    """Roll up in-scope lines by month, and count out-of-scope lines in a single row with a null month."""
    is_in_scope = is_line_in_scope(scope)
    masked_lines = lines.select(
        *(when(is_in_scope, col(name)).alias(name) for name in SALE_LINE_SCHEMA.names)
    )
    return monthly_rollup(with_series_month(masked_lines), SERIES_MONTH_KEYS)


def _count_failures(checks: Mapping[str, Column], weight_column: str) -> list[Column]:
    return [
        F.sum(when(is_failure, col(weight_column))).alias(name)
        for name, is_failure in checks.items()
    ]

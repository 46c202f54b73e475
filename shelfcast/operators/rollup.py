"""Aggregate sale lines into the monthly extract: one row per series and month with sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    lit,
)

from shelfcast.functions.dates import date_literal, month_start
from shelfcast.functions.names import clean_name
from shelfcast.functions.numbers import finite_or_null, mean_price
from shelfcast.operators.joins import join_on_keys, restrict_to
from shelfcast.schemas import (
    COMPANY_PRODUCT_KEYS,
    PRICE,
    SERIES_MONTH_KEYS,
    SERIES_MONTH_ID_KEYS,
)
from shelfcast.settings import SalesScope
from shelfcast.sources.scratch import ObservedTable, stage


@dataclass(frozen=True)
class MonthlyExtract:
    """Monthly rows of eligible products, with the row count and latest month observed during filtering."""

    rows: DataFrame
    row_count: int
    latest_month: date | None


def join_sale_lines(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Join each line to its sale header for the date, site and status. Unmatched lines are dropped."""
    return detail.join(header, "sale_id")


def matches_company(scope: SalesScope) -> Column:
    """Return a predicate matching the scope's company, or any non-null company if none is set."""
    company_id = col("company_id")
    return (
        company_id.isNotNull()
        if scope.company_id is None
        else company_id == scope.company_id
    )


def is_sale_in_scope(scope: SalesScope) -> Column:
    """Return a predicate for sales whose company, status and date are in scope."""
    in_scope = matches_company(scope) & (
        col("created_at") >= date_literal(scope.history_start).cast("timestamp_ntz")
    )
    return (
        in_scope
        if scope.status_id is None
        else in_scope & (col("status_id") == scope.status_id)
    )


def is_line_in_scope(scope: SalesScope) -> Column:
    """Return a predicate for lines that count as demand. Uses only source columns to allow predicate pushdown."""
    return is_sale_in_scope(scope) & (
        col("unit_price") > lit(scope.price_floor).cast(PRICE)
    )


def join_sales_in_scope(
    header: DataFrame, detail: DataFrame, scope: SalesScope
) -> DataFrame:
    """Apply :func:`join_sale_lines` to in-scope sales. AQE picks the join strategy from their runtime size."""
    return join_sale_lines(header.where(is_sale_in_scope(scope)), detail)


def with_series_month(lines: DataFrame) -> DataFrame:
    """Add ``month_start`` and clean ``product_name``, preserving the original in ``raw_name``."""
    name = col("product_name")
    return lines.withColumns(
        {
            "month_start": month_start(col("created_at")),
            "raw_name": name,
            "product_name": clean_name(name),
        }
    )


def demand_lines(lines: DataFrame, scope: SalesScope) -> DataFrame:
    """Return in-scope lines with a non-null product id, ready to be grouped by series and month."""
    return with_series_month(
        lines.where(is_line_in_scope(scope) & col("product_id").isNotNull())
    )


def rollup_keys(scope: SalesScope) -> tuple[str, ...]:
    """Return the grouping keys of the monthly rollup."""
    return (
        (*SERIES_MONTH_ID_KEYS, "raw_name", "product_name")
        if scope.by_raw_name
        else SERIES_MONTH_KEYS
    )


def monthly_rollup(
    demand: DataFrame, keys: Sequence[str] = SERIES_MONTH_KEYS
) -> DataFrame:
    """Compute net ``quantity``, unweighted mean ``unit_price`` and ``line_count`` per series and month."""
    return demand.groupBy(*keys).agg(
        F.sum(finite_or_null(col("quantity"))).alias("quantity"),
        mean_price(col("unit_price")).alias("unit_price"),
        count("*").alias("line_count"),
    )


def count_months_sold(rollup: DataFrame, min_months: int) -> DataFrame:
    """Count distinct months with sales per company and product id, across product names and sites."""
    return (
        rollup.groupBy(*COMPANY_PRODUCT_KEYS)
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("rollup_rows"),
            count_distinct("month_start").alias("months_sold"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
        )
        .withColumn("eligible", col("months_sold") >= min_months)
    )


def filter_eligible_products(rollup: DataFrame, min_months: int) -> MonthlyExtract:
    """Filter to products sold in at least ``min_months`` months. Reads ``rollup`` twice.

    Uses a join to avoid skew: a window would put a best-seller's rows from all sites into one partition.
    """
    products = (
        count_months_sold(rollup, min_months)
        .where("eligible")
        .dropna(subset=COMPANY_PRODUCT_KEYS)
    )
    eligible = ObservedTable(
        products, rows=F.sum("rollup_rows"), latest=F.max("last_month")
    )
    filtered_rollup = restrict_to(
        rollup, stage(eligible.table.select(*COMPANY_PRODUCT_KEYS), "eligible")
    )
    return MonthlyExtract(filtered_rollup, eligible["rows"] or 0, eligible["latest"])


def with_qualifying_month(rollup: DataFrame, min_months: int) -> DataFrame:
    """Filter like :func:`filter_eligible_products` and add ``qualifying_month``, when the product became eligible."""
    # The collected set is bounded by the number of calendar months, not by the row count.
    months = array_sort(collect_set("month_start"))
    products = rollup.groupBy(*COMPANY_PRODUCT_KEYS).agg(
        get(months, min_months - 1).alias("qualifying_month")
    )
    return join_on_keys(
        rollup, stage(products.dropna(), "qualifying"), COMPANY_PRODUCT_KEYS
    )


def monthly_extract(lines: DataFrame, scope: SalesScope) -> MonthlyExtract:
    """Aggregate in-scope lines by month and filter to eligible products.

    The lines are read once; eligibility is computed from the much smaller rollup.
    """
    return _build_eligible_extract(stage(_rollup_demand(lines, scope), "rollup"), scope)


def build_monthly_extracts(
    versions: Sequence[DataFrame], scope: SalesScope
) -> list[MonthlyExtract]:
    """Build the :func:`monthly_extract` for each version of the sale lines.

    All versions are aggregated in one query, so Spark shuffles any shared table only once.
    """
    rollups = (
        _rollup_demand(lines, scope).withColumn("version", lit(version))
        for version, lines in enumerate(versions)
    )
    staged = stage(
        reduce(DataFrame.unionByName, rollups), "rollup", partition_by=["version"]
    )
    staged_rollups = (
        staged.where(col("version") == version).drop("version")
        for version in range(len(versions))
    )
    return [_build_eligible_extract(rollup, scope) for rollup in staged_rollups]


def _rollup_demand(lines: DataFrame, scope: SalesScope) -> DataFrame:
    return monthly_rollup(demand_lines(lines, scope), rollup_keys(scope))


def _build_eligible_extract(rollup: DataFrame, scope: SalesScope) -> MonthlyExtract:
    extract = filter_eligible_products(rollup, scope.min_months)
    return replace(extract, rows=extract.rows.drop("line_count"))

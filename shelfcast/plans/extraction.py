"""Jobs that aggregate the stored sales by month."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from shelfcast.operators.rollup import count_months_sold
from shelfcast.plans.history import load_demand_lines, load_monthly_extract
from shelfcast.schemas import SERIES_KEYS
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.tables import publish_table


def extract_monthly_sales(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return monthly quantity and mean price per eligible product, branch and warehouse, latest month first."""
    return load_monthly_extract(spark, data_dir, settings.scope).rows.orderBy(
        desc("month_start"), *SERIES_KEYS
    )


def extract_by_raw_name(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the monthly extract grouped by raw product name, for reconciliation with a database-side rollup."""
    return load_monthly_extract(
        spark, data_dir, replace(settings.scope, by_raw_name=True)
    ).rows


def extract_all_companies(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Write the monthly extract for all companies to one table partitioned by company, and return it.

    Range partitioning on the series key spreads large companies across tasks and keeps small ones in few files.
    """
    extract = load_monthly_extract(
        spark, data_dir, replace(settings.scope, company_id=None)
    )
    target = resolve_output_folder(spark, output_dir) / "monthly_extract"
    return publish_table(
        extract.rows.repartitionByRange(*SERIES_KEYS),
        target,
        partition_by=["company_id"],
    )


def eligible_products(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Count the months with sales for each product and flag whether it is eligible for forecasting."""
    demand_df = load_demand_lines(spark, data_dir, settings.scope).withColumn(
        "line_count", lit(1)
    )
    products_df = count_months_sold(demand_df, settings.scope.min_months).drop(
        "rollup_rows"
    )
    return (
        products_df
        if settings.scope.company_id is None
        else products_df.drop("company_id")
    )

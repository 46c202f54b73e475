"""Jobs that expose intermediate pipeline tables, for tracing an unexpected value to the step that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit

from shelfcast.functions.dates import date_literal
from shelfcast.operators.export_rollup import build_export_panel, parse_dates
from shelfcast.operators.horizon import is_recent
from shelfcast.operators.joins import restrict_to
from shelfcast.operators.rollup import count_months_sold
from shelfcast.plans.history import (
    SalesHistory,
    load_sale_lines,
    load_demand_lines,
    stored_lines,
    load_monthly_rollup,
)
from shelfcast.schemas import (
    COMPANY_PRODUCT_KEYS,
    MEASURES,
    SALE_LINE_SCHEMA,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
)
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import stage
from shelfcast.sources.tables import read_table

_LINE_COLUMNS = ("sale_detail_id", "sale_id", "status_id", *SALE_LINE_SCHEMA.names)


def joined_sale_lines(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return the stored sale lines that have a matching header, with its date, site and status."""
    return load_sale_lines(spark, data_dir).select(*_LINE_COLUMNS)


def scoped_sale_lines(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the sale lines that pass the company, status, price and date filters."""
    return stored_lines(spark, data_dir, settings.scope).select(*_LINE_COLUMNS)


def eligible_sale_lines(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the sale lines that feed the monthly extract, with the month and normalized name used to group them."""
    demand = load_demand_lines(spark, data_dir, settings.scope)
    lines = stage(
        demand.select("sale_detail_id", "sale_id", *SERIES_MONTH_KEYS, *MEASURES),
        "demand",
    )
    products = count_months_sold(
        lines.withColumn("line_count", lit(1)), settings.scope.min_months
    )
    return restrict_to(
        lines,
        stage(products.where("eligible").select(*COMPANY_PRODUCT_KEYS), "eligible"),
    )


def all_products_rollup(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the monthly rollup with line counts, including products that sell too rarely to be forecast."""
    return load_monthly_rollup(spark, data_dir, settings.scope)


def forecast_calendar(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each company's latest month in the extract, forecast month and start of the recency window."""
    last_month = F.max("month_start")
    return (
        SalesHistory.stored(spark, data_dir, settings)
        .panel.groupBy("company_id")
        .agg(
            last_month.alias("last_month"),
            add_months(last_month, 1).alias("forecast_month"),
            add_months(last_month, -settings.recency_months).alias("recent_from"),
        )
    )


def recent_monthly_sales(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return the monthly rows in the recency window that determines which series are forecast."""
    history = SalesHistory.stored(spark, data_dir, settings)
    latest_month = date_literal(history.latest_month)
    return history.panel.where(
        is_recent(col("month_start"), latest_month, settings.recency_months)
    )


def series_timelines(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Return each series' rows in chronological order, followed by a next-month placeholder if it is active."""
    history = SalesHistory.stored(spark, data_dir, settings)
    future = history.placeholders.drop("last_month").withColumn("is_future", lit(True))
    timelines = history.panel.withColumn("is_future", lit(False)).unionByName(
        future, allowMissingColumns=True
    )
    return timelines.repartition(*SERIES_KEYS).sortWithinPartitions(
        *SERIES_KEYS, "month_start"
    )


def dated_export_lines(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Return the export columns used by the backtest, with the parsed sale timestamp (null if unparseable)."""
    return parse_dates(read_table(spark, data_dir, "sales_export"))


def all_export_months(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Aggregate the export by month, site and product id, without applying the price floor."""
    return build_export_panel(
        read_table(spark, data_dir, "sales_export"), price_floor=None
    )

"""Data profiling jobs: data quality, coverage, drift and volume."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import date_literal
from shelfcast.operators import audit, monitoring, sketches
from shelfcast.operators.encoding import fit_encodings
from shelfcast.operators.features import add_row_features
from shelfcast.operators.rollup import filter_eligible_products
from shelfcast.plans.history import SalesHistory, load_sale_lines, stored_lines
from shelfcast.schemas import LABEL, MEASURES
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import stage
from shelfcast.sources.tables import read_sales, read_table


def audit_sales_source(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Count the data quality issues in the stored sales that silently drop or distort rows of the extract."""
    return audit.run_data_quality_checks(*read_sales(spark, data_dir), settings.scope)


def stage_row_counts(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Count the rows at each pipeline stage, from raw sale lines to training and forecast rows.

    The lines are joined once; downstream line counts are summed from their monthly rollup.
    """
    rollup = stage(
        audit.rollup_with_out_of_scope(
            load_sale_lines(spark, data_dir), settings.scope
        ),
        "rollup",
    )
    extract = filter_eligible_products(rollup, settings.scope.min_months)
    line_count = F.sum("line_count")
    train_count = F.sum("train_rows")
    test_count = F.sum("test_rows")
    in_scope_count = F.sum(when(isnotnull("month_start"), col("line_count")))
    count_dfs = [
        read_table(spark, data_dir, "sale_detail").agg(
            count("*").alias("detail_lines")
        ),
        rollup.agg(
            line_count.alias("joined_lines"), in_scope_count.alias("in_scope_lines")
        ),
        extract.rows.agg(
            line_count.alias("eligible_lines"), count("*").alias("monthly_rows")
        ),
        _build_series_profiles(SalesHistory.of_extract(extract, settings)).agg(
            (train_count + test_count).alias("complete_rows"),
            train_count.alias("train_rows"),
            test_count.alias("test_rows"),
            count_if("active").alias("forecast_rows"),
        ),
    ]
    stages = [name for df in count_dfs for name in df.columns]
    return reduce(
        DataFrame.unionByName,
        (df.unpivot([], df.columns, "stage", "rows") for df in count_dfs),
    ).select(
        "stage",
        array_position(lit(stages), col("stage")).cast("int").alias("stage_no"),
        zeroifnull("rows").alias("row_count"),
    )


def series_coverage(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Profile each series: date range, gaps, train and test row counts, and whether it is active or discontinued."""
    return _build_series_profiles(SalesHistory.stored(spark, data_dir, settings))


def encoding_coverage(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Measure how often test and next-month rows fall back to the global mean because of an unseen category."""
    history = SalesHistory.stored(spark, data_dir, settings)
    spec = settings.features
    populations = {
        "test": history.test,
        "next_month": add_row_features(history.placeholders, spec),
    }
    return monitoring.compute_fallback_rates(
        populations, fit_encodings(history.train, spec)
    )


def feature_drift(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Measure feature and label drift for each test month relative to the training period."""
    columns = [*settings.features.history_columns, "unit_price_log", LABEL]
    return monitoring.compute_monthly_drift(
        SalesHistory.stored(spark, data_dir, settings).complete_rows, columns
    )


def approx_monthly_assortment(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Estimate distinct sales, products and product-site pairs per company and month, to size forecast runs."""
    all_companies_scope = replace(settings.scope, company_id=None)
    return sketches.estimate_monthly_assortment(
        stored_lines(spark, data_dir, all_companies_scope)
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    percentiles: tuple[int, ...] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate quantiles of demand, price and history features for each split."""
    columns = [*MEASURES, *settings.features.history_columns]
    return sketches.estimate_quantiles_by_split(
        SalesHistory.stored(spark, data_dir, settings).complete_rows,
        columns,
        percentiles,
    )


def approx_frequent_products(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the most frequent products in each warehouse's sale lines, where forecast errors matter most."""
    return sketches.find_frequent_products(
        stored_lines(spark, data_dir, settings.scope), min_share
    )


def _build_series_profiles(history: SalesHistory) -> DataFrame:
    return monitoring.profile_series(
        history.features, date_literal(history.latest_month), history.settings
    )

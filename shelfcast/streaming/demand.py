"""Streaming jobs that incrementally update monthly demand, product eligibility and forecasts.

A change event can retract earlier data, which a streaming aggregation cannot express. These
jobs therefore apply each micro-batch to the same persisted ledger that the batch refresh uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from shelfcast.functions.dates import date_literal
from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import Forecaster
from shelfcast.operators.changes import extract_changed_lines
from shelfcast.operators.features import add_row_features
from shelfcast.operators.horizon import build_next_month_features
from shelfcast.plans.history import SalesHistory, stored_lines
from shelfcast.plans.ledger import DerivedTable, IncrementalExtract, IncrementalRollup
from shelfcast.schemas import (
    COMPANY_PRODUCT_KEYS,
    ISSUED_FORECAST_SCHEMA,
    SALE_CHANGE_SCHEMA,
    SERIES_KEYS,
)
from shelfcast.session import create_small_dataframe
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import Location, PathName
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.store import RowFilter, TableStore, all_rows, transaction
from shelfcast.streaming.feed import FileFeed, run_feed_stream

INITIAL_PRODUCTS_TABLE = "opening_products"
FORECAST_TABLE = DerivedTable("forecast", SERIES_KEYS)


def stream_monthly_rollup(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    feed: FileFeed | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Maintain monthly quantity and mean price from the change feed, retracting corrected or deleted sales."""
    job_dir = resolve_output_folder(spark, output_dir) / "live_rollup"
    ledger = IncrementalRollup(settings.scope)
    with transaction(job_dir) as tables:
        if not ledger.is_open(tables):
            ledger.open(
                tables,
                extract_changed_lines(
                    create_small_dataframe(spark, [], SALE_CHANGE_SCHEMA)
                ),
            )
    return ledger.rollup.read(
        run_feed_stream(spark, data_dir, "sale_change", feed, job_dir, ledger.update)
    )


def stream_eligible_products(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    feed: FileFeed | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Track which products have gained or lost forecast eligibility since the initial sales snapshot."""
    job_dir = resolve_output_folder(spark, output_dir) / "live_eligibility"
    scope = settings.scope
    ledger = IncrementalExtract(scope, grain=("month_start", *COMPANY_PRODUCT_KEYS))
    with transaction(job_dir) as tables:
        if not ledger.is_open(tables):
            ledger.open(tables, stored_lines(spark, data_dir, settings.scope))
            tables.replace(INITIAL_PRODUCTS_TABLE, ledger.products.read(tables))
    snapshot = run_feed_stream(
        spark, data_dir, "sale_change", feed, job_dir, ledger.update
    )
    eligibility_df = compute_eligibility_changes(
        snapshot.read(INITIAL_PRODUCTS_TABLE),
        ledger.products.read(snapshot),
        scope.min_months,
    )
    return (
        eligibility_df
        if scope.company_id is None
        else eligibility_df.drop("company_id")
    )


def stream_forecast_refresh(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    feed: FileFeed | None = None,
    output_dir: PathName | None = None,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Refresh next month's forecast with the saved model as sale changes arrive.

    If no saved model exists, one is first trained on the stored sales. The stream never retrains it.
    """
    job_dir = resolve_output_folder(spark, output_dir) / "live_forecast"
    ledger = IncrementalExtract(settings.scope)
    model_store = ModelStore(
        job_dir / "model" if model_dir is None else Location(spark, model_dir)
    )
    with transaction(job_dir) as tables:
        if not ledger.is_open(tables):
            ledger.open(tables, stored_lines(spark, data_dir, settings.scope))
        history = SalesHistory(ledger.extract(tables), settings)
        history.latest_month = ledger.latest_month(tables)
        if not model_store.exists():
            history.fit_and_save(model_store)
        live_forecast = IncrementalForecast(
            ledger, history.adopt(model_store.load()), settings.recency_months
        )
        # The saved model may have been replaced since the last run, so rescore every series at startup.
        live_forecast.open(tables, history)
    return FORECAST_TABLE.read(
        run_feed_stream(
            spark, data_dir, "sale_change", feed, job_dir, live_forecast.update
        )
    )


@dataclass(frozen=True)
class IncrementalForecast:
    """Keeps the forecast table in sync with a ledger."""

    ledger: IncrementalExtract
    model: Forecaster
    recency_months: int

    def open(self, tables: TableStore, history: SalesHistory) -> None:
        """Score every series in the ledger's ``history``, reusing its features if a model was trained on it."""
        FORECAST_TABLE.replace(tables, self._issued(history.upcoming))
        tables.notes["latest_month"] = str(history.latest_month)

    def update(self, tables: TableStore, changes: DataFrame) -> None:
        self.score(tables, self.ledger.update(tables, changes))

    def score(self, tables: TableStore, affected_keys: DataFrame | None) -> None:
        """Rescore the series in ``affected_keys``, or all series if it is ``None`` or the forecast month changed."""
        latest_month = self.ledger.latest_month(tables)
        spec = self.model.spec

        def compute_forecast(row_filter: RowFilter) -> DataFrame:
            history_df = add_row_features(self.ledger.extract(tables, row_filter), spec)
            return self._issued(
                build_next_month_features(
                    history_df, spec, date_literal(latest_month), self.recency_months
                )
            )

        if affected_keys is None or tables.notes["latest_month"] != str(latest_month):
            FORECAST_TABLE.replace(tables, compute_forecast(all_rows))
        else:
            FORECAST_TABLE.refresh(tables, affected_keys, compute_forecast)
        tables.notes["latest_month"] = str(latest_month)

    def _issued(self, features_df: DataFrame) -> DataFrame:
        return self.model.forecast(features_df).select(*ISSUED_FORECAST_SCHEMA.names)


def compute_eligibility_changes(
    before: DataFrame, after: DataFrame, min_months: int
) -> DataFrame:
    """Compare each product's months with sales across two snapshots and classify its eligibility change."""
    combined_df = before.withColumnRenamed("months_sold", "months_before").unionByName(
        after.withColumnRenamed("months_sold", "months_after"), allowMissingColumns=True
    )
    month_counts = (
        zeroifnull(F.max(name)).alias(name)
        for name in ("months_before", "months_after")
    )
    was_eligible = col("months_before") >= min_months
    is_eligible = col("months_after") >= min_months
    status = (
        when(was_eligible & is_eligible, "kept")
        .when(is_eligible, "gained")
        .when(was_eligible, "lost")
        .otherwise("none")
    )
    return (
        combined_df.groupBy(*COMPANY_PRODUCT_KEYS)
        .agg(*month_counts)
        .withColumn("eligibility", status)
    )

"""Backfill the forecasts that the monthly job would have issued in past months."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.dates import date_literal, month_range
from shelfcast.model.bundle import ModelStore
from shelfcast.operators.features import add_row_features
from shelfcast.operators.horizon import build_features_as_of, latest_month
from shelfcast.operators.purchasing import order_outcomes
from shelfcast.operators.rollup import with_qualifying_month
from shelfcast.plans.history import TrainingHistory, load_monthly_rollup
from shelfcast.schemas import ISSUED_FORECAST_SCHEMA
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import Location, PathName, put_in_place
from shelfcast.sources.scratch import resolve_output_folder, stage

logger = logging.getLogger(__name__)


def forecast_backfill(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
    redo: Collection[date] = (),
) -> DataFrame:
    """Backfill point-in-time forecasts for every month since the split date, each using only earlier sales.

    The output table is partitioned by ``date``. Each run writes the missing partitions and overwrites
    those in ``redo``, always using the model saved by the first run. The sale lines are aggregated
    once and each series is sorted once, regardless of how many months are backfilled.
    """
    rollup = stage(load_monthly_rollup(spark, data_dir, settings.scope), "rollup")
    return _backfill(rollup, settings, resolve_output_folder(spark, output_dir), redo)[
        0
    ]


def purchase_list_scorecard(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Compare the purchase list's overstock and shortage units with the fallback's, per past month and warehouse.

    Uses the forecasts from :func:`forecast_backfill`, reusing any months already in ``output_dir``.
    """
    rollup = stage(load_monthly_rollup(spark, data_dir, settings.scope), "rollup")
    forecasts, months = _backfill(
        rollup, settings, resolve_output_folder(spark, output_dir), redo=()
    )
    return order_outcomes(
        forecasts,
        rollup.where(
            col("month_start").isin([date_literal(month) for month in months])
        ),
    )


def _backfill(
    rollup: DataFrame, settings: Settings, folder: Location, redo: Collection[date]
) -> tuple[DataFrame, list[date]]:
    """Backfill the forecast history table and return it with the months it covers."""
    table_dir = folder / "forecast_history"
    model_store = ModelStore(folder / "backfill_model")
    spec = settings.features
    panel = with_qualifying_month(rollup, settings.scope.min_months)

    cutoff = date_literal(settings.split_date)
    history = TrainingHistory(
        panel.where((col("month_start") < cutoff) & (col("qualifying_month") < cutoff)),
        settings,
    )
    model = history.adopt(model_store.find() or history.fit_and_save(model_store))

    existing_partitions = set(table_dir.make_folder().children())
    all_months = month_range(settings.split_date, latest_month(panel))
    pending_months = [
        month
        for month in all_months
        if month in redo or _partition_name(month) not in existing_partitions
    ]
    logger.info("Backfilling %d of %d months", len(pending_months), len(all_months))
    if pending_months:
        features = build_features_as_of(
            add_row_features(panel, spec), spec, pending_months, settings.recency_months
        )
        forecasts = model.forecast(
            features.where(col("qualifying_month") < col("month_start"))
        )
        _write_month_partitions(
            forecasts.select(*ISSUED_FORECAST_SCHEMA.names), pending_months, table_dir
        )
    return (
        folder.spark.read.schema(ISSUED_FORECAST_SCHEMA)
        .parquet(str(table_dir))
        .select(*ISSUED_FORECAST_SCHEMA.names),
        all_months,
    )


def _write_month_partitions(
    forecasts: DataFrame, months: Sequence[date], table_dir: Location
) -> None:
    """Stage all months in one write, then move each partition into the table. Empty months get an empty directory."""
    with table_dir.parent.temporary_child("_incoming") as temp_dir:
        staging_dir = temp_dir / "months"
        forecasts.write.parquet(str(staging_dir), partitionBy="date")
        for month in months:
            put_in_place(
                (staging_dir / _partition_name(month)).make_folder(),
                table_dir / _partition_name(month),
            )


def _partition_name(month: date) -> str:
    return f"date={month.isoformat()}"

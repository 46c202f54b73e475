"""Batch scoring and reporting jobs that use a saved model without retraining."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from shelfcast.functions.numbers import to_units
from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import AccuracyMetrics
from shelfcast.operators.accuracy import BASELINE_FEATURE
from shelfcast.operators.features import TEST
from shelfcast.operators.joins import join_on_keys
from shelfcast.operators.purchasing import in_list_order, order_totals, purchase_rows
from shelfcast.plans.evaluation import (
    compare_with_actuals,
    build_product_report,
    write_validation,
)
from shelfcast.plans.forecasting import compute_prediction_intervals, recursive_forecast
from shelfcast.plans.history import SalesHistory, lines_after_changes
from shelfcast.schemas import LABEL, PREDICTION, SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.session import side_by_side
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.csv_files import PURCHASE_LIST
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder, stage
from shelfcast.sources.tables import publish_table


def saved_model_reports(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Publish the purchase list and six reports from one saved model, and return a per-series overview.

    All outputs share one extraction and one scoring pass over the test period. If given, ``model_dir`` must
    contain a model. If omitted, a model is first tuned and saved to a new folder.
    """
    history = SalesHistory.stored(spark, data_dir, settings)
    model_store = ModelStore(resolve_output_folder(spark, model_dir))
    if model_dir is None:
        history.tune_and_save(model_store)
    model = history.adopt(model_store.load())
    folder = resolve_output_folder(spark, output_dir)
    forecast = stage(history.forecast(lambda: model), "forecast")
    PURCHASE_LIST.publish(
        in_list_order(purchase_rows(forecast, settings.missing_name)),
        folder / "purchase_list",
    )
    scored = stage(
        model.score(history.test).select(
            *SERIES_MONTH_KEYS, LABEL, BASELINE_FEATURE, PREDICTION
        ),
        "scored",
    )
    builders = {
        "purchase_totals": lambda: order_totals(forecast),
        "forecast_intervals": lambda: compute_prediction_intervals(scored, forecast),
        "forecast_next_quarter": lambda: recursive_forecast(history, model),
        "forecast_vs_realized": lambda: compare_with_actuals(
            history, forecast, data_dir
        ),
        "validation_report": lambda: write_validation(
            scored, model.spec, folder / "validation_report"
        ),
        "error_by_product": lambda: build_product_report(scored),
    }
    # Build all reports before overwriting any, so a missing input leaves the existing reports intact.
    reports = dict(
        zip(
            builders,
            side_by_side(spark, operator.call, builders.values(), len(builders)),
        )
    )
    tables = side_by_side(
        spark,
        lambda name: publish_table(reports[name], folder / "reports" / name),
        reports,
        len(reports),
    )
    published = dict(zip(reports, tables))
    return _build_overview(
        published,
        PURCHASE_LIST.read_back(folder / "purchase_list"),
        settings.missing_name,
    )


def saved_model_test_rows(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Encode and score the test period of the current sales with a saved model, adding each row's error in units.

    Accuracy metrics for these rows are logged. If given, ``model_dir`` must contain a model. If omitted,
    a model is first fitted on the stored sales and saved to a new folder.
    """
    model_store = ModelStore(resolve_output_folder(spark, model_dir))
    if model_dir is None:
        stored, current = SalesHistory.stored_and_current(spark, data_dir, settings)
        stored.fit_and_save(model_store)
        saved_model = model_store.load()
    else:
        saved_model = model_store.load()
        current = SalesHistory.of_lines(
            lines_after_changes(spark, data_dir, settings.scope), settings
        )
    scored = stage(
        current.adopt(saved_model).score(
            current.complete_rows.where(col("split") == TEST)
        ),
        "scored",
    )
    AccuracyMetrics.of(scored)
    return scored.drop("split").withColumn(
        "error", col("quantity") - to_units(PREDICTION)
    )


def _build_overview(
    reports: Mapping[str, DataFrame], purchases: DataFrame, missing_name: str
) -> DataFrame:
    """Join the purchase list and report metrics into one row per forecast series."""
    order_keys = ("warehouse_id", "product_id", "product_name")
    normalized = purchases.withColumn(
        "product_name", nullif("product_name", lit(missing_name))
    )
    sources = [
        (
            reports["forecast_next_quarter"].where(col("horizon") == 1),
            SERIES_KEYS,
            ["predicted_quantity"],
        ),
        (reports["forecast_vs_realized"], SERIES_KEYS, ["actual_quantity", "error"]),
        (reports["purchase_totals"], order_keys, ["order_quantity"]),
        (
            normalized.groupBy(*order_keys).agg(
                F.sum("predicted_quantity").alias("listed_quantity")
            ),
            order_keys,
            ["listed_quantity"],
        ),
        (
            reports["validation_report"]
            .groupBy(*SERIES_KEYS)
            .agg(count("*").alias("test_rows")),
            SERIES_KEYS,
            ["test_rows"],
        ),
        (
            reports["error_by_product"].withColumnRenamed("mae", "product_mae"),
            ["product_id"],
            ["product_mae"],
        ),
    ]
    overview = reports["forecast_intervals"].select(
        "date", *SERIES_KEYS, PREDICTION, "low_quantity", "high_quantity"
    )
    for table, join_keys, metric_columns in sources:
        overview = join_on_keys(
            overview, table.select(*join_keys, *metric_columns), join_keys, "left"
        )
    return overview.fillna(0, ["listed_quantity", "test_rows"])

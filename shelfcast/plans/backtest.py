"""Backtest jobs for offline analysis of the flat sales export. Predictions cover historical months only."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfcast.functions.numbers import to_units
from shelfcast.model.forecaster import AccuracyMetrics, tune_forecaster
from shelfcast.operators import accuracy
from shelfcast.operators.export_rollup import compare_price_floors, build_export_panel
from shelfcast.operators.features import TEST, add_calendar
from shelfcast.operators.folds import time_order_columns
from shelfcast.plans.history import SalesHistory
from shelfcast.plans.ingestion import load_export, set_aside_undated
from shelfcast.plans.preparation import encode_examples
from shelfcast.schemas import LABEL, PREDICTION, SERIES_ID_KEYS, SERIES_MONTH_ID_KEYS
from shelfcast.settings import BACKTEST, Settings
from shelfcast.sources.csv_files import COMPARISON_REPORT
from shelfcast.sources.files import Location, PathName
from shelfcast.sources.scratch import resolve_output_folder, stage
from shelfcast.sources.tables import read_table


def comparison_report(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = BACKTEST,
    output_dir: PathName | None = None,
    export_csv: PathName | None = None,
) -> DataFrame:
    """Run the full backtest: tune a model and write actual vs. predicted demand with purchase suggestions.

    Reads the CSV file or directory ``export_csv`` if given, otherwise the export table in ``data_dir``.
    """
    folder = resolve_output_folder(spark, output_dir)
    if export_csv is None:
        export = read_table(spark, data_dir, "sales_export")
        set_aside_undated(export, folder)
    else:
        export = load_export(Location(spark, export_csv), folder)
    history = SalesHistory(
        build_export_panel(export, settings.scope.price_floor), settings
    )
    model, _ = tune_forecaster(history.train, settings)
    scored = stage(
        model.score(history.examples).select(
            *SERIES_MONTH_ID_KEYS, "split", LABEL, PREDICTION
        ),
        "scored",
    )
    model = model.with_metrics(AccuracyMetrics.of(scored))
    report = accuracy.comparison_rows(
        scored.where(col("split") == TEST), SERIES_ID_KEYS
    )
    COMPARISON_REPORT.publish(report, folder / "comparison_report")
    (folder / "runs").add_json(
        "backtest", {"learner": asdict(model.learner), "metrics": model.metrics}
    )
    return report


def export_monthly_panel(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = BACKTEST,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Aggregate the flat export by month, site and product id, applying the price floor to the monthly mean."""
    export = read_table(spark, data_dir, "sales_export")
    set_aside_undated(export, resolve_output_folder(spark, output_dir))
    return add_calendar(build_export_panel(export, settings.scope.price_floor))


def preview_export_panel(
    spark: SparkSession, data_dir: PathName, *, rows: int = 5
) -> DataFrame:
    """Return the export's first monthly rows, without the price floor, as a quick check before a long backtest."""
    panel = build_export_panel(
        read_table(spark, data_dir, "sales_export"), price_floor=None
    )
    return (
        add_calendar(panel)
        .orderBy(*time_order_columns(panel, BACKTEST.features))
        .limit(rows)
    )


def price_floor_comparison(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = BACKTEST
) -> DataFrame:
    """Return the months where the per-line (production) and monthly-mean (backtest) price floors disagree."""
    return compare_price_floors(
        read_table(spark, data_dir, "sales_export"), settings.scope.price_floor
    )


def export_model_input(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = BACKTEST
) -> DataFrame:
    """Return the backtest features and label, with products keyed by id only."""
    return encode_examples(_load_export_history(spark, data_dir, settings))


def grid_search_r2(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = BACKTEST,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Return R2 for each backtest candidate and time-ordered fold, flagging the best candidate."""
    return _load_export_history(spark, data_dir, settings).search("r2", model_dir)


def backtest_metrics(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = BACKTEST
) -> DataFrame:
    """Return the backtest model's train and test accuracy metrics, computed on unit quantities."""
    history = _load_export_history(spark, data_dir, settings)
    return accuracy.split_metrics(history.fit().score(history.examples))


def feature_importance(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = BACKTEST
) -> DataFrame:
    """Rank features by their share of the backtest model's gain."""
    return _load_export_history(spark, data_dir, settings).fit().importances(spark)


def top_error_products(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = BACKTEST,
    products: int = 10,
) -> DataFrame:
    """Return the products with the highest backtest error."""
    history = _load_export_history(spark, data_dir, settings)
    errors = accuracy.product_errors(history.fit().score(history.test))
    error_summary = errors.select(
        "product_id", "test_rows", "mean_actual", "mean_predicted", "mae"
    )
    return accuracy.rank_worst_products(error_summary, products)


def actual_vs_predicted(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = BACKTEST
) -> DataFrame:
    """Return the points of the actual vs. predicted demand plot, with the endpoints of its identity line."""
    history = _load_export_history(spark, data_dir, settings)
    actual = to_units(LABEL)
    line_bounds = history.test.agg(
        struct(F.min(actual).alias("line_min"), F.max(actual).alias("line_max"))
    ).scalar()
    points = accuracy.with_unit_columns(history.fit().score(history.test)).withColumn(
        "line", line_bounds
    )
    return points.select(*SERIES_MONTH_ID_KEYS, "actual", "predicted", "line.*")


def _load_export_history(
    spark: SparkSession, data_dir: PathName, settings: Settings
) -> SalesHistory:
    return SalesHistory(
        build_export_panel(
            read_table(spark, data_dir, "sales_export"), settings.scope.price_floor
        ),
        settings,
    )

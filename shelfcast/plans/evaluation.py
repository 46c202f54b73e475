"""Jobs that evaluate the accuracy of the production model.

If ``model_dir`` is given, a report evaluates the model saved there; otherwise it fits a new model.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, count_if

from shelfcast.functions.dates import date_literal, month_range, shift_month
from shelfcast.model.forecaster import fit_forecaster
from shelfcast.model.review import gate_table, review_fresh
from shelfcast.operators import accuracy
from shelfcast.operators.quality import is_low_quality
from shelfcast.operators.rollup import demand_lines
from shelfcast.plans.history import SalesHistory, TrainingHistory, lines_after_changes
from shelfcast.session import side_by_side, create_small_dataframe
from shelfcast.settings import PRODUCTION, FeatureSpec, Settings
from shelfcast.sources.csv_files import VALIDATION_REPORT
from shelfcast.sources.files import Location, PathName
from shelfcast.sources.scratch import ObservedTable, resolve_output_folder, stage


def validation_report(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Return actual and predicted units for every test row, and write them to CSV for review."""
    history = SalesHistory.stored(spark, data_dir, settings)
    target = resolve_output_folder(spark, output_dir) / "validation_report"
    model = history.model(model_dir)
    return write_validation(model.score(history.test), model.spec, target)


def write_validation(
    scored_test_df: DataFrame, spec: FeatureSpec, target: Location
) -> DataFrame:
    """Materialize the scored test rows once, then publish and return them. Skip publishing if there are none."""
    observed = ObservedTable(
        accuracy.validation_rows(scored_test_df, spec.series_columns), rows=count("*")
    )
    validation_df = stage(observed.table, "validation")
    if observed["rows"]:
        VALIDATION_REPORT.publish(validation_df, target)
    return validation_df


def holdout_evaluate(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Evaluate a saved model on the test period using its saved encodings, without retraining.

    If given, ``model_dir`` must contain a model. If omitted, a model is first fitted and saved to a new directory.
    """
    history = TrainingHistory.stored(spark, data_dir, settings)
    model = history.saved_model(model_dir)
    scored_df = accuracy.with_unit_columns(
        model.score_encoded(
            model.encodings.apply(history.test, flag_unseen="product_key")
        )
    )
    metrics_df = accuracy.regression_metrics(
        scored_df, [], count_if("unseen").alias("unseen_product_rows")
    )
    return metrics_df.select(
        "n", "unseen_product_rows", "actual_variance", "mae", "rmse", "r2"
    )


def quality_gate(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Fit a model and warn if it overfits or has a low R2 on the test period."""
    history = SalesHistory.stored(spark, data_dir, settings)
    metrics = history.fit().measure(history.examples)
    review_fresh(spark, metrics, settings.quality)
    return gate_table(spark, metrics, settings.quality)


def error_by_product(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Return test error and bias per product, and whether the model beats the moving-average baseline."""
    history = SalesHistory.stored(spark, data_dir, settings)
    return build_product_report(history.model(model_dir).score(history.test))


def build_product_report(scored_test_df: DataFrame) -> DataFrame:
    errors_df = accuracy.product_errors(scored_test_df)
    return errors_df.select(
        "product_id",
        "test_rows",
        "mean_actual",
        "baseline_mae",
        "mae",
        "bias",
        "beats_baseline",
    )


def baseline_accuracy(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Compute accuracy metrics for the lag-1 and moving-average baselines that a model should outperform."""
    methods = [
        name
        for name in settings.features.history_columns
        if name == "lag_1" or name.startswith("roll_")
    ]
    metrics_df = accuracy.baseline_metrics(
        SalesHistory.stored(spark, data_dir, settings).complete_rows, methods
    )
    low_quality = is_low_quality(col("r2"), settings.quality)
    return metrics_df.select(
        "method",
        "split",
        "n",
        "bias",
        "mae",
        "rmse",
        "r2",
        low_quality.alias("low_quality"),
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    step_months: int = 3,
) -> DataFrame:
    """Backtest by advancing the split date and retraining at each origin, to check accuracy over time.

    Features are built once. Encodings and trees are refitted per origin, using only rows before that origin.
    """
    examples_df = SalesHistory.stored(spark, data_dir, settings).examples
    month_col = col("month_start")
    months = {
        row.month_start for row in examples_df.select(month_col).distinct().collect()
    }
    origins = [
        origin
        for origin in month_range(
            settings.split_date, max(months, default=None), step_months
        )
        if origin > min(months)
        and any(shift_month(origin, offset) in months for offset in range(step_months))
    ]
    concurrent_fits = min(len(origins), settings.parallel_fits)

    def evaluate_origin(origin: date) -> tuple:
        test_start = date_literal(origin)
        model = fit_forecaster(
            examples_df.where(month_col < test_start),
            replace(settings, split_date=origin),
            concurrent_fits,
        )
        test_df = examples_df.where(
            (month_col >= test_start)
            & (month_col < add_months(test_start, step_months))
        )
        metrics = accuracy.regression_metrics(
            accuracy.with_unit_columns(model.score(test_df)),
            [],
            accuracy.baseline_mae(),
        ).first()
        return (
            origin,
            model.train_rows,
            metrics.n,
            model.encodings.global_mean,
            metrics.baseline_mae,
            metrics.mae,
            metrics.rmse,
        )

    return create_small_dataframe(
        spark,
        side_by_side(spark, evaluate_origin, origins, settings.parallel_fits),
        "origin date, train_rows bigint, test_rows bigint, global_mean double, "
        "baseline_mae double, mae double, rmse double",
    )


def forecast_vs_realized(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    model_dir: PathName | None = None,
) -> DataFrame:
    """Compare the forecast from the stored sales with that month's actuals after applying the change feed."""
    history = SalesHistory.stored(spark, data_dir, settings)
    return compare_with_actuals(
        history, history.forecast(lambda: history.model(model_dir)), data_dir
    )


def compare_with_actuals(
    history: SalesHistory, forecast_df: DataFrame, data_dir: PathName
) -> DataFrame:
    """Compare next month's forecast with that month's sales after applying the change feed in ``data_dir``."""
    forecast_month = history.latest_month and shift_month(history.latest_month, 1)
    scope = replace(history.settings.scope, history_start=forecast_month or date.max)
    demand_df = demand_lines(
        lines_after_changes(forecast_df.sparkSession, data_dir, scope), scope
    )
    actuals_df = demand_df.where(col("month_start") == date_literal(forecast_month))
    return accuracy.reconcile_forecast(forecast_df, actuals_df).select(
        date_literal(forecast_month).alias("date"), "*"
    )

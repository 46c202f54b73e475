"""Forecast errors, measured in units rather than on the model's log scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from shelfcast.functions.numbers import finite_or_null, round_hundredths, to_units
from shelfcast.schemas import LABEL, PREDICTION, SERIES_KEYS

# Errors below this are floating-point noise from the log transform round trip and count as zero.
ZERO_TOLERANCE = 1e-9

# The moving-average baseline that a trained model must outperform.
BASELINE_FEATURE = "roll_6"


def with_unit_columns(scored_df: DataFrame) -> DataFrame:
    """Add ``actual`` and ``predicted`` in units, without rounding or clipping."""
    return scored_df.withColumns(
        {"actual": to_units(LABEL), "predicted": to_units(PREDICTION)}
    )


def baseline_mae() -> Column:
    """Return an aggregate expression for the mean absolute error of the moving-average baseline."""
    return avg(F.abs(col("actual") - to_units(BASELINE_FEATURE))).alias("baseline_mae")


def exact_variance(column: str) -> Column:
    """Return an aggregate expression for the population variance.

    Constant values are special-cased to 0 because merging partial aggregates introduces floating-point error.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(var_pop(column))


def regression_metrics(
    predictions: DataFrame, group_keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Evaluate ``predicted`` against ``actual`` per group, computing ``extra_aggregates`` in the same aggregation.

    R2 is null for groups with fewer than two rows. With constant actuals it is 1 for a perfect fit and 0 otherwise.
    """
    error = col("actual") - col("predicted")
    rmse = col("rmse")
    variance = col("actual_variance")
    r2 = (
        when(col("n") < 2, None)
        .when(variance > 0, 1 - rmse * rmse / variance)
        .otherwise((rmse < ZERO_TOLERANCE).cast("double"))
    )
    return (
        predictions.groupBy(*group_keys)
        .agg(
            count("*").alias("n"),
            avg("actual").alias("mean_actual"),
            avg("predicted").alias("mean_predicted"),
            exact_variance("actual").alias("actual_variance"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            *extra_aggregates,
        )
        .where(col("n") > 0)
        .withColumn("r2", r2)
    )


def split_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row of regression metrics per non-empty split."""
    return regression_metrics(with_unit_columns(scored_df), ["split"]).select(
        "split", "n", "actual_variance", "mae", "rmse", "r2"
    )


def product_errors(scored_df: DataFrame) -> DataFrame:
    """Compute metrics per product id across names and sites, and compare MAE with the moving-average baseline."""
    metrics = regression_metrics(
        with_unit_columns(scored_df), ["product_id"], baseline_mae()
    ).withColumnRenamed("n", "test_rows")
    return metrics.withColumn("beats_baseline", col("mae") < col("baseline_mae"))


def rank_worst_products(metrics: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products with the highest ``mae`` and their ``error_rank``; ties go to the lower id."""
    worst_products = metrics.orderBy(desc("mae"), "product_id").limit(top_n)
    sortable_row = struct(
        (-col("mae")).alias("_order"), "product_id", *metrics.drop("product_id").columns
    )
    ranked_df = worst_products.select(
        posexplode(array_sort(collect_list(sortable_row)))
    )
    return ranked_df.select((col("pos") + 1).alias("error_rank"), "col.*").drop(
        "_order"
    )


def baseline_metrics(df: DataFrame, baseline_columns: Sequence[str]) -> DataFrame:
    """Compute metrics per split, using each history feature in ``baseline_columns`` as the forecast."""
    forecasts = df.unpivot(
        ["split", "quantity"], list(baseline_columns), "method", PREDICTION
    )
    predictions = forecasts.withColumns(
        {"actual": col("quantity"), "predicted": to_units(PREDICTION)}
    )
    return regression_metrics(predictions, ["method", "split"])


def validation_rows(scored_df: DataFrame, series_columns: Sequence[str]) -> DataFrame:
    """Return actual and predicted units rounded to two decimals, and the difference of the rounded values."""
    actual = round_hundredths(to_units(LABEL))
    predicted = round_hundredths(to_units(PREDICTION))
    return scored_df.select(
        col("month_start").alias("date"),
        *series_columns,
        actual.alias("actual_quantity"),
        predicted.alias("predicted_quantity"),
        (actual - predicted).alias("error"),
    )


def comparison_rows(scored_df: DataFrame, series_columns: Sequence[str]) -> DataFrame:
    """Return unrounded actual and predicted units, their difference, and the ceiling of the prediction."""
    difference = col("actual") - col("predicted")
    return with_unit_columns(scored_df).select(
        col("month_start").alias("date"),
        *series_columns,
        "actual",
        "predicted",
        difference.alias("difference"),
        F.abs(difference).alias("abs_error"),
        ceil("predicted").alias("purchase_suggestion"),
    )


def reconcile_forecast(forecast: DataFrame, actual_lines: DataFrame) -> DataFrame:
    """Compare a month's forecast with actual demand, including series present in only one input.

    A single aggregation over the union replaces a roll-up and a null-safe full outer join.
    """
    combined_df = forecast.select(*SERIES_KEYS, "predicted_quantity").unionByName(
        actual_lines.select(*SERIES_KEYS, "quantity", lit(True).alias("_sold")),
        allowMissingColumns=True,
    )
    has_no_sales = count("_sold") == 0
    has_no_forecast = count("predicted_quantity") == 0
    outcome = (
        when(has_no_sales, "unsold")
        .when(has_no_forecast, "unforecast")
        .otherwise("matched")
    )
    return (
        combined_df.groupBy(*SERIES_KEYS)
        .agg(
            outcome.alias("outcome"),
            zeroifnull(F.sum(finite_or_null(col("quantity")))).alias("actual_quantity"),
            zeroifnull(F.sum("predicted_quantity")).alias("predicted_quantity"),
        )
        .withColumn("error", col("actual_quantity") - col("predicted_quantity"))
    )

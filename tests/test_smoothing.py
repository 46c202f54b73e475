"""Tests for seasonal exponential smoothing: calculations, accuracy and the published purchase list."""

from datetime import date

import numpy as np
import pytest

from shelfcast.operators.smoothing import (
    compute_seasonal_effects,
    with_smoothed_prediction,
)
from shelfcast.plans.smoothing import smoothed_accuracy, smoothed_forecast
from shelfcast.session import create_small_dataframe
from shelfcast.settings import FeatureSpec
from tests.support import read_csv_folder, values

SPEC = FeatureSpec(by_name=False, smoothing=2)


def make_single_product_df(spark, labels_by_branch):
    rows = [
        (branch, date(2024, month, 1), month, label)
        for branch, labels in labels_by_branch.items()
        for month, label in enumerate(labels, start=1)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "branch_id bigint, month_start date, month int, quantity_log double",
    )
    return df.selectExpr("*", "1L company_id", "1L product_id", "1L warehouse_id")


def test_seasonal_effects_pool_branches_with_shrinkage_regardless_of_level(spark):
    effects = compute_seasonal_effects(
        make_single_product_df(spark, {1: [1.0, 3.0], 2: [5.0, 11.0]}), SPEC
    )
    assert values(effects, "month", "season") == [(1, -1.0), (2, 1.0)]


def test_level_uses_only_prior_labels_with_exponential_decay(spark):
    df = make_single_product_df(spark, {1: [5.0, None, 10.0, 99.0]})
    smoothed = with_smoothed_prediction(
        df, compute_seasonal_effects(df.limit(0), SPEC), SPEC, half_life=1
    )
    assert values(smoothed, "month", "prediction_log") == [
        (1, None),
        (2, 5.0),
        (3, 5.0),
        (4, 9.0),
    ]


def test_smoothing_beats_moving_average_on_test_period(spark, larger_sample_shop):
    metrics = smoothed_accuracy(spark, larger_sample_shop).toPandas()
    assert np.average(metrics.mae, weights=metrics.n) < np.average(
        metrics.moving_average_mae, weights=metrics.n
    )


def test_purchase_list_matches_positive_forecast_quantities(
    spark, seasonal_shop, tmp_path
):
    predicted_units = values(
        smoothed_forecast(spark, seasonal_shop, output_dir=tmp_path),
        "predicted_quantity",
    )
    _, csv_rows = read_csv_folder(tmp_path / "purchase_list")
    assert (
        sorted(int(row[-1]) for row in csv_rows)
        == [quantity for quantity in predicted_units if quantity > 0]
        != []
    )

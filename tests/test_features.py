"""Tests for features, encodings and folds against hand-computed values and a brute-force reference."""

import math
from datetime import date
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.feature import TargetEncoder
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.errors import NotEnoughHistory
from shelfcast.functions.dates import date_literal, month_range, shift_month
from shelfcast.operators.encoding import fit_encodings
from shelfcast.operators.features import add_features, add_row_features
from shelfcast.operators.folds import FoldPlan, assign_folds
from shelfcast.operators.horizon import (
    LABEL_HISTORY_COLUMN,
    build_features_from_state,
    build_features_as_of,
    build_series_state,
    get_lookback_rows,
    build_next_month_features,
)
from shelfcast.plans.history import SalesHistory
from shelfcast.session import create_small_dataframe
from shelfcast.settings import PRODUCTION, FeatureSpec
from shelfcast.sources.scratch import stage
from tests.support import assert_same_rows, get_final_plan, records, values

SPEC = FeatureSpec()
START_DATE = date(2023, 1, 1)


def make_panel(spark, quantities, name="tea"):
    """Build a monthly panel from ``{(product_id, months since START_DATE): quantity}``."""
    return create_small_dataframe(
        spark,
        [
            (
                shift_month(START_DATE, month),
                150,
                1,
                1,
                product_id,
                name,
                quantity,
                2.0 + month,
            )
            for (product_id, month), quantity in quantities.items()
        ],
        "month_start date, company_id bigint, branch_id bigint, warehouse_id bigint, product_id bigint, "
        "product_name string, quantity double, unit_price double",
    )


def compute_expected_history(quantities, product_id, month, spec):
    prior_quantities = [
        quantities[key]
        for key in sorted(quantities)
        if key[0] == product_id and key[1] < month
    ]
    log_quantities = [
        math.log1p(value) if value is not None and value > -1 else None
        for value in prior_quantities
    ]
    windows = [
        [value for value in log_quantities[-size:] if value is not None]
        for size in spec.windows
    ]
    lags = [
        log_quantities[-offset] if len(log_quantities) >= offset else None
        for offset in spec.lags
    ]
    return lags + [fmean(window) if window else None for window in windows]


def month_number(row):
    return (row["year"] - START_DATE.year) * 12 + row["month"] - 1


sparse_panels = st.dictionaries(
    st.tuples(st.integers(1, 2), st.integers(0, 30)),
    st.floats(-3, 500) | st.sampled_from([None, -1.0, math.nan]),
    min_size=28,
    max_size=45,
)


@given(
    quantities=sparse_panels,
    spec=st.sampled_from([SPEC, FeatureSpec(lags=(2, 5), windows=(1, 4))]),
)
def test_features_match_brute_force_reference(spark, quantities, spec):
    rows = records(add_features(make_panel(spark, quantities).repartition(3), spec))
    assert len(rows) == len(quantities)
    for row in rows:
        expected = compute_expected_history(
            quantities, row["product_id"], month_number(row), spec
        )
        assert [row[name] for name in spec.history_columns] == pytest.approx(expected)


@given(quantities=sparse_panels)
def test_as_of_features_use_only_prior_rows(spark, quantities):
    months = month_range(START_DATE, shift_month(START_DATE, 36))
    rows = records(
        build_features_as_of(
            add_row_features(make_panel(spark, quantities), SPEC), SPEC, months, 4
        )
    )
    expected_keys = {
        (product_id, month + offset)
        for product_id, month in quantities
        for offset in range(1, 6)
    }
    assert sorted((row["product_id"], month_number(row)) for row in rows) == sorted(
        expected_keys
    )
    for row in rows:
        expected = compute_expected_history(
            quantities, row["product_id"], month_number(row), SPEC
        )
        assert [row[name] for name in SPEC.history_columns] == pytest.approx(expected)


def test_lags_are_row_based_and_skip_months_without_sales(spark):
    panel_df = make_panel(
        spark, {(1, 0): math.expm1(1), (1, 1): math.expm1(2), (1, 4): math.expm1(6)}
    )
    features_df = add_features(panel_df, SPEC)
    assert values(features_df, "lag_1") == pytest.approx([None, 1, 2])
    assert values(features_df, "roll_3") == pytest.approx([None, 1, 1.5])


def test_training_starts_at_seventh_row_and_split_date_is_in_test_set(spark):
    history = SalesHistory(
        make_panel(spark, {(1, 16 + step): math.expm1(step) for step in range(1, 9)}),
        PRODUCTION,
    )
    seventh_row, eighth_row = sorted(records(history.complete_rows), key=month_number)
    assert [seventh_row[name] for name in SPEC.history_columns] == pytest.approx(
        [6, 4, 1, 5, 3.5, 3.5]
    )
    assert (seventh_row["split"], eighth_row["split"], eighth_row["month_start"]) == (
        "train",
        "test",
        date(2025, 1, 1),
    )


def test_products_with_null_names_are_forecast_separately_and_excluded_from_training(
    spark,
):
    quantities = {
        (product_id, month): 5.0 for product_id in (1, 2) for month in range(10)
    }
    history = SalesHistory(make_panel(spark, quantities, name=None), PRODUCTION)
    assert history.complete_rows.isEmpty()
    assert values(history.upcoming, "product_id", "lag_1", "roll_3") == [
        (1, None, None),
        (2, None, None),
    ]


def test_recency_window_is_five_months_and_null_last_price_defaults_to_zero(spark):
    panel_df = make_panel(
        spark, {(1, 35): 1.0, (1, 36): 1.0, (2, 32): 1.0, (3, 31): 1.0}
    )
    history = SalesHistory(panel_df.replace(38.0, None, "unit_price"), PRODUCTION)
    expected = [(1, date(2026, 2, 1), 0.0), (2, date(2026, 2, 1), 34.0)]
    assert (
        values(history.placeholders, "product_id", "month_start", "unit_price")
        == expected
    )
    assert (
        values(history.upcoming, "product_id", "month_start", "unit_price") == expected
    )


def test_lookback_rows_give_same_next_month_features_as_full_history(spark):
    history_df = add_row_features(
        make_panel(spark, {(1, 2 * step): float(step) for step in range(20)}), SPEC
    )
    lookback_df = get_lookback_rows(history_df, SPEC)
    latest_month = date_literal(shift_month(START_DATE, 38))
    assert lookback_df.count() == 12
    assert_same_rows(
        build_next_month_features(lookback_df, SPEC, latest_month, 4),
        build_next_month_features(history_df, SPEC, latest_month, 4),
    )


@pytest.mark.parametrize("spec", [SPEC, FeatureSpec(lags=(2, 5), windows=(1, 4))])
def test_features_from_state_match_window_features_without_shuffle(spark, spec):
    long_series = {
        (1, month): None if month % 5 == 3 else month / 7 for month in range(20)
    }
    short_series = {(2, 17): 3.0}
    stale_series = {(3, 2): 1.0}
    null_label_series = {(4, 18): None, (4, 19): -2.0}
    panel_df = make_panel(
        spark, long_series | short_series | stale_series | null_label_series
    ).union(make_panel(spark, {(5, 19): 1.0}, name=None))
    history_df = add_row_features(panel_df, spec)
    months = [date_literal(shift_month(START_DATE, month)) for month in (19, 20, 21)]
    state_df = stage(build_series_state(history_df, spec, months[0], 4), "tails")
    for latest_month, month in zip(months, months[1:]):
        actual_df, expected_df = build_features_from_state(
            state_df, spec, month
        ), build_next_month_features(history_df, spec, latest_month, 4)
        assert "Exchange" not in get_final_plan(actual_df)
        assert set(actual_df.columns) == {LABEL_HISTORY_COLUMN, *expected_df.columns}
        assert values(actual_df, *expected_df.columns) == values(
            expected_df, *expected_df.columns
        )
        state_df, new_rows_df = (
            df.withColumn("quantity_log", df["product_id"] / 3)
            for df in (actual_df, expected_df)
        )
        history_df = history_df.drop("quantity").unionByName(
            new_rows_df.drop(*spec.history_columns)
        )


def test_encodings_shrink_towards_global_mean_and_use_it_for_unseen_keys(spark):
    train_df = make_panel(
        spark, {(1, 0): math.expm1(1), (1, 1): math.expm1(3), (2, 0): math.expm1(8)}
    )
    encodings = fit_encodings(add_row_features(train_df, SPEC), SPEC)
    test_df = make_panel(spark, {(1, 5): 0.0, (2, 5): 0.0, (3, 5): 0.0}).union(
        make_panel(spark, {(4, 5): 0.0}, name=None)
    )
    encoded_by_product = dict(
        values(
            encodings.apply(add_row_features(test_df, SPEC)),
            "product_id",
            "product_key_te",
        )
    )
    assert (encodings.train_rows, encodings.global_mean) == (3, pytest.approx(4))
    assert encoded_by_product == pytest.approx({1: 64 / 17, 2: 4.25, 3: 4, 4: 4})


def test_encodings_match_spark_ml_and_do_not_depend_on_partitioning(spark):
    quantities = {
        (product_id, month): product_id * 1.1 + month / 7
        for product_id in range(9)
        for month in range(product_id + 3)
    }
    train_df = add_row_features(make_panel(spark, quantities), SPEC)
    encodings, repartitioned_encodings = (
        fit_encodings(train_df.repartition(num_partitions), SPEC)
        for num_partitions in (1, 7)
    )
    assert values(encodings.table(), "category", "encoded_value") == values(
        repartitioned_encodings.table(), "category", "encoded_value"
    )

    encoder = TargetEncoder(
        inputCol="product_id",
        outputCol="expected",
        labelCol="quantity_log",
        targetType="continuous",
        smoothing=15,
    )
    comparison_df = encoder.fit(train_df).transform(encodings.apply(train_df))
    assert (
        comparison_df.agg(
            F.max(F.abs(col("expected") - col("product_key_te")))
        ).first()[0]
        < 1e-12
    )


def test_validation_folds_are_trailing_equal_sized_blocks_in_time_order(spark):
    features_df = add_row_features(
        make_panel(
            spark,
            {(product_id, month): 1.0 for product_id in (9, 10) for month in range(7)},
        ),
        SPEC,
    )
    folds_df, plan = assign_folds(features_df.repartition(5), SPEC, folds=3)
    assert [plan.train_rows(fold) for fold in range(3)] == [5, 8, 11]
    _, product_keys, folds = zip(
        *values(folds_df, "row_position", "product_key", "valid_fold")
    )
    assert product_keys == ("10_tea", "9_tea") * 7
    assert folds == (None,) * 5 + (0, 0, 0, 1, 1, 1, 2, 2, 2)


def test_fold_plan_requires_more_rows_than_folds():
    assert FoldPlan(rows=6, folds=5).valid_rows == 1
    with pytest.raises(NotEnoughHistory):
        FoldPlan(rows=5, folds=5)

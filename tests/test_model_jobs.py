"""Model job tests: check rows and metrics against reference SQL, and predictions against held-out demand."""

import csv
import inspect
import json
import math
from collections import Counter
from dataclasses import replace
from datetime import date
from statistics import correlation, fmean, pvariance

import pytest
from pyspark.sql.functions import array, col, explode

from shelfcast.errors import ModelNotFoundError
from shelfcast.jobs import all_jobs
from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import Forecaster
from shelfcast.plans import (
    backfill,
    backtest,
    companies,
    evaluation,
    forecasting,
    lifecycle,
    reports,
    training,
)
from shelfcast.plans.backtest_sql import EXPORT_MODEL_INPUT
from shelfcast.plans.extraction_sql import (
    FINITE_QUANTITY,
    STORED_LINES,
    monthly_extract_sql,
    lines_in_scope_sql,
)
from shelfcast.plans.preparation_sql import (
    COMPLETE_ROWS,
    MODEL_INPUT,
    NEXT_MONTH_MODEL_INPUT,
    complete_rows_sql,
    target_encoding_sql,
    next_month_features_sql,
)
from shelfcast.plans.refresh_sql import CURRENT_FEATURES, MERGED_LINES
from shelfcast.plans.steps_sql import ALL_PRODUCTS_ROLLUP
from shelfcast.schemas import SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.settings import (
    BACKTEST,
    PRODUCTION,
    SalesScope,
    backtest_search,
    production_search,
)
from shelfcast.sources.files import Location
from tests import shops
from tests.support import (
    FULL_LENGTH,
    FULL_LENGTH_BACKTEST,
    SMALL,
    SMALL_BACKTEST,
    SMALL_TREES,
    STUMP,
    assert_same_rows,
    counting_jobs,
    read_folder_contents,
    read_csv_folder,
    records,
    run_sql,
    values,
)


def index_by_key(result, key_columns=SERIES_KEYS):
    rows = records(result)
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_column_values(row, *columns):
    return [row[column] for column in columns]


def log_to_rounded_units(log_value):
    return round(math.expm1(log_value) * 100) / 100


def compute_errors_in_units(rows, prediction_column="prediction_log"):
    return [
        math.expm1(row["quantity_log"]) - math.expm1(row[prediction_column])
        for row in rows
    ]


def compute_mean_baseline_mae(examples):
    """Return the test MAE, in units, of a baseline that always predicts the mean training label."""
    mean = fmean(row["quantity_log"] for row in examples if row["split"] == "train")
    return fmean(
        abs(math.expm1(row["quantity_log"]) - math.expm1(mean))
        for row in examples
        if row["split"] == "test"
    )


@pytest.fixture(scope="module")
def scored(spark, untidy_shop):
    """Return the scored examples. Training is deterministic, so other jobs' metrics can be derived from them."""
    return records(training.fit_and_score(spark, untidy_shop, settings=SMALL))


@pytest.fixture(scope="module")
def tested(scored):
    return [row for row in scored if row["split"] == "test"]


@pytest.fixture(scope="module")
def next_month(spark, untidy_shop):
    return index_by_key(
        forecasting.forecast_next_month(spark, untidy_shop, settings=SMALL)
    )


@pytest.fixture(scope="module")
def upcoming(untidy_shop):
    return index_by_key(run_sql(NEXT_MONTH_MODEL_INPUT, untidy_shop))


def test_tuned_model_beats_mean_baseline_and_is_reused_unchanged(
    spark, larger_sample_shop, tmp_path
):
    metrics_df = training.train_forecaster(
        spark, larger_sample_shop, settings=FULL_LENGTH, model_dir=tmp_path
    )
    metrics = index_by_key(metrics_df, ["split"])["test",]
    assert metrics["mae"] < 0.9 * compute_mean_baseline_mae(
        records(run_sql(MODEL_INPUT, larger_sample_shop))
    )

    saved_files = read_folder_contents(tmp_path)
    (holdout,) = records(
        evaluation.holdout_evaluate(spark, larger_sample_shop, model_dir=tmp_path)
    )
    metric_names = ("n", "actual_variance", "mae", "rmse", "r2")
    assert get_column_values(holdout, *metric_names) == pytest.approx(
        get_column_values(metrics, *metric_names)
    )

    forecast = index_by_key(
        forecasting.forecast_next_month(spark, larger_sample_shop, model_dir=tmp_path)
    )
    features = index_by_key(run_sql(NEXT_MONTH_MODEL_INPUT, larger_sample_shop))
    complete_keys = [key for key, row in features.items() if None not in row.values()]
    predicted_units = [forecast[key]["predicted_quantity"] for key in complete_keys]
    rolling_means = [features[key]["roll_6"] for key in complete_keys]
    assert (
        correlation([math.log1p(value) for value in predicted_units], rolling_means)
        > 0.5
    )
    assert 0.5 < sum(predicted_units) / sum(map(math.expm1, rolling_means)) < 2
    assert read_folder_contents(tmp_path) == saved_files


def test_jobs_default_to_full_tree_counts():
    parameters = [
        inspect.signature(job).parameters.get("settings") for job in all_jobs().values()
    ]
    assert {parameter.default for parameter in parameters if parameter} == {
        PRODUCTION,
        BACKTEST,
    }
    assert {
        learner.trees for learner in (PRODUCTION.learner, *PRODUCTION.search.candidates)
    } == {100}
    assert {
        learner.trees for learner in (BACKTEST.learner, *BACKTEST.search.candidates)
    } == {500, 1000}


def test_backtest_model_beats_mean_baseline(spark, larger_sample_shop):
    mae_threshold = 0.9 * compute_mean_baseline_mae(
        records(run_sql(EXPORT_MODEL_INPUT, larger_sample_shop))
    )
    metrics = index_by_key(
        backtest.backtest_metrics(
            spark, larger_sample_shop, settings=FULL_LENGTH_BACKTEST
        ),
        ["split"],
    )
    assert metrics["test",]["mae"] < mae_threshold
    comparison = backtest.comparison_report(
        spark, larger_sample_shop, settings=FULL_LENGTH_BACKTEST
    )
    assert fmean(values(comparison, "abs_error")) < mae_threshold


def test_lag_rolling_and_product_features_dominate_importance(
    spark, larger_sample_shop
):
    importance = backtest.feature_importance(
        spark, larger_sample_shop, settings=FULL_LENGTH_BACKTEST
    )
    ranks, features, shares = zip(*values(importance, "gain_rank", "feature", "pct"))
    assert ranks == tuple(range(1, 14))
    assert list(shares) == sorted(shares, reverse=True)
    assert sum(shares) == pytest.approx(100)
    assert (
        sum(
            share
            for name, share in zip(features, shares)
            if name.startswith(("lag", "roll", "product"))
        )
        > 50
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasting.forecast_next_month,
        forecasting.forecast_next_quarter,
        forecasting.forecast_intervals,
        forecasting.purchase_totals,
        evaluation.holdout_evaluate,
        evaluation.validation_report,
        evaluation.error_by_product,
        evaluation.forecast_vs_realized,
        reports.saved_model_reports,
        reports.saved_model_test_rows,
    ],
)
def test_empty_model_dir_raises_model_not_found(spark, seasonal_shop, tmp_path, job):
    with pytest.raises(ModelNotFoundError):
        job(spark, seasonal_shop, model_dir=tmp_path)


def test_saved_model_reports_are_consistent(
    spark, untidy_shop, upcoming, tested, tmp_path
):
    rows = index_by_key(
        reports.saved_model_reports(
            spark, untidy_shop, settings=SMALL, output_dir=tmp_path
        )
    )
    assert rows.keys() == upcoming.keys()
    assert len(list(tmp_path.glob("reports/*/_SUCCESS"))) == 6
    test_row_counts = Counter(
        tuple(get_column_values(row, *SERIES_KEYS)) for row in tested
    )
    order_totals = Counter()
    for key, row in rows.items():
        order_totals[key[2:]] += max(row["predicted_quantity"], 0)
    for key, row in rows.items():
        assert row["predicted_quantity"] == math.ceil(
            log_to_rounded_units(row["prediction_log"])
        )
        assert row["error"] == row["actual_quantity"] - row["predicted_quantity"]
        assert row["order_quantity"] == row["listed_quantity"] == order_totals[key[2:]]
        assert row["test_rows"] == test_row_counts[key]
        assert (row["product_mae"] is not None) == any(
            example["product_id"] == row["product_id"] for example in tested
        )


def test_saved_model_reports_score_test_period_once(
    spark, seasonal_shop, tmp_path, monkeypatch
):
    lifecycle.model_bundle_round_trip(
        spark, seasonal_shop, settings=SMALL, model_dir=tmp_path
    )
    original_score, has_labels = Forecaster.score, []

    def score_spy(model, features):
        has_labels.append("quantity_log" in features.columns)
        return original_score(model, features)

    monkeypatch.setattr(Forecaster, "score", score_spy)
    reports.saved_model_reports(
        spark, seasonal_shop, settings=SMALL, model_dir=tmp_path
    )
    assert Counter(has_labels) == {True: 1, False: 4}


def test_current_test_rows_use_target_encodings_from_stored_sales(spark, untidy_shop):
    result = reports.saved_model_test_rows(spark, untidy_shop, settings=SMALL)
    current_sql = (
        f"SELECT * FROM ({complete_rows_sql(CURRENT_FEATURES)}) WHERE split = 'test'"
    )
    features = result.drop("prediction_log", "error")
    assert_same_rows(
        features,
        run_sql(target_encoding_sql(current_sql, COMPLETE_ROWS), untidy_shop).select(
            features.columns
        ),
    )
    for quantity, prediction, error in values(
        result, "quantity", "prediction_log", "error"
    ):
        assert error == pytest.approx(quantity - math.expm1(prediction))


def test_scorecard_compares_orders_with_demand_per_series(spark, untidy_shop, tmp_path):
    scorecard = backfill.purchase_list_scorecard(
        spark, untidy_shop, settings=SMALL, output_dir=tmp_path
    )
    join_condition = " AND ".join(
        f"issued.{name} IS NOT DISTINCT FROM sold.{name}" for name in SERIES_KEYS
    )
    aggregations = ", ".join(
        f"""CAST(sum({prefix}units) AS BIGINT) AS {prefix}ordered, sum(greatest({prefix}units - wanted, 0)) AS {prefix}surplus,
            sum(greatest(wanted - {prefix}units, 0)) AS {prefix}shortfall"""
        for prefix in ("", "baseline_")
    )
    sql = f"""
        SELECT day AS date, site AS warehouse_id, count(date) AS forecast_series,
               count(date) FILTER (wanted = 0) AS unsold_series, sum(wanted) AS demand, {aggregations}
        FROM (
            SELECT date, coalesce(date, month_start) AS day, coalesce(issued.warehouse_id, sold.warehouse_id) AS site,
                   greatest(quantity, 0) AS wanted, greatest(predicted_quantity, 0) AS units,
                   greatest(ceil(round_even((exp(roll_6) - 1) * 100, 0) / 100), 0) AS baseline_units
            FROM read_parquet('{tmp_path}/forecast_history/*/*.parquet', hive_partitioning = true) issued
            FULL JOIN ({ALL_PRODUCTS_ROLLUP}) sold ON date = month_start AND {join_condition}
        )
        WHERE day BETWEEN '2025-01-01' AND '2026-01-01' GROUP BY day, site
    """
    assert_same_rows(scorecard, run_sql(sql, untidy_shop))


def test_quality_gate_uses_train_and_test_r2(spark, untidy_shop, scored):
    def compute_r2(split):
        rows = [row for row in scored if row["split"] == split]
        variance = pvariance([math.expm1(row["quantity_log"]) for row in rows])
        return 1 - fmean(error**2 for error in compute_errors_in_units(rows)) / variance

    (gate,) = records(evaluation.quality_gate(spark, untidy_shop, settings=SMALL))
    assert get_column_values(gate, "train_r2", "test_r2") == pytest.approx(
        [compute_r2("train"), compute_r2("test")]
    )
    assert gate["gap"] == gate["train_r2"] - gate["test_r2"]
    assert get_column_values(gate, "overfit", "low_quality") == [
        gate["gap"] > 0.15,
        compute_r2("test") < 0.4,
    ]
    assert gate["train_rows"] + gate["test_rows"] == len(scored) > gate["train_rows"]


def test_baseline_purchase_list_csv_matches_returned_rows(
    spark, seasonal_shop, tmp_path
):
    returned_rows = records(
        forecasting.baseline_purchase_list(spark, seasonal_shop, output_dir=tmp_path)
    )
    _, csv_rows = read_csv_folder(tmp_path / "purchase_list")
    assert csv_rows == [[str(value) for value in row.values()] for row in returned_rows]
    sort_keys = [
        get_column_values(row, "product_name", "warehouse_id") for row in returned_rows
    ]
    assert sort_keys == sorted(sort_keys) != []


def test_every_example_is_scored(untidy_shop, scored):
    assert Counter(
        tuple(get_column_values(row, *SERIES_MONTH_KEYS)) for row in scored
    ) == Counter(values(run_sql(MODEL_INPUT, untidy_shop), *SERIES_MONTH_KEYS))
    train_rows = [row for row in scored if row["split"] == "train"]
    labels, predictions = zip(
        *(
            get_column_values(row, "quantity_log", "prediction_log")
            for row in train_rows
        )
    )
    assert math.dist(labels, predictions) ** 2 / len(labels) < pvariance(labels)


def test_every_active_series_is_forecast_in_whole_units(next_month, upcoming):
    assert next_month.keys() == upcoming.keys()
    assert any(None in key for key in next_month)
    for key, row in next_month.items():
        assert row["date"] == upcoming[key]["month_start"]
        assert row["predicted_quantity"] == math.ceil(
            log_to_rounded_units(row["prediction_log"])
        )


def test_validation_report_rounds_before_computing_error(
    spark, untidy_shop, tested, tmp_path
):
    report = evaluation.validation_report(
        spark, untidy_shop, settings=SMALL, output_dir=tmp_path
    )
    rounded = [
        (
            log_to_rounded_units(row["quantity_log"]),
            log_to_rounded_units(row["prediction_log"]),
        )
        for row in tested
    ]
    expected = sorted(
        (actual, predicted, actual - predicted) for actual, predicted in rounded
    )
    assert values(report, "actual_quantity", "predicted_quantity", "error") == expected
    header, csv_rows = read_csv_folder(tmp_path / "validation_report")
    assert header == [
        "date",
        "IdProduct",
        "IdWarehouse",
        "Actual_Quantity",
        "Predicted_Quantity",
        "Error",
    ]
    assert sorted(tuple(map(float, row[3:])) for row in csv_rows) == expected


def test_holdout_counts_rows_of_unseen_products(spark, seasonal_shop):
    (holdout,) = records(
        evaluation.holdout_evaluate(spark, seasonal_shop, settings=SMALL)
    )
    assert holdout["unseen_product_rows"] == 4
    assert holdout["r2"] == pytest.approx(
        1 - holdout["rmse"] ** 2 / holdout["actual_variance"]
    )


def test_empty_test_split_skips_validation_and_logs_warning(
    spark, seasonal_shop, tmp_path, caplog
):
    settings = replace(SMALL, split_date=date(2030, 1, 1))
    assert evaluation.validation_report(
        spark, seasonal_shop, settings=settings, output_dir=tmp_path
    ).isEmpty()
    assert not list(tmp_path.iterdir())
    assert evaluation.holdout_evaluate(
        spark, seasonal_shop, settings=settings
    ).isEmpty()
    gate = evaluation.quality_gate(spark, seasonal_shop, settings=settings)
    assert values(gate, "test_rows", "test_r2", "gap", "overfit", "low_quality") == [
        (0, None, None, False, True)
    ]
    assert "no test rows" in caplog.text
    intervals = forecasting.forecast_intervals(spark, seasonal_shop, settings=settings)
    bounds = values(
        intervals, "residual_rows", "low_offset", "low_quantity", "high_quantity"
    )
    assert set(bounds) == {(0, None, None, None)}


def test_errors_by_product(spark, untidy_shop, tested):
    report = index_by_key(
        evaluation.error_by_product(spark, untidy_shop, settings=SMALL), ["product_id"]
    )
    assert report.keys() == {(row["product_id"],) for row in tested}
    for (product,), row in report.items():
        errors = compute_errors_in_units(
            example for example in tested if example["product_id"] == product
        )
        expected = [len(errors), fmean(map(abs, errors)), fmean(errors)]
        assert get_column_values(row, "test_rows", "mae", "bias") == pytest.approx(
            expected
        )
        assert row["beats_baseline"] == (row["mae"] < row["baseline_mae"])


def test_prediction_intervals_use_test_residual_deciles(
    spark, untidy_shop, tested, next_month
):
    residuals = sorted(row["quantity_log"] - row["prediction_log"] for row in tested)
    offsets = [
        residuals[math.ceil(decile * len(residuals) / 10) - 1] for decile in (1, 9)
    ]
    intervals = index_by_key(
        forecasting.forecast_intervals(spark, untidy_shop, settings=SMALL)
    )
    assert intervals.keys() == next_month.keys()
    for key, row in intervals.items():
        bounds = [
            max(math.expm1(next_month[key]["prediction_log"] + offset), 0)
            for offset in offsets
        ]
        assert get_column_values(row, "residual_rows", "low_offset", "high_offset") == [
            len(residuals),
            *offsets,
        ]
        assert get_column_values(row, "low_quantity", "high_quantity") == pytest.approx(
            bounds
        )


def test_recursive_forecast_uses_earlier_predictions_as_features(
    spark, untidy_shop, next_month, upcoming
):
    quarter = index_by_key(
        forecasting.forecast_next_quarter(spark, untidy_shop, settings=SMALL),
        [*SERIES_KEYS, "horizon"],
    )
    assert len(quarter) == 3 * len(next_month)
    for key, features in upcoming.items():
        first, second, third = steps = [quarter[*key, horizon] for horizon in (1, 2, 3)]
        assert [row["date"] for row in steps] == [
            date(2026, month, 1) for month in (2, 3, 4)
        ]
        assert first["prediction_log"] == next_month[key]["prediction_log"]
        assert get_column_values(first, "lag_1", "roll_3") == pytest.approx(
            get_column_values(features, "lag_1", "roll_3")
        )
        if None in key:
            assert {
                value
                for row in steps
                for value in get_column_values(row, "lag_1", "roll_3")
            } == {None}
        else:
            expected_lags = [
                first["lag_1"],
                first["prediction_log"],
                second["prediction_log"],
            ]
            assert [second["lag_1"], third["lag_1"]] == expected_lags[1:]
            assert third["roll_3"] == pytest.approx(
                fmean(value for value in expected_lags if value is not None)
            )


def test_purchase_totals_aggregate_forecast_quantities(spark, untidy_shop, next_month):
    def get_matching_quantities(order, *columns):
        matches = (
            row
            for row in next_month.values()
            if get_column_values(row, *columns) == get_column_values(order, *columns)
        )
        return [max(row["predicted_quantity"], 0) for row in matches]

    orders = records(forecasting.purchase_totals(spark, untidy_shop, settings=SMALL))
    assert (
        sum(order["series_count"] for order in orders) == len(next_month) > len(orders)
    )
    for order in orders:
        assert order["order_quantity"] == sum(
            get_matching_quantities(order, "warehouse_id", "product_id", "product_name")
        )
        assert order["product_total"] == sum(
            get_matching_quantities(order, "product_id", "product_name")
        )
        assert order["warehouse_total"] == sum(
            get_matching_quantities(order, "warehouse_id")
        )
        assert order["warehouse_pct"] == pytest.approx(
            100 * order["order_quantity"] / order["warehouse_total"]
        )


def test_realized_sales_are_matched_with_forecast(
    spark, untidy_shop, empty_shop, next_month
):
    sql = f"""
        SELECT {", ".join(SERIES_KEYS)}, coalesce(sum({FINITE_QUANTITY}), 0) AS quantity
        FROM ({lines_in_scope_sql(MERGED_LINES)}) WHERE month_start = '2026-02-01' AND product_id IS NOT NULL GROUP BY ALL
    """
    realized = index_by_key(run_sql(sql, untidy_shop))
    report = index_by_key(
        evaluation.forecast_vs_realized(spark, untidy_shop, settings=SMALL)
    )
    assert report.keys() == realized.keys() | next_month.keys()
    assert {row["outcome"] for row in report.values()} == {
        "matched",
        "unsold",
        "unforecast",
    }
    for key, row in report.items():
        actual = realized.get(key, {}).get("quantity", 0)
        predicted = next_month.get(key, {}).get("predicted_quantity", 0)
        assert row["outcome"] == (
            "unsold"
            if key not in realized
            else "matched" if key in next_month else "unforecast"
        )
        assert get_column_values(
            row, "actual_quantity", "predicted_quantity", "error"
        ) == [actual, predicted, actual - predicted]
    assert evaluation.forecast_vs_realized(spark, empty_shop).isEmpty()


def test_model_round_trip_preserves_predictions(spark, untidy_shop, upcoming):
    rows = index_by_key(
        lifecycle.model_bundle_round_trip(spark, untidy_shop, settings=SMALL)
    )
    assert rows.keys() == upcoming.keys()
    for key, row in rows.items():
        assert row["prediction_before"] == row["prediction_after"]
        columns = SMALL.features.encoded_columns
        assert get_column_values(row, *columns) == pytest.approx(
            get_column_values(upcoming[key], *columns)
        )


def test_rolling_origin_trains_on_earlier_rows_and_tests_on_one_quarter(
    spark, untidy_shop
):
    examples = records(run_sql(MODEL_INPUT, untidy_shop))
    report = records(
        evaluation.rolling_origin_backtest(spark, untidy_shop, settings=SMALL)
    )
    origins = [
        *(date(2025, month, 1) for month in (1, 4, 7, 10)),
        date(2026, 1, 1),
        date(2026, 4, 1),
    ]
    assert [row["origin"] for row in report] == origins[:-1]
    for row, end in zip(report, origins[1:]):
        labels = [
            example["quantity_log"]
            for example in examples
            if example["month_start"] < row["origin"]
        ]
        errors = compute_errors_in_units(
            (
                example
                for example in examples
                if row["origin"] <= example["month_start"] < end
            ),
            "roll_6",
        )
        expected = [len(labels), len(errors), fmean(labels), fmean(map(abs, errors))]
        assert get_column_values(
            row, "train_rows", "test_rows", "global_mean", "baseline_mae"
        ) == pytest.approx(expected)
        assert 0 < row["mae"] <= row["rmse"]


@pytest.mark.parametrize(
    ("job", "settings"),
    [(training.grid_search_mae, SMALL), (backtest.grid_search_r2, SMALL_BACKTEST)],
    ids=["mae", "r2"],
)
def test_grid_search_prefers_larger_trees_to_stumps(
    spark, seasonal_shop, job, settings
):
    rows = records(job(spark, seasonal_shop, settings=settings))
    metric = settings.search.metric
    best_rows = [row for row in rows if row["is_best"]]
    assert len(rows) == 2 * len(best_rows) == 2 * settings.search.folds
    assert {row["leaves"] for row in best_rows} == {SMALL_TREES.leaves}
    assert best_rows[0][f"mean_{metric}"] == pytest.approx(
        fmean(row[metric] for row in best_rows)
    )
    assert [row["train_rows"] + row["valid_rows"] for row in best_rows[:-1]] == [
        row["train_rows"] for row in best_rows[1:]
    ]


@pytest.mark.parametrize(
    ("job", "settings", "candidates", "folds"),
    [
        (
            training.grid_search_mae,
            replace(PRODUCTION, search=production_search(trees=1)),
            15,
            5,
        ),
        (
            backtest.grid_search_r2,
            replace(BACKTEST, search=backtest_search(trees=(1, 2))),
            16,
            3,
        ),
    ],
    ids=["mae", "r2"],
)
def test_grid_search_scores_every_candidate_on_every_fold(
    spark, seasonal_shop, job, settings, candidates, folds
):
    best_flags = values(job(spark, seasonal_shop, settings=settings), "is_best")
    assert (len(best_flags), sum(best_flags)) == (candidates * folds, folds)


def test_boosting_curve_has_one_point_per_tree(spark, seasonal_shop):
    stump_settings = replace(PRODUCTION, learner=replace(PRODUCTION.learner, leaves=2))
    assert values(
        training.boosting_curve(spark, seasonal_shop, settings=stump_settings), "trees"
    ) == list(range(1, 101))


def test_training_error_decreases_with_every_tree(spark, seasonal_shop):
    curve = training.boosting_curve(
        spark, seasonal_shop, settings=replace(SMALL, learner=replace(STUMP, trees=12))
    )
    trees, train_rmse, valid_rmse, best_flags = zip(
        *values(curve, "trees", "train_rmse", "valid_rmse", "is_best")
    )
    assert trees == tuple(range(1, 13))
    assert list(train_rmse) == sorted(set(train_rmse), reverse=True)
    assert best_flags == tuple(error == min(valid_rmse) for error in valid_rmse)


def test_backtest_reports_are_consistent(spark, untidy_shop):
    points = records(
        backtest.actual_vs_predicted(spark, untidy_shop, settings=SMALL_BACKTEST)
    )
    actuals = [point["actual"] for point in points]
    assert len(points) == values(
        run_sql(EXPORT_MODEL_INPUT, untidy_shop), "split"
    ).count("test")
    assert {(point["line_min"], point["line_max"]) for point in points} == {
        (min(actuals), max(actuals))
    }

    def compute_mae(product):
        return fmean(
            abs(point["actual"] - point["predicted"])
            for point in points
            if point["product_id"] == product
        )

    worst_products = sorted(
        {point["product_id"] for point in points}, key=compute_mae, reverse=True
    )[:3]
    report = backtest.top_error_products(
        spark, untidy_shop, settings=SMALL_BACKTEST, products=3
    )
    expected = [
        (rank, product, pytest.approx(compute_mae(product)))
        for rank, product in enumerate(worst_products, start=1)
    ]
    assert values(report, "error_rank", "product_id", "mae") == expected


def test_comparison_report_matches_for_table_and_csv_input(
    spark, seasonal_shop, tmp_path
):
    columns = (
        "unit_price",
        "quantity",
        "product_id",
        "warehouse_id",
        "branch_id",
        "company_id",
        "create_date",
    )
    lines = (
        ",".join(str(row.get(name, "")) for name in columns)
        for row in shops.make_seasonal_dataset().rows["sales_export"]
    )
    export_path = tmp_path / "export.csv"
    export_header = (
        "UnitPrice,Quantity,IdProduct,IdWarehouse,IdBranchCompany,IdCompany,CreateDate"
    )
    export_path.write_text("\n".join([export_header, *lines]))

    report = backtest.comparison_report(
        spark, "", settings=SMALL_BACKTEST, output_dir=tmp_path, export_csv=export_path
    )
    assert_same_rows(
        report,
        backtest.comparison_report(spark, seasonal_shop, settings=SMALL_BACKTEST),
    )
    header, csv_rows = read_csv_folder(tmp_path / "comparison_report")
    assert header == [
        "Fecha",
        "Producto",
        "Bodega",
        "Real",
        "Predicho",
        "Diferencia",
        "Error_Abs",
        "Sugerencia_Compra",
    ]
    assert len(csv_rows) == 20 * 2 * 12
    for actual, predicted, *derived in (map(float, row[3:]) for row in csv_rows):
        assert derived == [
            actual - predicted,
            abs(actual - predicted),
            math.ceil(predicted),
        ]


def test_comparison_report_handles_fully_quoted_csv_with_empty_ids(
    spark, seasonal_shop, tmp_path
):
    columns = (
        "create_date",
        "company_id",
        "branch_id",
        "warehouse_id",
        "product_id",
        "quantity",
        "unit_price",
    )
    lines = shops.make_seasonal_dataset().rows["sales_export"]
    null_id_lines = [lines[0] | {column: None} for column in columns[1:5]]
    export_path = tmp_path / "export.csv"
    with export_path.open("w", newline="") as stream:
        writer = csv.writer(stream, quoting=csv.QUOTE_ALL)
        writer.writerow(
            "CreateDate IdCompany IdBranchCompany IdWarehouse IdProduct Quantity UnitPrice".split()
        )
        writer.writerows(
            [line.get(column) for column in columns]
            for line in [*lines, *null_id_lines]
        )
    report = backtest.comparison_report(
        spark, "", settings=SMALL_BACKTEST, export_csv=export_path
    )
    assert_same_rows(
        report,
        backtest.comparison_report(spark, seasonal_shop, settings=SMALL_BACKTEST),
    )


@pytest.mark.parametrize(
    ("saved", "retrained", "kept"), [(STUMP, SMALL_TREES, 1), (SMALL_TREES, STUMP, 0)]
)
def test_retrained_model_is_promoted_only_if_better(
    spark, seasonal_shop, tmp_path, saved, retrained, kept
):
    lifecycle.model_bundle_round_trip(
        spark, seasonal_shop, settings=replace(SMALL, learner=saved), model_dir=tmp_path
    )
    settings = replace(SMALL, learner=retrained)
    rows = records(
        lifecycle.retrain_and_promote(
            spark, seasonal_shop, settings=settings, model_dir=tmp_path
        )
    )
    assert [get_column_values(row, "model", "split_date", "kept") for row in rows] == [
        ["saved", date(2025, 1, 1), kept == 0],
        ["retrained", date(2025, 11, 1), kept == 1],
    ]
    complete_rows = [
        row
        for row in records(run_sql(CURRENT_FEATURES, seasonal_shop))
        if None not in row.values()
    ]
    split_counts = Counter(
        row["month_start"] >= date(2025, 11, 1) for row in complete_rows
    )
    assert get_column_values(rows[1], "train_rows", "test_rows") == [
        split_counts[False],
        split_counts[True],
    ]
    assert rows[kept]["mae"] < rows[1 - kept]["mae"]
    assert (
        ModelStore(Location(spark, tmp_path)).load().split_date
        == rows[kept]["split_date"]
    )


def test_backfill_uses_only_sales_before_each_month(spark, untidy_shop):
    history = backfill.forecast_backfill(spark, untidy_shop, settings=SMALL)
    months = [*(date(2025, month, 1) for month in range(1, 13)), date(2026, 1, 1)]
    point_in_time_sql = " UNION ALL ".join(f"""
        SELECT month_start AS date, {", ".join(SERIES_KEYS)}, unit_price, lag_1, roll_6
        FROM ({next_month_features_sql(monthly_extract_sql(f"{STORED_LINES} WHERE created_at < '{month}'"))})
        """ for month in months)
    assert_same_rows(
        history.drop("predicted_quantity"), run_sql(point_in_time_sql, untidy_shop)
    )


def test_backfill_resumes_after_failure_and_recomputes_selected_months(
    spark, seasonal_shop, tmp_path, monkeypatch
):
    def run_backfill(**options):
        return backfill.forecast_backfill(
            spark, seasonal_shop, settings=SMALL, output_dir=tmp_path, **options
        )

    def fail_on_may_partition(source, target, commit_partition=backfill.put_in_place):
        if target.name == "date=2025-05-01":
            raise ZeroDivisionError
        commit_partition(source, target)

    def list_partition_files():
        return set(tmp_path.glob("forecast_history/date=*/*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "put_in_place", fail_on_may_partition)
        run_backfill()
    before_failure = list_partition_files()
    full_history = run_backfill().toArrow()
    after_resume = list_partition_files()
    assert (
        len({file.parent for file in before_failure}),
        len({file.parent for file in after_resume}),
    ) == (4, 12)
    assert before_failure < after_resume

    assert_same_rows(run_backfill(redo=[date(2025, 3, 1)]), full_history)
    assert {file.parent.name for file in list_partition_files() ^ after_resume} == {
        "date=2025-03-01"
    }


def test_each_company_gets_own_forecast_model_purchase_list_and_run_report(
    spark, seasonal_shop, tmp_path
):
    all_forecasts = companies.forecast_all_companies(
        spark, seasonal_shop, settings=SMALL, output_dir=tmp_path
    )
    for company in (150, 151):
        settings = replace(SMALL, scope=SalesScope(company_id=company))
        expected = forecasting.forecast_next_month(
            spark, seasonal_shop, settings=settings
        ).drop("prediction_log")
        assert_same_rows(
            all_forecasts.where(all_forecasts.company_id == company).drop("train_rows"),
            expected,
        )
        company_dir = tmp_path / f"company_{company}"
        assert (
            len(read_csv_folder(company_dir / "purchase_list")[1]) == expected.count()
        )
        assert ModelStore(Location(spark, company_dir / "model")).exists()

    new_company_forecast = all_forecasts.where("company_id = 152")
    assert values(new_company_forecast, "date", "train_rows", "predicted_quantity") == [
        (date(2026, 1, 1), 0, None)
    ]
    run_reports = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("company_*/runs/*.json"))
    ]
    statuses = [
        (report["skipped"], report.get("low_quality")) for report in run_reports
    ]
    assert statuses == [(False, False), (False, False), (True, None)]

    rerun_forecasts = companies.forecast_all_companies(
        spark, seasonal_shop, settings=SMALL, output_dir=tmp_path
    )
    assert_same_rows(rerun_forecasts, all_forecasts)
    assert len(list(tmp_path.glob("company_*/model/bundle-*"))) == 2
    assert (
        ModelStore(Location(spark, tmp_path / "company_150" / "model"))
        .load()
        .metrics["test_r2"]
        > 0.4
    )


def test_only_training_job_count_scales_with_company_count(
    spark, seasonal_shop, tmp_path, monkeypatch
):
    def run_uncounted(*args, run_concurrently=companies.side_by_side):
        with counting_jobs(spark):
            return run_concurrently(*args)

    def count_jobs_and_companies(data_dir):
        with counting_jobs(spark) as get_job_count:
            forecasts = companies.forecast_all_companies(
                spark, data_dir, settings=replace(SMALL, learner=STUMP)
            )
        return (
            get_job_count(),
            forecasts.dropna(subset="predicted_quantity")
            .select("company_id")
            .distinct()
            .count(),
        )

    header, detail = (
        spark.read.parquet(f"{seasonal_shop}/sale_{table}.parquet")
        for table in ("header", "detail")
    )
    replicated_company_id = explode(
        array(*(col("company_id") + 10 * replica for replica in range(4)))
    )
    header.withColumn("company_id", replicated_company_id).write.parquet(
        f"{tmp_path}/sale_header.parquet"
    )
    detail.write.parquet(f"{tmp_path}/sale_detail.parquet")
    monkeypatch.setattr(companies, "side_by_side", run_uncounted)
    (base_jobs, base_companies), (scaled_jobs, scaled_companies) = (
        count_jobs_and_companies(seasonal_shop),
        count_jobs_and_companies(tmp_path),
    )
    assert (base_companies, scaled_companies) == (2, 8)
    assert scaled_jobs <= base_jobs + 2

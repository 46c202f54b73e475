"""Tests for fitting, tuning and saving the demand model."""

import math
from dataclasses import replace
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import col, floor, isnull, lit, pmod, when, xxhash64

from shelfcast.errors import ModelNotFoundError, NotEnoughHistory, ShelfcastError
from shelfcast.model.bundle import ModelStore
from shelfcast.model.forecaster import fit_forecaster, tune_forecaster
from shelfcast.model.learner import fit_trees, prepare_training_vectors
from shelfcast.model.tuning import FoldedVectors, SearchResult, cross_validate
from shelfcast.operators.encoding import fit_encodings
from shelfcast.operators.folds import FoldPlan, assign_folds
from shelfcast.plans.history import SalesHistory
from shelfcast.settings import BACKTEST, PRODUCTION, FeatureSpec, GridSearch
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import stage
from tests.support import SMALL, SMALL_TREES, STUMP, assert_same_rows, values


@pytest.fixture(scope="module")
def history(spark, seasonal_shop):
    return SalesHistory.stored(spark, seasonal_shop, SMALL)


@pytest.fixture(scope="module")
def model(history):
    fitted_model = history.fit()
    return fitted_model.with_metrics(fitted_model.measure(history.examples))


@pytest.fixture
def models(spark, tmp_path):
    return ModelStore(Location(spark, tmp_path / "model"))


def test_model_learns_seasonal_demand(model):
    assert model.metrics["test_r2"] > 0.8
    assert model.metrics["test_mae"] <= model.metrics["test_rmse"]


def test_model_is_independent_of_test_labels_and_partitioning(history, model):
    is_test_row = col("month_start") >= lit(SMALL.split_date)
    modified_df = history.panel.withColumn(
        "quantity", when(is_test_row, 1000.0).otherwise(col("quantity"))
    ).repartition(5)
    assert_same_rows(
        SalesHistory(modified_df, SMALL).fit().score(history.examples),
        model.score(history.examples),
    )


def test_fit_on_large_dataset_is_deterministic_across_cluster_sizes(spark, monkeypatch):
    spec, row_count = SMALL.features, 100_000
    feature_exprs = {
        name: pmod(xxhash64("id", lit(name)), lit(9973)) / 9973
        for name in spec.model_columns
    }

    def fit_and_predict(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        train_df = spark.range(row_count, numPartitions=num_cores).withColumns(
            feature_exprs
        )
        train_df = train_df.withColumn("quantity_log", col("lag_1") * col("roll_3"))
        vectors_df = prepare_training_vectors(
            train_df, spec, row_count, ["id"], keep=["id"]
        )
        return (
            fit_trees(vectors_df, SMALL_TREES)
            .transform(vectors_df)
            .select("id", "prediction_log")
            .toArrow()
            .sort_by("id")
        )

    assert fit_and_predict(2) == fit_and_predict(4)


def test_residual_correction_is_scaled_by_learning_rate(spark):
    spec = SMALL.features
    train_df = spark.range(40).withColumns(
        {name: lit(0.0) for name in spec.model_columns}
    )
    train_df = train_df.withColumns(
        {"lag_1": col("id") % 2, "lag_3": floor(col("id") / 20)}
    )
    train_df = train_df.withColumn("quantity_log", 8 * col("lag_1") + 2 * col("lag_3"))
    vectors_df = prepare_training_vectors(train_df, spec, 40, ["id"])
    scored_df = fit_trees(vectors_df, replace(STUMP, learning_rate=0.1)).transform(
        vectors_df
    )
    assert sorted(set(values(scored_df, "prediction_log"))) == pytest.approx(
        [0.9, 1.1, 8.9, 9.1]
    )


def test_gains_sum_to_reduction_in_squared_training_error(spark, history):
    fitted_model = fit_forecaster(
        history.train, replace(SMALL, learner=replace(SMALL_TREES, trees=6))
    )
    labels, predictions = zip(
        *values(fitted_model.score(history.train), "quantity_log", "prediction_log")
    )
    error_reduction = (
        len(labels) * pvariance(labels) - math.dist(labels, predictions) ** 2
    )
    assert sum(values(fitted_model.importances(spark), "gain")) == pytest.approx(
        error_reduction
    )


def test_trees_saved_without_bundle_can_be_loaded_for_scoring(history, model, models):
    model.trees.save(str(models.root))
    assert models.exists()
    trees_only_model = models.load()
    assert (
        trees_only_model.encodings,
        trees_only_model.metrics,
        trees_only_model.learner,
    ) == (None, None, model.learner)
    assert_same_rows(
        history.adopt(trees_only_model).score(history.test), model.score(history.test)
    )


def test_r2_is_zero_for_folds_with_constant_labels(history):
    folds_df, _ = assign_folds(
        stage(history.train.limit(104), "rows"), SMALL.features, 3
    )
    label = when(isnull("valid_fold"), 5.0).otherwise(math.log1p(2))
    train_df = stage(
        folds_df.withColumn("quantity_log", label).select(*history.train.columns),
        "constant",
    )
    vectors = FoldedVectors(
        train_df, fit_encodings(train_df, SMALL.features), SMALL.features, 3
    )
    vectors.all = vectors.all.repartition(2)
    assert [vectors.label_variance[fold] for fold in range(3)] == [0, 0, 0]
    assert cross_validate(vectors, GridSearch((STUMP,), 3, "r2"), 3).scores[0][0] == 0


def test_null_features_are_imputed_with_zero(history, model):
    null_lag_df = history.upcoming.where(isnull("lag_1"))
    imputed_df = null_lag_df.fillna(0.0, list(SMALL.features.history_columns))
    predictions = values(model.score(null_lag_df), "product_id", "prediction_log")
    assert len(predictions) == 2
    assert predictions == values(
        model.score(imputed_df), "product_id", "prediction_log"
    )


def test_fit_and_tune_raise_on_insufficient_history(history):
    with pytest.raises(NotEnoughHistory):
        fit_forecaster(history.train.limit(0), SMALL)
    with pytest.raises(NotEnoughHistory):
        tune_forecaster(stage(history.train.limit(5), "five"), SMALL)


def test_constant_demand_has_zero_gain_and_single_row_folds_have_null_r2(
    spark, history
):
    constant_label_df = stage(
        history.train.limit(4).withColumn("quantity_log", lit(2.0)), "four"
    )
    tuned_model, result = tune_forecaster(
        constant_label_df,
        replace(SMALL, search=GridSearch((STUMP, SMALL_TREES), 3, "r2")),
    )
    assert set(values(result.table(spark), "candidate", "r2", "is_best")) == {
        (1, None, True),
        (2, None, False),
    }
    importances = values(
        tuned_model.importances(spark), "gain_rank", "feature", "gain", "pct"
    )
    assert [row[1:] for row in importances] == [
        (name, 0, None) for name in sorted(SMALL.features.model_columns)
    ]


def test_preset_hyperparameter_grids():
    production_grid = PRODUCTION.search.candidates
    backtest_grid = BACKTEST.search.candidates
    assert (len(set(production_grid)), len(set(backtest_grid))) == (15, 16)
    assert [(params.min_leaf_rows, params.depth) for params in production_grid[:4]] == [
        (30, 5),
        (30, 6),
        (30, 7),
        (50, 5),
    ]
    assert [(params.trees, params.leaves) for params in backtest_grid[:3]] == [
        (500, 31),
        (500, 64),
        (1000, 31),
    ]
    assert [
        (params.learning_rate, params.min_leaf_rows) for params in backtest_grid[:9:4]
    ] == [(0.01, 20), (0.01, 50), (0.05, 20)]


@pytest.mark.parametrize(("metric", "best"), [("mae", 1), ("r2", 0)])
def test_grid_search_selects_first_candidate_on_tie(metric, best):
    search = replace(PRODUCTION.search, folds=2, metric=metric)
    assert (
        SearchResult(
            search, FoldPlan(9, 2), ((2, 4), (1, 1), (3, 3), (0, 2))
        ).best_index
        == best
    )


@pytest.mark.parametrize("metric", ["mae", "r2"])
def test_shared_fit_scores_match_separate_fits_on_prior_rows(history, model, metric):
    vectors = FoldedVectors(history.train, model.encodings, SMALL.features, folds=2)
    search = GridSearch(
        (replace(SMALL_TREES, trees=1), SMALL_TREES), folds=2, metric=metric
    )
    result = cross_validate(vectors, search, parallel_fits=2)

    validation_start = vectors.plan.train_rows(0)
    assert values(vectors.train(0), "row_position") == list(range(validation_start))
    assert values(vectors.valid(0), "row_position") == list(
        range(validation_start, validation_start + vectors.plan.valid_rows)
    )
    for candidate, scores in zip(search.candidates, result.scores):
        scored_df = fit_trees(vectors.train(0), candidate).transform(vectors.valid(0))
        labels, predictions = zip(*values(scored_df, "quantity_log", "prediction_log"))
        mae = fmean(
            abs(label - prediction) for label, prediction in zip(labels, predictions)
        )
        r2 = 1 - math.dist(labels, predictions) ** 2 / len(labels) / pvariance(labels)
        assert scores[0] == pytest.approx(mae if metric == "mae" else r2)


def test_bundle_save_and_load_round_trip(history, model, models):
    models.save(model)
    loaded_model = models.load()
    assert replace(loaded_model, trees=None, encodings=None) == replace(
        model, trees=None, encodings=None
    )
    assert loaded_model.encodings.global_mean == model.encodings.global_mean
    assert_same_rows(loaded_model.encodings.table(), model.encodings.table())
    assert_same_rows(
        loaded_model.forecast(history.upcoming), model.forecast(history.upcoming)
    )


def test_find_returns_none_and_load_raises_for_missing_bundle(models):
    assert models.find() is None
    with pytest.raises(ModelNotFoundError, match="train one first"):
        models.load()


def test_failed_save_preserves_previous_state(model, models):
    def simulate_failed_save():
        with pytest.raises(ZeroDivisionError), models.saving(
            replace(model, metrics={"r2": 0.0})
        ):
            raise ZeroDivisionError

    simulate_failed_save()
    assert not models.exists()
    models.save(model)
    simulate_failed_save()
    assert models.load().metrics == model.metrics
    models.save(replace(model, metrics=None))
    assert models.load().metrics is None


def test_missing_encodings_are_rebuilt_with_warning(history, model, models, caplog):
    models.save(replace(model, encodings=None, metrics=None))
    trees_only_model = models.load()
    with pytest.raises(ShelfcastError, match="no encodings"):
        trees_only_model.score(history.test)
    repaired_model = history.adopt(trees_only_model)
    assert repaired_model.trees is trees_only_model.trees
    assert "rebuilding" in caplog.text
    assert_same_rows(repaired_model.score(history.test), model.score(history.test))


def test_model_with_mismatched_company_or_features_is_rejected(history, model):
    with pytest.raises(ShelfcastError, match="company 151's"):
        history.adopt(replace(model, company_id=151))
    with pytest.raises(ShelfcastError, match="other features"):
        history.adopt(replace(model, spec=FeatureSpec(lags=(1, 2, 3))))

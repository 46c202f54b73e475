"""Tests that the gradient boosting learner matches Spark ML while running few Spark jobs."""

import gc
import pickle
import socket
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from shelfcast.model import learner, passes
from shelfcast.model.boosting import ROOT, Bins, Block, Split, Tree, boost
from shelfcast.model.learner import (
    VECTOR,
    fit_trees,
    prepare_training_vectors,
    compute_validation_losses,
)
from shelfcast.model.tuning import FoldedVectors, cross_validate
from shelfcast.operators.encoding import fit_encodings
from shelfcast.plans.history import SalesHistory
from shelfcast.settings import GridSearch, TreeSettings
from shelfcast.sources.shipping import distribute_package
from tests.support import SMALL, SMALL_TREES, counting_jobs

TREE_SETTINGS = TreeSettings(trees=4, leaves=8, min_leaf_rows=30, bins=64)


def make_synthetic_vectors(spark, num_rows):
    """Build vectors with a noisy label and constant, low- and high-cardinality features, including zeros and negatives."""
    spec = SMALL.features
    cardinalities = (12, 2, 1, 300, 5, 9, *[9973] * 7)
    noise = {
        name: pmod(xxhash64("id", lit(name)), lit(9973))
        for name in (*spec.model_columns, "label")
    }
    features = {
        name: (noise[name] % size - size // 3) / size
        for name, size in zip(spec.model_columns, cardinalities)
    }
    label = col("lag_1") * col("roll_3") + col("month") / 5 + noise["label"] / 20_000
    df = spark.range(num_rows).withColumns(features).withColumn("quantity_log", label)
    return prepare_training_vectors(df, spec, num_rows, ["id"], keep=["id"])


def fit_spark_ml_gbt(vectors, settings):
    return GBTRegressor(
        featuresCol=VECTOR,
        labelCol="quantity_log",
        predictionCol="prediction_log",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        stepSize=settings.learning_rate / 2,
        maxBins=settings.bins,
        seed=settings.seed,
    ).fit(vectors)


def predictions(model, vectors):
    return (
        model.transform(vectors)
        .select("id", "prediction_log")
        .toArrow()
        .sort_by("id")["prediction_log"]
        .to_numpy()
    )


@pytest.fixture(scope="module")
def vectors(spark):
    """Return training vectors with more rows than the sample used to compute bin edges."""
    return make_synthetic_vectors(spark, 12_000)


@pytest.mark.parametrize("count", [1, 900, 12_000])
def test_small_fit_matches_spark_ml(spark, count):
    train_df = make_synthetic_vectors(spark, count)
    expected = predictions(fit_spark_ml_gbt(train_df, TREE_SETTINGS), train_df)
    assert predictions(fit_trees(train_df, TREE_SETTINGS), train_df) == pytest.approx(
        expected, abs=1e-12
    )


def test_small_fit_job_count_is_independent_of_tree_count(spark, vectors):
    def count_fit_jobs(num_trees):
        with counting_jobs(spark) as get_job_count:
            assert (
                fit_trees(vectors, replace(TREE_SETTINGS, trees=num_trees)).getNumTrees
                == num_trees
            )
        return get_job_count()

    assert count_fit_jobs(30) == count_fit_jobs(1)


def test_nan_label_raises(vectors):
    with pytest.raises(PythonException, match="NaN"):
        fit_trees(vectors.withColumn("quantity_log", lit(float("nan"))), TREE_SETTINGS)


def test_grid_search_job_count_is_independent_of_candidate_count(spark, seasonal_shop):
    train_df = SalesHistory.stored(spark, seasonal_shop, SMALL).train
    cv_folds = FoldedVectors(
        train_df, fit_encodings(train_df, SMALL.features), SMALL.features, folds=2
    )

    def count_search_jobs(num_candidates):
        candidates = tuple(
            replace(SMALL_TREES, min_leaf_rows=i + 1) for i in range(num_candidates)
        )
        with counting_jobs(spark) as get_job_count:
            assert (
                len(
                    cross_validate(
                        cv_folds, GridSearch(candidates, 2, "mae"), parallel_fits=2
                    ).scores
                )
                == num_candidates
            )
        return get_job_count()

    assert count_search_jobs(7) == count_search_jobs(1)


def test_batched_candidate_losses_match_individual_spark_ml_fits(vectors, monkeypatch):
    monkeypatch.setattr(learner, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(passes, "FITS_PER_PASS", 2)
    train_df = vectors.where("id < 11000")
    validation_df = vectors.where("id >= 11000")
    stumps = replace(TREE_SETTINGS, trees=3, leaves=2)
    large_leaves = replace(TREE_SETTINGS, trees=2, min_leaf_rows=900)
    candidates = [stumps, large_leaves, replace(TREE_SETTINGS, trees=1)]
    losses = compute_validation_losses(
        train_df, 11_000, validation_df, candidates, power=1, folds=1
    )
    for candidate in candidates:
        expected = fit_spark_ml_gbt(train_df, candidate).evaluateEachIteration(
            validation_df, "absolute"
        )
        assert losses[candidate] == pytest.approx(list(expected), abs=1e-12)


def test_distributed_fit_matches_spark_ml_and_unpersists_rdds(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr(learner, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(passes, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(passes, "CACHES_PER_CHECKPOINT", 2)
    settings = replace(TREE_SETTINGS, trees=6)
    get_persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persisted_rdds())
    actual = predictions(fit_trees(vectors, settings), vectors)
    assert set(get_persisted_rdds()) <= initial_rdd_ids
    assert actual == pytest.approx(
        predictions(fit_spark_ml_gbt(vectors, settings), vectors), abs=1e-12
    )


def test_fit_with_multiple_blocks_per_task_matches_spark_ml(vectors, monkeypatch):
    large_df = vectors.withColumn(
        "id", explode(sequence(col("id") * 10, col("id") * 10 + 9))
    ).checkpoint()
    assert large_df.count() > 2 * passes.CACHED_BLOCK_ROWS
    monkeypatch.setattr(learner, "BLOCK_ROWS", 1_000)
    settings = replace(TREE_SETTINGS, trees=2)
    expected = predictions(fit_spark_ml_gbt(large_df, settings), vectors)
    assert predictions(fit_trees(large_df, settings), vectors) == pytest.approx(
        expected, abs=1e-12
    )


def test_block_deduplicates_labels_and_still_counts_every_row():
    row_ids = np.arange(30_000)
    codes = np.array([row_ids % 7, row_ids % 200], np.uint8)
    labels = np.log1p(row_ids % 90)
    serialized = pickle.dumps(Block(codes, labels, [7, 200]))
    assert len(serialized) < 4 * len(labels)

    trees = {0: Tree(1.0), 1: Tree(1.0, splits={ROOT: Split(0, 2, 1.0)})}
    actual = pickle.loads(serialized).histograms(trees, {0: {ROOT}, 1: {3}})
    for key, rows in {(0, ROOT): row_ids, (1, 3): codes[0] > 2}.items():
        bin_indices = np.concatenate([codes[0, rows], codes[1, rows] + 7])
        expected = [
            np.bincount(bin_indices, np.tile(labels[rows] ** power, 2))
            for power in range(3)
        ]
        assert np.array_equal(actual[key], expected)


def test_histogram_pass_excludes_worker_modules_from_gc(spark):
    def is_numpy_scanned_by_gc(blocks):
        passes._count({}, {}, blocks)
        return [any(obj is vars(np) for obj in gc.get_objects())]

    distribute_package(spark)
    assert spark.sparkContext.parallelize([], 1).mapPartitions(
        is_numpy_scanned_by_gc
    ).collect() == [False]


def test_histogram_pass_enables_tcp_nodelay_on_worker_sockets(spark):
    def get_nodelay_flags(blocks):
        passes._count({}, {}, blocks)
        gc.unfreeze()
        sockets = [
            obj
            for obj in gc.get_objects()
            if type(obj) is socket.socket and obj.fileno() >= 0
        ]
        gc.freeze()
        return [
            bool(sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY))
            for sock in sockets
        ]

    distribute_package(spark)
    assert set(
        spark.sparkContext.parallelize([], 1).mapPartitions(get_nodelay_flags).collect()
    ) == {True}


class RowCountingBlock(Block):
    """A block that records the number of rows aggregated in each histogram pass."""

    tally = ()

    def histograms(self, trees, nodes, pending=()):
        result = super().histograms(trees, nodes, pending)
        self.tally += (
            sum(histogram[0, : self.sizes[0]].sum() for histogram in result.values()),
        )
        return result


def make_synthetic_block(num_rows=40_000):
    rng = np.random.default_rng(1)
    features = rng.random((num_rows, 4))
    labels = (
        3 * features[:, 0] ** 8
        + features[:, 1] * (features[:, 2] > 0.9)
        + rng.random(num_rows)
    )
    bins = Bins(features, num_rows, 32)
    return RowCountingBlock(bins.codes(features), labels, bins.sizes), bins


def test_histogram_reuse_reduces_passes_and_rows_aggregated():
    (baseline, bins), (with_reuse, _), candidates = (
        make_synthetic_block(),
        make_synthetic_block(),
        [replace(TREE_SETTINGS, trees=30)],
    )
    boost(baseline, bins, candidates)
    boost(with_reuse, bins, candidates, carry_over=True)
    assert len(with_reuse.tally) < 0.9 * len(baseline.tally)
    assert sum(with_reuse.tally) < 0.7 * sum(baseline.tally)


@pytest.mark.parametrize("count", [50, 3_000, 40_000])
def test_histogram_reuse_preserves_predictions(count):
    hyperparameters = [(200, 8, 30), (9, 1, 30), (9, 2, 30), (20, 64, 900)]
    candidates = [
        TreeSettings(trees, leaves, min_leaf_rows)
        for trees, leaves, min_leaf_rows in hyperparameters
    ]
    (baseline, bins), (with_reuse, _) = make_synthetic_block(
        count
    ), make_synthetic_block(count)
    boost(baseline, bins, candidates)
    boost(with_reuse, bins, candidates, carry_over=True)
    for fit_id, expected in baseline.predictions.items():
        assert np.abs(with_reuse.predictions[fit_id] - expected).max() < 1e-12


def test_histograms_include_pending_trees_without_mutating_block():
    (boosted_block, bins), (stale_block, _) = (
        make_synthetic_block(),
        make_synthetic_block(),
    )
    (trees,) = boost(boosted_block, bins, [TREE_SETTINGS])
    request = {0: Tree(1.0, splits={ROOT: Split(0, 2, 1.0)})}, {0: {ROOT, 2, 3}}
    actual = stale_block.histograms(*request, pending=[{0: tree} for tree in trees])
    assert not stale_block.predictions
    assert all(
        np.array_equal(actual[key], expected)
        for key, expected in boosted_block.histograms(*request).items()
    )


def test_histogram_pass_reads_deserialized_cached_blocks(vectors, monkeypatch):
    storage_levels = []
    original_histograms = passes.DistributedRows.histograms

    def record_storage_level(rows, trees, nodes):
        storage_levels.append(rows._blocks.getStorageLevel())
        return original_histograms(rows, trees, nodes)

    monkeypatch.setattr(learner, "BLOCK_ROWS", 1_000)
    monkeypatch.setattr(passes.DistributedRows, "histograms", record_storage_level)
    fit_trees(
        vectors, replace(TREE_SETTINGS, trees=passes.TREES_PER_CACHE + 1, leaves=2)
    )
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )

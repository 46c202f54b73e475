"""Feature vector assembly and gradient-boosted tree training."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from shelfcast.errors import NotEnoughHistory
from shelfcast.model.boosting import Bins, Tree
from shelfcast.model.passes import (
    BLOCK_ROWS,
    boost_single_block,
    boost_distributed,
    to_feature_matrix,
    compute_mean_losses,
)
from shelfcast.model.spark_model import as_spark_model
from shelfcast.schemas import LABEL, PREDICTION
from shelfcast.settings import FeatureSpec, TreeSettings
from shelfcast.sources.scratch import enable_checkpoints, scratch_folder
from shelfcast.sources.shipping import distribute_package

VECTOR = "feature_vector"

# More tasks add fixed overhead but reduce the rows per task. Total cost is lowest when the task count scales
# with the square root of the row count. A pass over binned rows is cheaper per row than a pass over vectors.
SINGLE_TASK_ROWS = 5_000
SINGLE_TASK_BINNED_ROWS = 60_000
MAX_TASK_ROWS = 2_000_000


def assemble_features(encoded_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Assemble the features into a vector column, replacing nulls (e.g. from short series) with 0."""
    feature_exprs = ", ".join(f"coalesce({name}, 0D)" for name in spec.model_columns)
    return encoded_df.withColumn(
        VECTOR, array_to_vector(expr(f"array({feature_exprs})"))
    )


def prepare_training_vectors(
    encoded_df: DataFrame,
    spec: FeatureSpec,
    rows: int,
    key_columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint the vectors and labels of ``rows`` rows, hash-partitioned by ``key_columns``.

    Bin edges come from a seeded sample, which depends on partitioning and row order. Deriving both
    from the training rows alone makes the fit reproducible on any cluster. The checkpoint lets the
    many passes of a fit recover from executor loss without recomputing from the sale lines.
    """
    enable_checkpoints(encoded_df.sparkSession)
    num_partitions = math.ceil(
        max(math.sqrt(rows / SINGLE_TASK_ROWS), rows / MAX_TASK_ROWS, 1)
    )
    hashed_df = encoded_df.withColumn("_place", xxhash64(*key_columns))
    partitioned_df = hashed_df.repartition(
        num_partitions, "_place"
    ).sortWithinPartitions("_place")
    return (
        assemble_features(partitioned_df, spec)
        .select(VECTOR, LABEL, *keep)
        .checkpoint()
    )


def fit_trees(
    vectors_df: DataFrame, settings: TreeSettings, concurrent_fits: int = 1
) -> GBTRegressionModel:
    """Fit one ensemble with squared loss on all rows. ``concurrent_fits`` is the number of fits sharing the cluster."""
    bins, (trees,) = _fit_ensembles(
        vectors_df, vectors_df.count(), [settings], concurrent_fits
    )
    return as_spark_model(
        vectors_df.sparkSession,
        trees,
        bins,
        featuresCol=VECTOR,
        labelCol=LABEL,
        predictionCol=PREDICTION,
        lossType="squared",
        impurity="variance",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        # Spark's squared loss has no 1/2 factor, so every tree after the first is fitted to twice the residual.
        stepSize=settings.learning_rate / 2,
        maxBins=settings.bins,
        seed=settings.seed,
    )


def compute_validation_losses(
    train_df: DataFrame,
    rows: int,
    validation_df: DataFrame,
    candidates: Sequence[TreeSettings],
    power: int,
    folds: int,
) -> dict[TreeSettings, list[float]]:
    """Compute each candidate's mean ``abs(error) ** power`` after each tree, on one of ``folds`` folds.

    Candidates with the same bin count and seed share the binning of, and passes over, the ``rows`` training rows.
    """
    candidate_groups: dict[tuple[int, int], list[TreeSettings]] = {}
    for candidate in sorted(
        candidates, key=lambda settings: (settings.trees, settings.depth)
    ):
        candidate_groups.setdefault((candidate.bins, candidate.seed), []).append(
            candidate
        )
    losses = {}
    for configs in candidate_groups.values():
        bins, ensembles = _fit_ensembles(train_df, rows, configs, folds)
        losses.update(
            zip(
                configs,
                compute_mean_losses(_as_arrays(validation_df), bins, ensembles, power),
            )
        )
    return losses


def _fit_ensembles(
    vectors_df: DataFrame,
    rows: int,
    configs: Sequence[TreeSettings],
    concurrent_fits: int = 1,
) -> tuple[Bins, list[list[Tree]]]:
    """Fit ensembles with the same bins and seed. ``concurrent_fits`` is the number of calls sharing the cluster."""
    if rows == 0:
        raise NotEnoughHistory("there are no training rows")
    for config in configs:
        if (
            min(config.trees, config.min_leaf_rows) < 1
            or config.bins < 2
            or not 0 < config.learning_rate <= 2
        ):
            raise ValueError(f"no trees can be fitted with {config}")
    distribute_package(vectors_df.sparkSession)
    max_bins = min(configs[0].bins, rows)
    fraction = min(max(max_bins**2, 10_000) / rows, 1.0)
    bins = (
        _fit_bins_from_sample(vectors_df, fraction, rows, max_bins, configs[0].seed)
        if fraction < 1 or rows > BLOCK_ROWS
        else None
    )
    if rows <= BLOCK_ROWS:
        return boost_single_block(_as_arrays(vectors_df), bins, configs)
    enable_checkpoints(vectors_df.sparkSession)
    num_tasks = max(
        min(
            math.sqrt(rows / SINGLE_TASK_BINNED_ROWS / concurrent_fits),
            rows / BLOCK_ROWS,
        ),
        rows / MAX_TASK_ROWS,
        2,
    )
    return bins, boost_distributed(
        _as_arrays(vectors_df), math.ceil(num_tasks), bins, configs
    )


def _fit_bins_from_sample(
    vectors_df: DataFrame, fraction: float, rows: int, max_bins: int, seed: int
) -> Bins:
    """Fit bins on the same sample Spark ML would draw. The sample size depends only on the number of bins."""
    spark = vectors_df.sparkSession
    features_jdf = vectors_df.select(VECTOR)._jdf
    sample_seed = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(
        seed
    ).nextInt()
    sample_rdd = features_jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, features_jdf.schema()), spark
    )
    matrix = to_feature_matrix(
        sample_df.select(vector_to_array(VECTOR)).toArrow()[0].combine_chunks()
    )
    return Bins(matrix, fraction * rows, max_bins)


def _as_arrays(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.select(
        vector_to_array(VECTOR).alias("features"),
        col(LABEL).cast("double").alias("label"),
    )


def compute_split_gains(
    spark: SparkSession, trees: GBTRegressionModel
) -> dict[int, float]:
    """Return the reduction in total squared training error from each feature's splits, keyed by feature index.

    A tree with weight ``w`` that was fitted to twice the residual contributes ``w * (1 - w)`` of its
    gain; the first tree contributes its full gain. Spark's built-in importances ignore these weights.
    """
    folder = scratch_folder(spark, "trees")
    trees.save(str(folder))
    gain_factors = lit(
        [1.0, *(weight * (1 - weight) for weight in trees.treeWeights[1:])]
    )
    splits_df = (
        spark.read.parquet(str(folder / "data"))
        .select("treeID", "nodeData.*")
        .where(col("leftChild") >= 0)
    )
    gain = col("gain") * col("rawCount") * gain_factors[col("treeID")]
    return dict(splits_df.groupBy("split.featureIndex").agg(F.sum(gain)).collect())

"""Helpers for staging intermediate results, limiting both recomputation after executor loss and local disk use to one step."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.sources.scratch import ObservedTable, stage

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files as soon as its result is staged, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def stage_with_aggregate(
    df: DataFrame, label: str, agg_expr: Column
) -> tuple[DataFrame, int]:
    """Stage a DataFrame and compute an aggregate in the same pass. A null aggregate is returned as 0."""
    observed = ObservedTable(df, total=agg_expr)
    return stage(observed.table, label), observed["total"] or 0


def choose_group_count(
    spark: SparkSession, total_size: int, max_group_size: int
) -> int:
    """Return enough groups to split ``total_size`` within ``max_group_size``, and at least the shuffle partition count."""
    return max(
        math.ceil(total_size / max_group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))

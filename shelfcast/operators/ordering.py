"""Distributed row numbering and exact quantiles that avoid moving a table or group into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.operators.joins import join_on_keys
from shelfcast.sources.scratch import stage


def add_row_position(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``row_position`` sorted by ``order_by``. Return the result and the row count.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the sizes of
    the preceding partitions. Only one row per partition is collected. ``order_by`` should uniquely
    identify a row, and ``df`` should be cheap to read twice, since range partitioning samples it first.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = stage(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "numbered",
    )
    partition_stats = (
        numbered.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    total_rows = 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total_rows - first_row_id
        total_rows += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return (
        numbered.withColumn("row_position", col("_serial") + offset).drop(
            "_range", "_serial"
        ),
        total_rows,
    )


def add_group_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``group_rank`` (one-based, sorted by ``order_by``) and ``group_size``. Groups may span partitions."""
    numbered, _ = add_row_position(df, [*group_by, *order_by])
    group_stats = numbered.groupBy(*group_by).agg(
        F.min("row_position").alias("_first"), F.count("*").alias("group_size")
    )
    return (
        join_on_keys(numbered, group_stats, group_by)
        .withColumn("group_rank", col("row_position") - col("_first") + 1)
        .drop("row_position", "_first")
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction]
) -> tuple[list[float | None], int]:
    """Return the nearest-rank quantiles (rank ``ceil(p * n)``) of the non-null values, and their count ``n``."""
    # Range partitioning cannot split equal keys, so add a unique tiebreaker to avoid skew on frequent values.
    values = stage(
        df.select(column, monotonically_increasing_id().alias("_tie")).dropna(),
        "values",
    )
    numbered, count = add_row_position(values, [column, "_tie"])
    positions = [max(math.ceil(p * count), 1) - 1 for p in probabilities]
    value_by_position = dict(
        numbered.where(col("row_position").isin(positions))
        .select("row_position", column)
        .collect()
    )
    return [value_by_position.get(position) for position in positions], count

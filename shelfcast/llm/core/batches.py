"""Helpers for running NumPy code on Arrow batches in Spark tasks, with memory use independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from shelfcast.llm.core.arrays import lengths_to_offsets
from shelfcast.sources.shipping import distribute_package

# Process text in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices with total weight at most ``max_weight``. An oversized row gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one slice of texts at a time. ``return_type`` is a DDL string."""
    distribute_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type) for row_slice in slice_texts(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic, or Spark pushes filters on the result below the projection and evaluates the UDF twice.
    return arrow_udf(process_texts, spark_type).asNondeterministic()


def flat_map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, list]],
    result_ddl: str,
    slice_bytes: int,
) -> DataFrame:
    """Flat-map ``text`` to the columns in ``result_ddl``, for results too large to return as a single batch.

    ``func`` takes a slice of texts and returns each output row's source index and the output columns.
    ``text`` is dropped. Other input columns pass through unless a result column has the same name.
    """
    distribute_package(documents.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    source_df = documents.drop(*result_schema.names).withColumn("text", sanitize_text())
    schema = StructType([*source_df.drop("text").schema, *result_schema])
    column_names = schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts(batch["text"], slice_bytes):
                source_indices, columns = func(batch["text"][row_slice])
                passthrough = [
                    column.take(source_indices)
                    for column in batch[row_slice].drop_columns(["text"]).columns
                ]
                yield pa.record_batch([*passthrough, *columns], column_names)

    return source_df.mapInArrow(process_batches, schema)


def apply_per_group(
    groups: GroupedData, func: Callable[..., pa.Table], schema: StructType | str, *args
) -> DataFrame:
    """Apply ``func(*args, rows)`` to each group. The caller must ensure that group sizes are bounded."""

    def process_group(rows: pa.Table) -> pa.Table:
        return func(*args, rows)

    return groups.applyInArrow(process_group, schema)


def to_struct_array(fields: Mapping[str, object]) -> pa.StructArray:
    return pa.record_batch(dict(fields)).to_struct_array()


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing any with the same names."""
    temp_col = field_names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: col(temp_col)[name] for name in field_names}
    )

"""Bucketed document storage that supports filtering rows without shuffling their text.

Deduplication works on small digests and then needs the text of only a few documents. A regular join
would shuffle all the text to find them. Instead, each input partition is written once as a block, which
is one bucket of a table. A row set is represented as one bitmap per block and applied with a bucket join
that shuffles only the bitmaps. Each stored row also gets a row id that is stable across task retries and
independent of ``doc_id``, which may be null or duplicated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    getbit,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from shelfcast.llm.core.batches import distribute_package
from shelfcast.llm.core.staging import get_max_buckets
from shelfcast.sources.scratch import stage_bucketed

BITMAP_SCHEMA = "block long, bitmap array<long>"

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_SLOT_BITS = 33
_SLOT_MASK = (1 << _SLOT_BITS) - 1


class BlockedRows:
    """Bucketed documents. ``rows`` holds ``block``, a unique ``row`` id, the input row as ``document`` and ``derived_columns``."""

    def __init__(self, documents: DataFrame, **derived_columns: Column) -> None:
        spark = documents.sparkSession
        distribute_package(spark)
        partition_count = documents.rdd.getNumPartitions()
        parallelism = spark.sparkContext.defaultParallelism
        if partition_count < parallelism:
            documents = documents.repartition(parallelism)
            partition_count = parallelism
        bucket_keys = _find_bucket_keys(
            spark, min(partition_count, get_max_buckets(spark))
        )
        self._block_of_row = from_json(lit(str(bucket_keys)), "array<long>")[
            shiftright("row", _SLOT_BITS).cast("int")
        ]
        indexed_df = documents.coalesce(len(bucket_keys)).select(
            monotonically_increasing_id().alias("row"),
            struct("*").alias("document"),
            *(column.alias(name) for name, column in derived_columns.items()),
        )
        self.rows = stage_bucketed(
            indexed_df.withColumn("block", self._block_of_row),
            "blocks",
            "block",
            len(bucket_keys),
        )

    def bitmaps(self, row_ids_df: DataFrame) -> DataFrame:
        """Build per-block bitmaps from the ids in the ``row`` column."""

        def build_bitmap(rows: pa.Table) -> pa.Table:
            return build_block_bitmap(rows["block"][0].as_py(), rows["row"].to_numpy())

        block_rows_df = row_ids_df.select("row", self._block_of_row.alias("block"))
        return block_rows_df.groupBy("block").applyInArrow(build_bitmap, BITMAP_SCHEMA)

    def marked(self, bitmaps: DataFrame) -> DataFrame:
        return self._apply(bitmaps, "left_semi")

    def unmarked(self, bitmaps: DataFrame) -> DataFrame:
        return self._apply(bitmaps, "left_anti")

    def at(self, row_ids_df: DataFrame) -> DataFrame:
        """Return the stored rows whose ids appear in the ``row`` column."""
        return self.marked(self.bitmaps(row_ids_df))

    def documents_except(self, row_ids_df: DataFrame) -> DataFrame:
        """Return the input documents with their original columns, excluding the ids in the ``row`` column."""
        return self.unmarked(self.bitmaps(row_ids_df)).select("document.*")

    def _apply(self, bitmaps: DataFrame, how: str) -> DataFrame:
        slot = col("row").bitwiseAND(_SLOT_MASK).cast("int")
        is_set = getbit(get("bitmap", shiftright(slot, 6)), slot.bitwiseAND(63)) == 1
        build_side_df = bitmaps.select(
            col("block").alias("marked_block"), "bitmap"
        ).hint("shuffle_hash")
        return self.rows.join(
            build_side_df, (col("block") == col("marked_block")) & is_set, how
        )


def build_block_bitmap(block_id: int, row_ids: np.ndarray) -> pa.Table:
    """Build one block's ``BITMAP_SCHEMA`` row, with a bit set for each of ``row_ids``."""
    slots = row_ids & _SLOT_MASK
    bits = np.zeros((slots.max(initial=0) // 64 + 1) * 64, bool)
    bits[slots] = True
    return pa.table(
        {
            "block": [block_id],
            "bitmap": [np.packbits(bits, bitorder="little").view("<i8")],
        }
    )


def doc_id_sort_keys() -> list[Column]:
    """Return sort keys that order rows by ``doc_id``, nulls last."""
    return [isnull("doc_id").alias("no_id"), col("doc_id")]


def _find_bucket_keys(spark: SparkSession, bucket_count: int) -> list[int]:
    """Find block ids that hash to distinct buckets, so that bucketing adds no skew to the input partitions."""
    candidates_df = spark.range(64 * bucket_count, numPartitions=1)
    keys_df = candidates_df.groupBy(pmod(F.hash("id"), lit(bucket_count))).agg(
        F.min("id").alias("key")
    )
    return sorted(row.key for row in keys_df.collect())

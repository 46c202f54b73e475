"""Exact substring deduplication with one suffix array per shard (based on Lee et al., 2022).

A *window* is a byte string of the minimum match length. Windows are sharded by content, so all copies
of a window reach the same suffix array regardless of which documents contain them:

1. Each window has an anchor, a shorter substring. Equal windows have equal anchors, so a window whose
   anchor occurs only once is unique and is not sent to any shard.
2. The other windows are routed to the *cell* (a kilobyte of a document) where their anchor first occurs.
   Adjacent windows of a duplicated passage map to the same cell and are shuffled as one segment.
3. A very frequent anchor is a hot key that would overload its cell. Its windows are routed in a second
   pass that uses the whole window as the anchor.
4. Identical segments are deduplicated before the shuffle. Cells are hash-partitioned into shards, and each
   shard's suffix array and longest-common-prefix array identify the first occurrence of each window.

Hashes are used only for routing. Every removal is based on a byte comparison, so the result is exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.core.batches import apply_per_group
from shelfcast.llm.core.blocks import BlockedRows, doc_id_sort_keys
from shelfcast.llm.core.staging import (
    choose_group_count,
    releasing_shuffles,
    stage_with_aggregate,
)
from shelfcast.llm.core.words import WordSpans, make_byte_mask
from shelfcast.llm.dedup.addressing import PART_BITS, find_candidate_spans
from shelfcast.llm.dedup.suffixes import flag_repeated_windows
from shelfcast.sources.scratch import stage


@dataclass(frozen=True)
class ShardingSettings:
    """Tuning options for partitioning windows into shards. These do not affect the result.

    Attributes:
        anchor_bytes: Anchor length. Longer anchors repeat by chance less often, but each text has more of them.
        crowd: Hot key threshold. An anchor with more occurrences than this is not assigned a cell.
        shard_bytes: Average number of text bytes indexed by one suffix array.
    """

    anchor_bytes: int = 32
    crowd: int = 1024
    shard_bytes: int = 1 << 18


def remove_repeated_substrings(
    documents: DataFrame,
    length: int = 100,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower offset in the same
    document. Substrings may overlap, never cross documents and are matched against the original input.
    Null text is treated as empty. Each input row is a separate document: null ids sort last, and ties on id
    are broken by a hash of the text, so one of several identical rows keeps its text. Other columns are
    ignored. Empty input produces empty output.

    Returns:
        One row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges (``start``,
        exclusive ``end``) and the ``kept`` bytes. A range may split a character, so ``kept`` may not be valid UTF-8.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    content = coalesce("text", lit("")).cast("binary")
    with releasing_shuffles(documents.sparkSession):
        blocks = BlockedRows(
            documents.select("doc_id", content.alias("content")),
            precedence=struct(*doc_id_sort_keys(), xxhash64("content").alias("tie")),
        )
        spans = stage(
            _merge_byte_ranges(
                _find_duplicate_windows(blocks, length, sharding), length
            ),
            "spans",
        )
    affected = stage(blocks.bitmaps(spans), "affected")
    unchanged = blocks.unmarked(affected).withColumns(
        {"removed": array(), "kept": col("document.content")}
    )
    deduplicated = blocks.marked(affected).select("row", "document").join(spans, "row")
    deduplicated = deduplicated.withColumn(
        "kept", arrow_udf(_remove_spans, "binary")("document.content", "removed")
    )
    columns = (
        "document.doc_id",
        F.length("document.content").cast("long").alias("n_bytes"),
        "removed",
        "kept",
    )
    return deduplicated.select(*columns).union(unchanged.select(*columns))


def _find_duplicate_windows(
    blocks: BlockedRows, length: int, sharding: ShardingSettings
) -> DataFrame:
    """Return windows with an earlier occurrence as ranges of start offsets: ``row``, ``start`` and exclusive ``stop``."""
    pending = _split_overlapping_parts(blocks.rows, length)
    duplicates = []
    routed_segments = []
    total_bytes = 0
    for anchor_bytes, max_occurrences in (
        (min(sharding.anchor_bytes, length), sharding.crowd),
        (length, math.inf),
    ):
        candidate_spans = find_candidate_spans(
            pending, length, anchor_bytes, max_occurrences
        )
        segments, routed_bytes = _deduplicate_segments(blocks, candidate_spans, length)
        duplicates.append(
            candidate_spans.join(segments, ["row", "start"], "left_anti").select(
                "row", "start", "stop"
            )
        )
        routed_segments.append(segments.where(isnotnull("cell")))
        total_bytes += routed_bytes
        pending = segments.where(isnull("cell"))
        if pending.isEmpty():
            break
    shard_id = pmod(
        xxhash64("cell"),
        lit(
            choose_group_count(pending.sparkSession, total_bytes, sharding.shard_bytes)
        ),
    )
    shards = reduce(DataFrame.union, routed_segments).select(
        shard_id.alias("shard"), "precedence.*", "row", "start", "bytes"
    )
    shard_duplicates = apply_per_group(
        shards.groupBy("shard"),
        _search_shard,
        "row long, start long, stop long",
        length,
    )
    return reduce(DataFrame.union, duplicates, shard_duplicates)


def _split_overlapping_parts(df: DataFrame, length: int) -> DataFrame:
    """Split documents into overlapping parts so that each window is contained in exactly one part."""
    content = col("document.content")
    last_window_start = F.length(content).cast("long") - length
    return (
        df.where(last_window_start >= 0)
        .withColumn(
            "part", explode(sequence(lit(0), shiftright(last_window_start, PART_BITS)))
        )
        .withColumn("start", shiftleft("part", PART_BITS))
        .withColumn(
            "bytes",
            _slice_bytes(content, col("start"), lit((1 << PART_BITS) + length - 1)),
        )
        .select("precedence", "row", "part", "start", "bytes")
    )


def _deduplicate_segments(
    blocks: BlockedRows, candidate_spans: DataFrame, length: int
) -> tuple[DataFrame, int]:
    """Return the first occurrence of each distinct segment per cell, and the total bytes of those assigned a cell."""
    parts = _split_overlapping_parts(
        blocks.at(candidate_spans.select("row").distinct()), length
    ).withColumnRenamed("start", "part_start")
    segment_bytes = _slice_bytes(
        col("bytes"),
        col("start") - col("part_start"),
        col("stop") - col("start") + length - 1,
    )
    first_occurrences = (
        parts.join(candidate_spans, ["row", "part"])
        .select(
            segment_bytes.alias("bytes"),
            "cell",
            struct("precedence", "row", "start").alias("place"),
        )
        .groupBy("bytes", "cell")
        .agg(F.min("place").alias("place"))
        .select("place.*", "cell", "bytes")
    )
    return stage_with_aggregate(
        first_occurrences, "segments", F.sum(when(isnotnull("cell"), F.length("bytes")))
    )


def _merge_byte_ranges(windows: DataFrame, length: int) -> DataFrame:
    """Convert disjoint ranges of window start offsets into sorted, merged byte ranges for each ``row``."""
    window_spec = Window.partitionBy("row").orderBy("start")
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        windows.withColumn("end", col("stop") + length - 1)
        .withColumn(
            "opens", when(lag("end").over(window_spec) >= col("start"), 0).otherwise(1)
        )
        .withColumn(
            "serial",
            F.sum("opens").over(
                window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy("row", "serial")
        .agg(span.alias("span"))
        .groupBy("row")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _slice_bytes(content: Column, start: Column, count: Column) -> Column:
    return substring(content, (start + 1).cast("int"), count.cast("int"))


def _search_shard(length: int, shard: pa.Table) -> pa.Table:
    sorted_shard = shard.sort_by(
        [(key, "ascending") for key in ("no_id", "doc_id", "tie", "row", "start")]
    )
    segments = RaggedArray.of_bytes(sorted_shard["bytes"].combine_chunks())
    runs = WordSpans.of(
        segments.like(flag_repeated_windows(segments, length).view(np.uint8)),
        make_byte_mask(b"\1"),
    )
    segment_indices = runs.per_text(runs.starts).rows
    shift = (sorted_shard["start"].to_numpy() - segments.offsets[:-1])[segment_indices]
    return pa.table(
        {
            "row": sorted_shard["row"].take(segment_indices),
            "start": runs.starts + shift,
            "stop": runs.ends + shift,
        }
    )


def _remove_spans(contents: pa.Array, removed: pa.Array) -> pa.Array:
    def get_remaining_bytes(content: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(content),
        ]
        return b"".join(
            content[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    return pa.array(
        [
            get_remaining_bytes(content.as_py(), spans.as_py())
            for content, spans in zip(contents, removed)
        ],
        pa.binary(),
    )

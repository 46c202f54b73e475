"""Find candidate duplicate windows and assign all copies of a window to the same cell.

Each mapper (``sender``) pre-aggregates the anchor counts for a slice of text and range-partitions them
across reducers (``owner``), so an anchor is shuffled once per slice however often it occurs. The reducers
sum the counts and return the cell assignments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from shelfcast.llm.core.arrays import RaggedArray, run_start_mask
from shelfcast.llm.core.batches import apply_per_group, slice_texts
from shelfcast.llm.core.staging import choose_group_count, stage_with_aggregate
from shelfcast.llm.dedup.anchors import find_anchor_runs
from shelfcast.sources.scratch import scratch_folder, short_lived_scratch
from shelfcast.sources.tables import write_table

# A document is processed in parts of 2 ** 14 windows, and addressed in 2 ** 13 cells of 2 ** 10 windows.
PART_BITS = 14
_CELL_BITS = 10
_CELL_NUMBER_BITS = 13

_HASH_SLICE_BYTES = 1 << 18
_RUNS_PER_MAPPER = 1 << 18
_COUNTS_PER_REDUCER = 1 << 20

_RUN_DTYPE = np.dtype(
    [("row", "<i8"), ("start", "<i4"), ("windows", "<i4"), ("tally", "<i4")]
)
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "<i8"), ("cell", "<i8"), ("count", "<i4")])
# Sentinel cell values for anchors that occur only once and for hot (high-frequency) anchors.
_UNIQUE, _CROWDED = -1, -2


def find_candidate_spans(
    chunks_df: DataFrame, length: int, anchor: int, crowd: float
) -> DataFrame:
    """Find spans of windows with repeated anchors in text chunks given as ``row``, ``start`` and ``bytes``.

    Returns:
        A DataFrame with ``row``, ``part``, the window start offsets from ``start`` to ``stop`` (exclusive),
        and ``cell``. ``cell`` is null for hot anchors, which occur more than ``crowd`` times.
    """
    spark = chunks_df.sparkSession
    output_path = scratch_folder(spark, "stretches")
    with short_lived_scratch(spark):
        texts_df = chunks_df.select("row", "start", "bytes")
        counts_df = texts_df.mapInArrow(
            partial(_count_anchors, length, anchor), "runs binary, tallies binary"
        )
        indexed_df = counts_df.withColumn("sender", monotonically_increasing_id())
        map_output_df, total_bytes = stage_with_aggregate(
            indexed_df, "anchors", F.sum(F.length("tallies"))
        )
        reducer_count = choose_group_count(
            spark, total_bytes, _COUNTS_PER_REDUCER * _ANCHOR_COUNT_DTYPE.itemsize
        )
        messages = map_output_df.drop("runs").mapInArrow(
            partial(_partition_anchor_counts, reducer_count),
            "owner long, sender long, tallies binary",
        )
        replies = apply_per_group(
            messages.groupBy("owner"),
            _assign_cells,
            "owner long, sender long, cells binary",
            crowd,
        )
        cogrouped = (
            map_output_df.drop("tallies")
            .groupBy("sender")
            .cogroup(replies.groupBy("sender"))
        )
        schema = "row long, part long, start long, stop long, cell long"
        return write_table(
            cogrouped.applyInArrow(_merge_adjacent_runs, schema), output_path
        )


def _decode_records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> RaggedArray:
    raw = RaggedArray.of_bytes(pa.chunked_array(column).combine_chunks())
    return RaggedArray(raw.values.view(dtype), raw.offsets // dtype.itemsize)


def _aggregate_anchor_counts(
    anchors: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's minimum cell and total count, sorted by anchor, and each input's index into that result."""
    order = np.argsort(anchors)
    is_first = run_start_mask(anchors[order])
    group_starts = np.flatnonzero(is_first)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    totals = np.minimum(
        np.add.reduceat(counts[order], group_starts, dtype=np.int64),
        np.iinfo(np.int32).max,
    )
    return (
        np.rec.fromarrays(
            [
                anchors[order[group_starts]],
                np.minimum.reduceat(cells[order], group_starts),
                totals,
            ],
            _ANCHOR_COUNT_DTYPE,
        ),
        inverse,
    )


def _count_anchors(
    length: int, anchor: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_map_output(buffered_runs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchors, row_ids, starts, window_counts = map(
            np.concatenate, zip(*buffered_runs)
        )
        cells = row_ids << _CELL_NUMBER_BITS | (starts >> _CELL_BITS) % (
            1 << _CELL_NUMBER_BITS
        )
        anchor_counts, inverse = _aggregate_anchor_counts(
            anchors, cells, np.ones_like(cells)
        )
        runs = np.rec.fromarrays([row_ids, starts, window_counts, inverse], _RUN_DTYPE)
        return pa.record_batch(
            {"runs": [runs.tobytes()], "tallies": [anchor_counts.tobytes()]}
        )

    pending, run_count = [], 0
    for batch in batches:
        row_ids, offsets = batch["row"].to_numpy(), batch["start"].to_numpy()
        for row_slice in slice_texts(batch["bytes"], _HASH_SLICE_BYTES):
            anchors, chunk_indices, starts, window_counts = find_anchor_runs(
                RaggedArray.of_bytes(batch["bytes"][row_slice]), length, anchor
            )
            pending.append(
                (
                    anchors,
                    row_ids[row_slice][chunk_indices],
                    offsets[row_slice][chunk_indices] + starts,
                    window_counts,
                )
            )
            run_count += len(anchors)
            if run_count >= _RUNS_PER_MAPPER:
                yield build_map_output(pending)
                pending, run_count = [], 0
    if pending:
        yield build_map_output(pending)


def _partition_anchor_counts(
    owners: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mapper_id, anchor_counts in zip(
            batch["sender"], _decode_records(batch["tallies"], _ANCHOR_COUNT_DTYPE)
        ):
            reducer_ids = np.minimum(
                anchor_counts["anchor"] // (np.iinfo(np.int64).max // owners),
                owners - 1,
            )
            group_starts = np.flatnonzero(run_start_mask(reducer_ids))
            payloads = RaggedArray(
                anchor_counts.view(np.uint8),
                np.append(group_starts, len(reducer_ids))
                * _ANCHOR_COUNT_DTYPE.itemsize,
            ).to_binary()
            yield pa.record_batch(
                {
                    "owner": reducer_ids[group_starts],
                    "sender": pa.repeat(mapper_id, len(group_starts)),
                    "tallies": payloads,
                }
            )


def _assign_cells(crowd: float, messages: pa.Table) -> pa.Table:
    partial_counts = _decode_records(messages["tallies"], _ANCHOR_COUNT_DTYPE)
    totals, inverse = _aggregate_anchor_counts(
        *(partial_counts.values[name].copy() for name in _ANCHOR_COUNT_DTYPE.names)
    )
    cells = np.select(
        [totals["count"] == 1, totals["count"] > crowd],
        [_UNIQUE, _CROWDED],
        totals["cell"],
    )
    return messages.select(["owner", "sender"]).append_column(
        "cells", partial_counts.like(cells[inverse]).to_binary()
    )


def _merge_adjacent_runs(sender: pa.Table, replies: pa.Table) -> pa.Table:
    """Merge adjacent runs that are in the same document part and assigned to the same cell."""
    runs = _decode_records(sender["runs"], _RUN_DTYPE).values
    cells = _decode_records(
        replies.sort_by("owner")["cells"], _ANCHOR_COUNT_DTYPE["cell"]
    ).values[runs["tally"]]
    runs = runs[cells != _UNIQUE]
    cells = cells[cells != _UNIQUE]
    row_ids = runs["row"]
    starts = runs["start"].astype(np.int64)
    stops = starts + runs["windows"]
    parts = starts >> PART_BITS
    is_hot = cells == _CROWDED
    is_span_start = (
        run_start_mask(row_ids, parts, cells) | (starts != np.roll(stops, 1)) | is_hot
    )
    spans = {
        "row": row_ids[is_span_start],
        "part": parts[is_span_start],
        "start": starts[is_span_start],
        "stop": stops[np.roll(is_span_start, -1)],
    }
    return pa.table(
        spans | {"cell": pa.array(cells[is_span_start], mask=is_hot[is_span_start])}
    )

"""Boosting passes over the training data, run as Spark jobs on binned blocks with one byte per feature value."""

from __future__ import annotations

import gc
import pickle
import socket
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, suppress
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from shelfcast.model.boosting import Bins, Block, Histograms, Tree, boost
from shelfcast.settings import TreeSettings

BLOCK_ROWS = 250_000

# Cached blocks are smaller so that the memory used to read one can be reused for the next.
CACHED_BLOCK_ROWS = 50_000

# Each fit stores a prediction per row, so this limits cache usage during a hyperparameter search.
FITS_PER_PASS = 5

# Reapplying a few trees in every pass is cheaper than caching new predictions after each tree.
TREES_PER_CACHE = 4
CACHES_PER_CHECKPOINT = 30

# Blocks are already pickled. At the default storage level, every pass would have to decompress and copy them first.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class DistributedRows:
    """Training blocks cached on the executors. Each task aggregates its blocks and returns only the histograms."""

    def __init__(self, blocks: RDD[Block]) -> None:
        self._blocks = blocks
        self._caches: list[RDD[Block]] = []
        self._cache_count = 0
        self._pending: list[Mapping[int, Tree]] = []

    def histograms(
        self, trees: Mapping[int, Tree], nodes: Mapping[int, set[int]]
    ) -> Histograms:
        aggregate_partition = partial(
            _count, trees, nodes, pending=tuple(self._pending)
        )
        result = _sum_histograms(
            self._blocks.mapPartitions(aggregate_partition).collect()
        )
        self._release(keep=1)
        return result

    def add(self, trees: Mapping[int, Tree]) -> None:
        self._pending.append(trees)
        if len(self._pending) == TREES_PER_CACHE:
            self._blocks, self._pending = self._current().persist(CACHE_LEVEL), []
            self._caches.append(self._blocks)
            self._cache_count += 1
            if self._cache_count % CACHES_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()

    def close(self) -> None:
        self._release(keep=0)

    def _current(self) -> RDD[Block]:
        return self._blocks.map(partial(_apply_pending_trees, tuple(self._pending)))

    def _release(self, keep: int) -> None:
        while len(self._caches) > keep:
            self._caches.pop(0).unpersist()


def boost_distributed(
    rows: DataFrame, num_tasks: int, bins: Bins, configs: Sequence[TreeSettings]
) -> list[list[Tree]]:
    """Fit ensembles on the ``features`` and ``label`` columns, with one job of ``num_tasks`` tasks per tree level."""
    serialized_df = _assign_partitions(rows, num_tasks).mapInArrow(
        partial(_serialize_blocks, bins), "content binary"
    )
    blocks = serialized_df.rdd.map(lambda row: pickle.loads(row.content)).persist(
        CACHE_LEVEL
    )
    try:
        ensembles = []
        for group in _batch_fits(configs):
            with closing(DistributedRows(blocks)) as distributed_rows:
                ensembles += boost(distributed_rows, bins, group, carry_over=True)
        return ensembles
    finally:
        blocks.unpersist()


def boost_single_block(
    rows: DataFrame, bins: Bins | None, configs: Sequence[TreeSettings]
) -> tuple[Bins, list[list[Tree]]]:
    """Fit ensembles on at most one block of rows in a single task, with no histogram exchange between levels.

    If ``bins`` is ``None``, the bin edges are computed from all rows.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = map(
            np.concatenate, zip(*map(_to_features_and_labels, batches))
        )
        resolved_bins = bins or Bins(
            features, len(labels), min(configs[0].bins, len(labels))
        )
        codes = resolved_bins.codes(features)
        ensemble_groups = [
            boost(Block(codes, labels, resolved_bins.sizes), resolved_bins, group)
            for group in _batch_fits(configs)
        ]
        yield _pickle_to_batch(
            (resolved_bins, [trees for group in ensemble_groups for trees in group])
        )

    return pickle.loads(
        _assign_partitions(rows, 1)
        .mapInArrow(fit_partition, "content binary")
        .collect()[0]
        .content
    )


def compute_mean_losses(
    rows: DataFrame, bins: Bins, ensembles: Sequence[Sequence[Tree]], power: int
) -> list[list[float]]:
    """Compute each ensemble's mean ``abs(error) ** power`` after each of its trees."""

    def sum_partition_losses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        loss_sums = [np.zeros(len(trees)) for trees in ensembles]
        for block in _blocks(bins, batches):
            labels = block.labels
            row_count += len(labels)
            for ensemble_losses, trees in zip(loss_sums, ensembles):
                block.predictions.clear()
                for step, tree in enumerate(trees):
                    block.add({0: tree})
                    ensemble_losses[step] += (
                        np.abs(labels - block.predictions[0]) ** power
                    ).sum()
        yield _pickle_to_batch((row_count, loss_sums))

    row_counts, loss_sums = zip(
        *(
            pickle.loads(row.content)
            for row in rows.mapInArrow(sum_partition_losses, "content binary").collect()
        )
    )
    return [
        (sum(partial_sums) / sum(row_counts)).tolist()
        for partial_sums in zip(*loss_sums)
    ]


def to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _assign_partitions(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Assign whole partitions to tasks round-robin, preserving order so floating-point sums match on any cluster."""
    assigned_df = rows.withColumns(
        {
            "_task": spark_partition_id() % num_tasks,
            "_place": monotonically_increasing_id(),
        }
    )
    return (
        assigned_df.repartitionById(num_tasks, "_task")
        .sortWithinPartitions("_place")
        .select(*rows.columns)
    )


def _to_features_and_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = to_feature_matrix(batch["features"])
    labels = batch["label"].to_numpy(zero_copy_only=False)
    if not (np.isfinite(features).all() and np.isfinite(labels).all()):
        raise ValueError("features and labels must not be null, NaN or infinite")
    return features, labels


def _blocks(bins: Bins, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    codes = np.empty((len(bins.sizes), 0), np.uint8)
    labels = np.empty(0)
    for features, batch_labels in map(_to_features_and_labels, batches):
        codes = np.hstack([codes, bins.codes(features)])
        labels = np.hstack([labels, batch_labels])
        while len(labels) >= CACHED_BLOCK_ROWS:
            yield Block(
                codes[:, :CACHED_BLOCK_ROWS].copy(),
                labels[:CACHED_BLOCK_ROWS],
                bins.sizes,
            )
            codes = codes[:, CACHED_BLOCK_ROWS:]
            labels = labels[CACHED_BLOCK_ROWS:]
    if len(labels):
        yield Block(codes, labels, bins.sizes)


def _serialize_blocks(
    bins: Bins, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(_pickle_to_batch, _blocks(bins, batches))


def _pickle_to_batch(content: object) -> pa.RecordBatch:
    return pa.record_batch({"content": [pickle.dumps(content)]})


def _batch_fits(configs: Sequence[TreeSettings]) -> list[Sequence[TreeSettings]]:
    return [
        configs[start : start + FITS_PER_PASS]
        for start in range(0, len(configs), FITS_PER_PASS)
    ]


def _apply_pending_trees(pending: Iterable[Mapping[int, Tree]], block: Block) -> Block:
    for trees in pending:
        block.add(trees)
    return block


def _count(
    trees: Mapping[int, Tree],
    nodes: Mapping[int, set[int]],
    blocks: Iterable[Block],
    pending: Sequence[Mapping[int, Tree]] = (),
) -> list[Histograms]:
    _enable_tcp_nodelay()
    _freeze_gc()
    return [
        _sum_histograms(block.histograms(trees, nodes, pending) for block in blocks)
    ]


@cache
def _enable_tcp_nodelay() -> None:
    """Disable Nagle's algorithm: waiting for an ACK to send the end of a worker's result takes longer than a pass."""
    for obj in gc.get_objects():
        if type(obj) is socket.socket:
            # Closed and non-TCP sockets reject the option and do not need it.
            with suppress(OSError):
                obj.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from the worker's per-task GC; scanning loaded libraries takes longer than a pass."""
    gc.collect()
    gc.freeze()


def _sum_histograms(partial_histograms: Iterable[Histograms]) -> Histograms:
    total: Histograms = {}
    for histograms in partial_histograms:
        for key, histogram in histograms.items():
            total[key] = total.get(key, 0.0) + histogram
    return total

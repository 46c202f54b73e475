"""Bounded lists of the nearest neighbours found so far, updated by both graph construction and search.

A ``NEIGHBOUR_LIST_SCHEMA`` row holds either a ``node``'s current list, with its ``code`` set, or candidates
for that list, with a null ``code``. ``steps`` records the step in which each link was first found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, get, isnull, lit

from shelfcast.llm.core.arrays import RaggedArray, run_start_mask
from shelfcast.llm.core.staging import stage_with_aggregate

NEIGHBOUR_LIST_SCHEMA = (
    "node long, code binary, links array<long>, scores array<float>, steps array<int>"
)

# The lists are rewritten on every step, so avoid producing many small files.
_LINKS_PER_FILE = 1 << 20


def pack_codes(dimensions: int, vectors: pa.Array) -> pa.Array:
    """Encode vectors as the half-precision unit vectors used during search. Shorter vectors are zero-padded."""
    unit_vectors = normalize_rows(to_dense_matrix(vectors, dimensions)).astype("<f2")
    return RaggedArray(
        unit_vectors.ravel(), np.arange(len(vectors) + 1) * dimensions
    ).to_binary()


def unpack_codes(codes: pa.Array, dimensions: int) -> np.ndarray:
    """Decode codes into a matrix with one unit vector per row. Each binary value may hold several codes."""
    vectors = (
        RaggedArray.of_bytes(codes)
        .values.view("<f2")
        .astype(np.float32)
        .reshape(-1, dimensions)
    )
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


def to_dense_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    components = RaggedArray.of_lists(vectors)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[components.rows, components.places] = components.values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by a power of two to avoid overflow and underflow."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def admission_threshold(size: int) -> Column:
    """Return the score a candidate must exceed to enter a list of at most ``size`` links."""
    return coalesce(get("scores", size - 1), lit(float("-inf")).cast("float"))


def merge_candidates(
    lists: DataFrame, list_count: int, candidates: DataFrame, size: int, step: int
) -> tuple[DataFrame, int]:
    """Merge candidates into the neighbour lists. Return the staged lists and the number of links added in ``step``."""
    file_count = max(
        list_count * size // _LINKS_PER_FILE,
        lists.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_rows = (
        lists.union(candidates)
        .repartition("node")
        .sortWithinPartitions("node", isnull("code"))
    )
    merged = sorted_rows.mapInArrow(
        partial(_merge_sorted, size), NEIGHBOUR_LIST_SCHEMA
    ).coalesce(file_count)
    return stage_with_aggregate(
        merged, "lists", F.sum(F.size("steps") - F.size(array_remove("steps", step)))
    )


def build_candidate_batch(
    nodes: np.ndarray, links: np.ndarray, scores: np.ndarray, size: int, step: int
) -> pa.RecordBatch:
    """Build one candidate row per distinct node with its top ``size`` links, so even hub nodes produce few rows."""
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    steps = np.full(len(links), step, np.int32)
    return _select_top_links(
        unique_nodes,
        pa.nulls(len(unique_nodes), pa.binary()),
        node_idx,
        links,
        scores,
        steps,
        size,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    combine: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda rows: rows,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. ``combine`` is applied to each batch first."""
    pending = None
    for batch in filter(len, batches):
        rows = combine(
            batch
            if pending is None
            else pa.concat_batches([pending.cast(batch.schema), batch])
        )
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = rows[last_group_start:]
        if last_group_start:
            yield rows[:last_group_start]
    if pending is not None:
        yield pending


def _merge_sorted(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_first = run_start_mask(batch["node"].to_numpy())
        current_lists = batch.filter(is_first)
        links, scores, steps = (
            RaggedArray.of_lists(batch[name]) for name in ("links", "scores", "steps")
        )
        node_idx = np.repeat(np.cumsum(is_first) - 1, links.lengths)
        return _select_top_links(
            current_lists["node"],
            current_lists["code"],
            node_idx,
            links.values,
            scores.values,
            steps.values,
            size,
        )

    return rebatch_by_key(batches, "node", merge_batch)


def _select_top_links(
    nodes: np.ndarray | pa.Array,
    codes: pa.Array,
    node_idx: np.ndarray,
    links: np.ndarray,
    scores: np.ndarray,
    steps: np.ndarray,
    size: int,
) -> pa.RecordBatch:
    """Select the top ``size`` distinct links for each node.

    Deduplication keeps the first occurrence, so an existing link takes precedence over a candidate.
    """
    link_order = np.lexsort((links, node_idx))
    unique_idx = link_order[run_start_mask(node_idx[link_order], links[link_order])]
    score_order = unique_idx[np.lexsort((-scores[unique_idx], node_idx[unique_idx]))]
    top_idx = RaggedArray.by_row(score_order, node_idx[score_order], len(nodes)).head(
        size
    )
    columns = (
        top_idx.like(values[top_idx.values]).to_lists()
        for values in (links, scores, steps)
    )
    return pa.record_batch(
        [nodes, codes, *columns], ["node", "code", "links", "scores", "steps"]
    )

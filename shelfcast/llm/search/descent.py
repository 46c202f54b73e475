"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each step joins every node to the vectors of
its neighbours and some of its reverse neighbours. These are compared pairwise (the local join), and each
receives candidates that are closer than its current farthest neighbour. All neighbour lists are bounded,
so each step is linear in the number of nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from shelfcast.llm.core.arrays import RaggedArray, run_start_mask
from shelfcast.llm.core.staging import choose_group_count, get_max_buckets
from shelfcast.llm.search.lists import (
    NEIGHBOUR_LIST_SCHEMA,
    admission_threshold,
    merge_candidates,
    build_candidate_batch,
    unpack_codes,
    rebatch_by_key,
)
from shelfcast.operators.joins import join_on_keys
from shelfcast.sources.scratch import stage_bucketed

_BYTES_PER_TASK = 1 << 26
_CANDIDATES_PER_LOCAL_JOIN = 8


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for NN-descent graph construction.

    Attributes:
        degree: Number of links per node, and the maximum number of reverse links to follow.
        far_links: Number of links retained from the initial random graph so that a search can leave a cluster.
        settled: Convergence threshold. Iteration stops when a step changes at most this fraction of all links.
    """

    degree: int = 24
    far_links: int = 4
    max_steps: int = 12
    settled: float = 0.05

    def random_group(self, node_count: int, seed: Column) -> Column:
        """Hash nodes into groups of roughly neighbourhood size, with a different assignment for each ``seed``."""
        group_count = max(math.ceil(node_count / (2 * self.degree)), 1)
        return (
            pmod(xxhash64("node", seed), lit(group_count))
            + seed.cast("long") * group_count
        )


def init_neighbour_lists(nodes: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each (``node``, ``code``) row."""
    element_types = {"links": "long", "scores": "float", "steps": "int"}
    return nodes.select(
        "node",
        "code",
        *(
            array().cast(f"array<{dtype}>").alias(name)
            for name, dtype in element_types.items()
        ),
    )


def build_graph(
    nodes: DataFrame, node_count: int, dimensions: int, settings: NNDescentSettings
) -> DataFrame:
    """Build a table of each ``node``, its ``members`` (itself, forward and reverse neighbours) and their ``codes``.

    The table is bucketed by node and stores the neighbours' vectors, so each search hop is a single join
    that does not shuffle the graph.
    """
    partition_count = choose_group_count(
        nodes.sparkSession,
        node_count * 2 * settings.degree * 2 * dimensions,
        _BYTES_PER_TASK,
    )

    def join_vectors(neighbourhoods: DataFrame, graph: DataFrame) -> DataFrame:
        vectors = graph.select(
            "node", "code", admission_threshold(settings.degree).alias("to_beat")
        )
        joined = join_on_keys(neighbourhoods, vectors, ["node"]).repartition(
            partition_count, "host"
        )
        return joined.sortWithinPartitions("host", "node", "is_new")

    def run_step(
        neighbourhoods: DataFrame, graph: DataFrame, step: int
    ) -> tuple[DataFrame, int]:
        local_join = partial(_run_local_join, dimensions, settings.degree, step)
        candidates = join_vectors(neighbourhoods, graph).mapInArrow(
            local_join, NEIGHBOUR_LIST_SCHEMA
        )
        return merge_candidates(graph, node_count, candidates, settings.degree, step)

    seeds = sequence(lit(0), lit((settings.degree - 1) // _CANDIDATES_PER_LOCAL_JOIN))
    seeded_nodes = nodes.select("node", explode(seeds).alias("draw"))
    host = settings.random_group(node_count, col("draw")).alias("host")
    graph, _ = run_step(
        seeded_nodes.select(host, "node", lit(True).alias("is_new")),
        init_neighbour_lists(nodes),
        0,
    )
    self_and_far_links = explode(
        array_append(F.slice("links", 1, settings.far_links), col("node"))
    )
    retained_edges = graph.select(
        col("node").alias("host"),
        self_and_far_links.alias("node"),
        lit(False).alias("is_new"),
    )
    for step in range(1, settings.max_steps + 1):
        graph, update_count = run_step(
            _build_neighbourhoods(graph, step - 1, settings.degree), graph, step
        )
        if update_count <= settings.settled * node_count * settings.degree:
            break

    final_neighbourhoods = join_vectors(
        _build_neighbourhoods(graph, -1, settings.degree).union(retained_edges), graph
    )
    adjacency_lists = final_neighbourhoods.mapInArrow(
        _collect_members, "node long, members array<long>, codes binary"
    )
    return stage_bucketed(
        adjacency_lists,
        "graph",
        "node",
        min(partition_count, get_max_buckets(nodes.sparkSession)),
    )


def _build_neighbourhoods(graph: DataFrame, last_step: int, degree: int) -> DataFrame:
    """Pair each ``host`` with its neighbours and up to ``degree`` reverse neighbours (new first, then nearest)."""
    edges = graph.select("node", inline(arrays_zip("links", "scores", "steps")))
    edges = edges.withColumn("is_new", col("steps") == last_step)
    # Spark also applies this limit in each task before the shuffle, which limits skew from hub nodes.
    rank = row_number().over(
        Window.partitionBy("links").orderBy(desc("is_new"), desc("scores"), "node")
    )
    reverse_edges = (
        edges.withColumn("place", rank)
        .where(col("place") <= degree)
        .select("links", "node", "is_new")
    )
    return (
        edges.select("node", "links", "is_new")
        .union(reverse_edges)
        .toDF("host", "node", "is_new")
    )


def _iter_neighbourhood_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield batches of complete, deduplicated neighbourhoods, along with their members grouped by host."""
    for batch in rebatch_by_key(batches, "host"):
        batch = batch.filter(
            run_start_mask(batch["host"].to_numpy(), batch["node"].to_numpy())
        )
        offsets = np.append(
            np.flatnonzero(run_start_mask(batch["host"].to_numpy())), len(batch)
        )
        yield batch, RaggedArray(batch["node"].to_numpy(), offsets)


def _run_local_join(
    dimensions: int, degree: int, step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the members of each neighbourhood pairwise and yield the top candidates for each member.

    Pairs in which neither member is new have already been compared and are excluded.
    """
    for batch, members in _iter_neighbourhood_batches(batches):
        group_idx = members.rows
        positions = members.places
        max_members = members.lengths.max()
        vectors = np.zeros((len(members), max_members, dimensions), np.float32)
        vectors[group_idx, positions] = unpack_codes(batch["code"], dimensions)
        is_new = np.zeros((len(members), max_members), bool)
        is_new[group_idx, positions] = batch["is_new"].to_numpy(zero_copy_only=False)

        scores = (vectors @ vectors.transpose(0, 2, 1))[group_idx, positions]
        is_member = np.arange(max_members) < members.lengths[group_idx, None]
        is_new_pair = is_new[group_idx] | is_new[group_idx, positions, None]
        is_candidate = (
            is_member & is_new_pair & (scores > batch["to_beat"].to_numpy()[:, None])
        )
        is_candidate[np.arange(len(batch)), positions] = False
        scores[~is_candidate] = -np.inf
        is_candidate &= (
            scores
            >= np.sort(scores)[:, -min(_CANDIDATES_PER_LOCAL_JOIN, max_members), None]
        )
        member_idx, candidate_pos = np.nonzero(is_candidate)
        links = members.values[members.offsets[group_idx[member_idx]] + candidate_pos]
        yield build_candidate_batch(
            members.values[member_idx],
            links,
            scores[member_idx, candidate_pos],
            degree,
            step,
        )


def _collect_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, members in _iter_neighbourhood_batches(batches):
        codes = RaggedArray.of_bytes(batch["code"])
        concatenated_codes = RaggedArray(
            codes.values, codes.offsets[members.offsets]
        ).to_binary()
        hosts = batch["host"].take(members.offsets[:-1])
        yield pa.record_batch(
            {"node": hosts, "members": members.to_lists(), "codes": concatenated_codes}
        )

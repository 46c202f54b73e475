"""Approximate nearest neighbours by cosine similarity, using greedy beam search on an NN-descent graph.

Identical vectors share one node so that duplicates cannot fill each other's neighbour lists. All queries
traverse the graph together: each keeps a beam of the nearest nodes seen so far, and each hop is a single
join that expands the nodes added in the previous hop. The search ends when no beam changes. Traversal uses
half-precision unit vectors; final scores and ranks use the original vectors in double precision.

The required beam width depends on the data and grows with its size. The search therefore estimates recall
against a brute-force search for a sample of the queries, and widens the beams until recall is sufficient.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.core.batches import distribute_package, slice_by_weight
from shelfcast.llm.core.staging import releasing_shuffles, stage_with_aggregate
from shelfcast.llm.search.descent import (
    NNDescentSettings,
    build_graph,
    init_neighbour_lists,
)
from shelfcast.llm.search.lists import (
    NEIGHBOUR_LIST_SCHEMA,
    to_dense_matrix,
    admission_threshold,
    merge_candidates,
    pack_codes,
    build_candidate_batch,
    normalize_rows,
    unpack_codes,
)
from shelfcast.operators.joins import join_on_keys
from shelfcast.sources.scratch import ObservedTable, stage

logger = logging.getLogger(__name__)

_NUM_SALTS = 16
_COMPONENTS_PER_SLICE = 1 << 19
# Single-precision scores that differ by less than this count as tied.
_SCORE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class BeamSearchSettings:
    """Beam width and recall settings for a search.

    Attributes:
        width: Initial number of nodes kept per query. Doubled, up to ``max_width``, while recall is below
            ``min_recall``. If the target is still not met, a warning reports the recall achieved.
        probes: Maximum number of queries sampled to estimate recall.
    """

    width: int = 256
    max_width: int = 8192
    min_recall: float = 0.95
    probes: int = 256


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one finite, non-zero ``vector`` of doubles per ``vec_id``, keeping the smallest for duplicate ids."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    valid_embeddings = embeddings.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


class NeighbourIndex:
    """A graph index over (``vec_id``, ``embedding``) rows that returns up to ``neighbours`` results per query.

    Rows are dropped if the id is null, or if the vector is null, empty, zero, or contains a null or
    non-finite component. Ids are deduplicated, keeping the smallest vector. Shorter vectors are
    zero-padded. Other columns are ignored. An empty input produces no results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        neighbours: int = 5,
        descent: NNDescentSettings = NNDescentSettings(),
    ) -> None:
        self._spark = embeddings.sparkSession
        self._neighbours = neighbours
        self._descent = descent
        distribute_package(self._spark)
        with releasing_shuffles(self._spark):
            nodes = _deduplicate_vectors(
                select_valid_vectors(embeddings), neighbours + 1
            )
            observed = ObservedTable(
                nodes, nodes=F.count("*"), dimensions=F.max(F.size("vector"))
            )
            self._nodes = stage(observed.table, "nodes")
            self._count = observed["nodes"]
            self._dimensions = observed["dimensions"] or 1
            self._graph = build_graph(
                self._with_code(self._nodes), self._count, self._dimensions, descent
            )

    def search(
        self, queries: DataFrame, settings: BeamSearchSettings = BeamSearchSettings()
    ) -> DataFrame:
        """Find approximate nearest neighbours for each valid row of ``queries``, excluding the query's own id.

        Each query starts from its own vector, if it is in the graph, and from one entry node chosen by hash.

        Returns:
            ``query_id``, one-based ``rank``, ``vec_id`` and the cosine ``score``. Ties go to the smaller id.
        """
        with releasing_shuffles(self._spark):
            queries = stage(select_valid_vectors(queries), "queries")
            searches, search_count = stage_with_aggregate(
                self._searches(queries), "searches", F.count("*")
            )
            beams = self._walk(searches, search_count, settings)
        return self._ranked(
            queries, self._rescored(searches.select("node", "vector"), beams)
        )

    def _with_code(self, df: DataFrame) -> DataFrame:
        dimensions = self._dimensions

        def encode_vectors(vectors: pa.Array) -> pa.Array:
            return pack_codes(dimensions, vectors)

        return df.withColumn(
            "code",
            arrow_udf(encode_vectors, "binary")(F.slice("vector", 1, dimensions)),
        )

    def _searches(self, queries: DataFrame) -> DataFrame:
        """Create one search per distinct query vector, keyed by ``node``, with its entry points in ``links``."""
        group = self._descent.random_group(self._count, lit(0)).alias("group")
        entry_points = self._nodes.groupBy(group).agg(F.min("node").alias("entry"))
        return self._with_code(
            queries.groupBy("vector")
            .agg(F.min("vec_id").alias("node"))
            .join(
                self._nodes.select("vector", col("node").alias("home")),
                "vector",
                "left",
            )
            .select("*", group)
            .join(entry_points, "group", "left")
            .select(
                "node", "vector", array_compact(array("home", "entry")).alias("links")
            )
        )

    def _walk(
        self, searches: DataFrame, search_count: int, settings: BeamSearchSettings
    ) -> DataFrame:
        """Run beam search and return the final beam for each search."""
        width = max(settings.width, self._neighbours + 1)
        ground_truth = self._true_bars(searches, settings.probes)
        beams = init_neighbour_lists(searches)
        frontier = searches.withColumn("to_beat", lit(float("-inf")).cast("float"))
        for hop in count():
            visits = frontier.select(
                col("node").alias("search"),
                "code",
                "to_beat",
                explode("links").alias("node"),
            )
            expanded = self._graph.join(visits.hint("shuffle_hash"), "node")
            candidates = expanded.mapInArrow(
                partial(_score_members, self._dimensions, width, hop),
                NEIGHBOUR_LIST_SCHEMA,
            )
            beams, update_count = merge_candidates(
                beams, search_count, candidates, width, hop
            )
            to_expand = F.filter("links", lambda _, idx: get("steps", idx) == hop)
            if not update_count:
                recall = self._recall(beams, ground_truth)
                if recall >= settings.min_recall or width >= min(
                    settings.max_width, self._count
                ):
                    level = (
                        logging.INFO
                        if recall >= settings.min_recall
                        else logging.WARNING
                    )
                    logger.log(
                        level, "Recall is %.3f with beams of %d nodes", recall, width
                    )
                    return beams
                width, to_expand = 2 * width, col("links")
            frontier = beams.withColumns(
                {"links": to_expand, "to_beat": admission_threshold(width)}
            )

    def _true_bars(self, searches: DataFrame, sample_size: int) -> DataFrame:
        """Compute ground truth for a bounded sample of searches: the true neighbours' count and lowest score."""
        sample = (
            searches.orderBy(xxhash64("node"), "node")
            .limit(sample_size)
            .select("node", "code")
            .toArrow()
        )
        brute_force = partial(
            _brute_force_search, sample, self._dimensions, self._neighbours + 1
        )
        candidates = (
            self._with_code(self._nodes)
            .select("node", "code")
            .mapInArrow(brute_force, NEIGHBOUR_LIST_SCHEMA)
        )
        empty_lists = init_neighbour_lists(self._spark.createDataFrame(sample))
        true_neighbours, _ = merge_candidates(
            empty_lists, len(sample), candidates, self._neighbours + 1, 0
        )
        return true_neighbours.select(
            "node", F.size("links").alias("wanted"), array_min("scores").alias("bar")
        )

    def _recall(self, beams: DataFrame, ground_truth: DataFrame) -> float:
        hit_count = F.size(
            F.filter("scores", lambda score: score >= col("bar") - _SCORE_TOLERANCE)
        )
        avg_misses = avg(greatest(col("wanted") - hit_count, lit(0)))
        return (
            1
            - (
                beams.join(broadcast(ground_truth), "node").agg(avg_misses).first()[0]
                or 0
            )
            / self._neighbours
        )

    def _rescored(self, searches: DataFrame, beams: DataFrame) -> DataFrame:
        """Rerank each query vector's beam by exact cosine similarity, keeping ``neighbours + 1`` rows in ``nearest``."""
        candidates = beams.select("node", explode("links").alias("found")).join(
            searches, "node"
        )
        nodes = self._nodes.select(
            col("node").alias("found"), col("vector").alias("other"), "ids"
        )
        scored = join_on_keys(candidates, nodes, ["found"]).select(
            "node",
            "ids",
            arrow_udf(_cosine_similarities, "double")("vector", "other").alias("score"),
        )
        sorted_by_score = sort_array(
            collect_list(struct((-col("score")).alias("farness"), "vec_id", "score"))
        )
        top_neighbours = (
            scored.withColumn("vec_id", explode("ids"))
            .groupBy("node")
            .agg(F.slice(sorted_by_score, 1, self._neighbours + 1).alias("nearest"))
        )
        return top_neighbours.join(searches, "node")

    def _ranked(self, queries: DataFrame, results: DataFrame) -> DataFrame:
        query_results = join_on_keys(
            queries.withColumnRenamed("vec_id", "query_id"), results, ["vector"]
        )
        non_self_matches = F.filter(
            "nearest", lambda row: row["vec_id"] != col("query_id")
        )
        exploded = query_results.select(
            "query_id", posexplode(F.slice(non_self_matches, 1, self._neighbours))
        )
        return exploded.select(
            "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
        )


def _deduplicate_vectors(vectors: DataFrame, max_ids: int) -> DataFrame:
    """Return one ``node`` per distinct ``vector`` with its ``max_ids`` smallest ``ids``; no others can be in a result."""
    salted = vectors.withColumn("salt", pmod(xxhash64("vec_id"), lit(_NUM_SALTS)))
    rank = row_number().over(Window.partitionBy("vector", "salt").orderBy("vec_id"))
    return (
        salted.withColumn("place", rank)
        .where(col("place") <= max_ids)
        .groupBy("vector")
        .agg(
            F.min("vec_id").alias("node"),
            F.slice(sort_array(collect_list("vec_id")), 1, max_ids).alias("ids"),
        )
    )


def _brute_force_search(
    searches: pa.Table, dimensions: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score every node against a small set of searches and yield each search's top candidates per batch."""
    query_vectors = unpack_codes(searches["code"].combine_chunks(), dimensions)
    for batch in filter(len, batches):
        scores = query_vectors @ unpack_codes(batch["code"], dimensions).T
        k = min(size, len(batch))
        top_idx = np.argpartition(scores, -k)[:, -k:]
        links = batch["node"].to_numpy()[top_idx]
        link_scores = np.take_along_axis(scores, top_idx, axis=1)
        yield build_candidate_batch(
            searches["node"].to_numpy().repeat(k),
            links.ravel(),
            link_scores.ravel(),
            size,
            0,
        )


def _score_members(
    dimensions: int, width: int, hop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score the ``members`` of each visited node and yield those above the beam's admission threshold as candidates."""
    for batch in batches:
        candidates = []
        for row_slice in slice_by_weight(
            batch["members"].value_lengths().to_numpy() * dimensions,
            _COMPONENTS_PER_SLICE,
        ):
            visits = batch[row_slice]
            members = RaggedArray.of_lists(visits["members"])
            visit_idx = members.rows
            query_vectors = unpack_codes(visits["code"], dimensions)[visit_idx]
            scores = np.einsum(
                "ij,ij->i", query_vectors, unpack_codes(visits["codes"], dimensions)
            )
            is_candidate = scores > visits["to_beat"].to_numpy()[visit_idx]
            candidates.append(
                (
                    visits["search"].to_numpy()[visit_idx[is_candidate]],
                    members.values[is_candidate],
                    scores[is_candidate],
                )
            )
        if candidates:
            yield build_candidate_batch(
                *map(np.concatenate, zip(*candidates)), width, hop
            )


def _cosine_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    dimensions = max(
        vectors.value_lengths().to_numpy().max(initial=1) for vectors in (left, right)
    )
    return pa.array(
        (
            normalize_rows(to_dense_matrix(left, dimensions))
            * normalize_rows(to_dense_matrix(right, dimensions))
        ).sum(axis=1)
    )

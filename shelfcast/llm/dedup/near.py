"""Near-duplicate detection with bottom-k sketches (Broder, 1997).

Each document's sketch holds its smallest shingle hashes under a single hash function. An inverted index
of those hashes generates candidates, the similarity estimate from the union of two sketches filters them,
and the exact Jaccard similarity of the full shingle sets verifies the rest.

Candidate pairs are never materialized, because one posting list may hold a third of the corpus. Connected
components need only a spanning set of edges, which is built in two passes:

1. Compare each document with the posting list leader it overlaps most. This connects a cluster of near
   duplicates of any size in linear time.
2. Exhaustively resolve posting lists that still span multiple components: compare each member outside the
   list's largest component with all other members. Nothing is capped or sampled.

Comparisons run in tiles of bounded size, and text is fetched only for documents that pass the sketch filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.core.batches import apply_per_group, make_text_udf
from shelfcast.llm.core.blocks import BlockedRows, doc_id_sort_keys
from shelfcast.llm.core.staging import releasing_shuffles, stage_with_aggregate
from shelfcast.llm.dedup.shingles import (
    SKETCH_TYPE,
    SimilaritySettings,
    link_tile,
    screen_tile,
)
from shelfcast.operators.components import find_component_roots
from shelfcast.operators.joins import join_on_keys
from shelfcast.sources.scratch import scratch_folder, short_lived_scratch, stage
from shelfcast.sources.tables import write_table

# Each document takes one slot in a tile, plus one more per this many shingles.
SHINGLES_PER_PLACE = 2048

_TILE_KEYS = ("host", "low_chunk", "high_chunk")


class NearDuplicates:
    """Cluster documents into connected components of near duplicates, as defined by ``rule``.

    Each input row is a separate document, even if its ``doc_id`` is duplicated or null; null ids sort
    last. A text that is null or has no words has no shingles and matches nothing. Other columns are
    ignored, regardless of their names. Empty input produces empty output.

    Args:
        tile_side: Approximate number of slots in each half of a tile. Does not affect the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        rule: SimilaritySettings = SimilaritySettings(),
        tile_side: int = 128,
    ) -> None:
        self._rule, self._tile_side = rule, tile_side
        spark = documents.sparkSession
        with releasing_shuffles(spark):
            summary = make_text_udf(spark, rule.sketches, SKETCH_TYPE)("text")
            self._blocks = BlockedRows(documents, doc_id=col("doc_id"), summary=summary)
            self._rows = self._blocks.rows.select("row", "doc_id", "summary.*")
            output_dir = scratch_folder(spark, "components")
            with short_lived_scratch(spark):
                self._sets = stage(_deduplicate_shingle_sets(self._rows), "sets")
                self._firsts = write_table(
                    _find_component_representatives(self._sets, self._connect()),
                    output_dir,
                )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` per input row."""
        labelled = self._with_first().withColumn("component_id", col("first.doc_id"))
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return labelled.select(
            "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
        )

    def survivors(self) -> DataFrame:
        """Deduplicate to exactly one row per component, choosing the smallest ``doc_id`` and keeping all input columns."""
        return self._blocks.documents_except(
            self._with_first().where(col("row") != col("first.row"))
        )

    def _with_first(self) -> DataFrame:
        """Add each row's component representative as the ``first`` column."""
        rows = join_on_keys(self._rows, self._firsts, ["set_digest"], "left")
        return rows.withColumn("first", coalesce("first", _priority_key()))

    def _connect(self) -> DataFrame:
        """Map each linked shingle set to the smallest ``row`` in its component."""
        postings = stage(self._postings(), "postings")
        roots = find_component_roots(self._links(_group_by_closest_leader(postings)))
        unresolved, max_list_size = _find_cross_component_postings(
            _with_component_size(postings, roots)
        )
        if max_list_size > self._tile_side:
            unresolved, max_list_size = _find_cross_component_postings(
                self._within_reach(unresolved)
            )
        if not max_list_size:
            return roots
        outside_leader_component = col("component") != col("leader.component")
        candidates = unresolved.select(
            col("leader.row").alias("host"),
            "row",
            "n_shingles",
            "component",
            outside_leader_component,
        )
        edges = self._links(
            candidates.toDF(
                "host", "row", "n_shingles", "component", "meets_all"
            ).distinct()
        )
        return find_component_roots(roots.union(edges))

    def _postings(self) -> DataFrame:
        """Build the inverted index as (``value``, ``row``) postings, using prefix filtering.

        Matching sketches share a minimum number of hashes. With hashes sorted by frequency, the rarest
        shared one must therefore fall in a prefix of both sketches, so the more frequent rest is not indexed.
        """
        rule = self._rule
        sketch_hashes = self._sets.select("row", explode("sketch").alias("value"))
        shared_hashes = (
            sketch_hashes.groupBy("value")
            .agg(count("*").alias("holders"))
            .where(col("holders") > 1)
        )
        hashes_by_frequency = sort_array(collect_list(struct("holders", "value")))[
            "value"
        ]
        sorted_sketches = (
            join_on_keys(sketch_hashes, shared_hashes, ["value"])
            .groupBy("row")
            .agg(hashes_by_frequency.alias("shared"))
        )
        min_overlap = least(
            lit(rule.least_matches), ceil(col("n_shingles") * rule.percent / 100)
        ).cast("int")
        return (
            sorted_sketches.join(self._sets.select("row", "n_shingles"), "row")
            .withColumn(
                "unshared", least("n_shingles", lit(rule.sketch_size)) - size("shared")
            )
            .withColumn(
                "value",
                explode(
                    F.slice(
                        "shared", 1, greatest(size("shared") - min_overlap + 1, lit(0))
                    )
                ),
            )
            .drop("shared")
        )

    def _within_reach(self, postings: DataFrame) -> DataFrame:
        """Prune members of long posting lists that cannot reach the similarity threshold with any other member.

        Shared boilerplate produces long lists of otherwise unrelated documents. A member's intersection
        with any other is at most its number of non-unique shingles, and the other set is at least as large
        as the smallest in the list. Together these give an upper bound on the Jaccard similarity.
        """
        rule = self._rule
        is_long_list = col("members") > self._tile_side
        shingle_udf = make_text_udf(
            postings.sparkSession,
            lambda texts: rule.hashed_sets(texts).to_lists(),
            "array<long>",
        )
        unique_counts = (
            self._blocks.at(postings.where(is_long_list).select("row").distinct())
            .select("row", shingle_udf("document.text").alias("shingles"))
            .select("row", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("holders"), F.min("row").alias("row"))
            .where(col("holders") == 1)
            .groupBy("row")
            .agg(count("*").alias("own"))
        )
        n_unique = zeroifnull("own")
        n_shared = col("n_shingles") - n_unique
        can_match = 100 * n_shared >= rule.percent * (
            n_unique + greatest("smallest", n_shared)
        )
        return postings.join(unique_counts, "row", "left").where(
            ~is_long_list | can_match
        )

    def _links(self, meetings: DataFrame) -> DataFrame:
        """Compare each candidate group and return verified edges between components, from ``node`` to a smaller ``parent``."""
        tiles = _tiles(stage(meetings, "meetings"), self._tile_side).join(
            self._sets.select("row", "sketch"), "row"
        )
        screened = stage(
            apply_per_group(
                tiles.groupBy(*_TILE_KEYS), screen_tile, tiles.schema, self._rule
            ),
            "screened",
        )
        with_texts = screened.join(
            self._blocks.at(screened).select("row", "document.text"), "row"
        )
        return apply_per_group(
            with_texts.groupBy(*_TILE_KEYS),
            link_tile,
            "node long, parent long",
            self._rule,
        ).distinct()


def _priority_key() -> Column:
    return struct(*doc_id_sort_keys(), "row")


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, so exact duplicates add no downstream work."""
    return (
        rows.where(col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles")
        .agg(F.min(_priority_key()).alias("first"), first("sketch").alias("sketch"))
        .withColumn("row", col("first.row"))
    )


def _find_component_representatives(
    shingle_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each ``set_digest`` to its component's representative row, ``first``."""
    labelled = _with_component(shingle_sets.select("row", "set_digest", "first"), roots)
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return join_on_keys(
        labelled.select("set_digest", "component"), representatives, ["component"]
    ).drop("component")


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "row"), "row", "left")
    return joined.withColumn("component", coalesce("parent", "row")).drop("parent")


def _with_component_size(postings: DataFrame, roots: DataFrame) -> DataFrame:
    sizes = roots.groupBy("parent").agg(count("*").alias("component_size"))
    roots_with_size = join_on_keys(roots, sizes, ["parent"]).unionByName(
        sizes.withColumn("node", col("parent"))
    )
    return _with_component(postings, roots_with_size).fillna({"component_size": 0})


def _group_by_closest_leader(postings: DataFrame) -> DataFrame:
    """Group each document with its most frequent list leader. A list's leader has the fewest unshared hashes."""
    leaders = postings.groupBy("value").agg(
        F.min(struct("unshared", "n_shingles", "row")).alias("leader")
    )
    closest_leaders = (
        join_on_keys(postings, leaders, ["value"])
        .where(col("row") != col("leader.row"))
        .groupBy("row", "n_shingles")
        .agg(mode("leader", deterministic=True).alias("leader"))
    )
    member = struct("row", "n_shingles", lit(False).alias("meets_all"))
    leader = struct("leader.row", "leader.n_shingles", lit(True).alias("meets_all"))
    candidates = closest_leaders.select(
        col("leader.row").alias("host"), inline(array(member, leader))
    )
    return candidates.distinct().withColumn("component", col("row"))


def _find_cross_component_postings(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return the postings of lists spanning multiple components, with per-list statistics, and the maximum list size."""
    postings = postings.select(
        "value", "row", "n_shingles", "component", "component_size"
    )
    list_stats = postings.groupBy("value").agg(
        (F.min("component") != F.max("component")).alias("unsettled"),
        count("*").alias("members"),
        F.min("n_shingles").alias("smallest"),
        F.max(struct("component_size", "component", "row")).alias("leader"),
    )
    return stage_with_aggregate(
        join_on_keys(postings, list_stats.where("unsettled"), ["value"]),
        "lists",
        F.max("members"),
    )


def _tiles(meetings: DataFrame, side: int) -> DataFrame:
    """Salt each candidate group into chunks, and pair each ``meets_all`` chunk with every other chunk in the group."""
    slots = 1 + col("n_shingles") / SHINGLES_PER_PLACE

    def count_chunks(condition: Column) -> Column:
        return greatest(ceil(F.sum(when(condition, slots)) / side), lit(1))

    is_active = col("meets_all")
    n_active = col("active")
    n_passive = col("passive")
    chunk_counts = meetings.groupBy("host").agg(
        count_chunks(is_active).alias("active"),
        count_chunks(~is_active).alias("passive"),
    )
    salt = xxhash64("row")
    chunk = when(is_active, pmod(salt, n_active)).otherwise(
        n_active + pmod(salt, n_passive)
    )
    paired_chunks = sequence(
        lit(0), when(is_active, n_active + n_passive).otherwise(n_active) - 1
    )
    return (
        join_on_keys(meetings, chunk_counts, ["host"])
        .withColumn("other", explode(array_remove(paired_chunks, chunk)))
        .withColumns(
            {"low_chunk": least(chunk, "other"), "high_chunk": greatest(chunk, "other")}
        )
        .select(*_TILE_KEYS, "row", "component")
    )

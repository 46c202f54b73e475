"""Pack pieces into as few training sequences as possible using an island-model grouping genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool has the same
length distribution regardless of skew. Several islands optimise each pool in separate tasks, and between
epochs a shuffle migrates each island's best packing to the next island. Finally, underfilled sequences
from all pools are combined and repacked. The search uses only lengths; token ids are shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.core.batches import apply_per_group
from shelfcast.llm.core.blocks import BlockedRows
from shelfcast.llm.core.staging import choose_group_count, stage_with_aggregate
from shelfcast.llm.tokens.genetic import Island
from shelfcast.operators.ordering import add_row_position
from shelfcast.sources.scratch import stage

_PACKING_SCHEMA = "pool long, island long, sizes array<int>, packing array<int>, bins long, evenness long"
_ISLANDS_PER_TASK = 256


@dataclass(frozen=True)
class GeneticPackingSettings:
    """Hyperparameters that control the search budget for sequence packing.

    Attributes:
        pool_size: Number of pieces packed together, which determines the problem size per task.
        children: Number of offspring each island generates per epoch.
        well_filled: Fill ratio below which a sequence is repacked with underfilled sequences from other pools.
    """

    pool_size: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 12
    well_filled: float = 0.99
    seed: int = 42


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    breeding: GeneticPackingSettings = GeneticPackingSettings(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within it, overwriting existing columns.

    Each row is one piece and must have a ``length`` between 1 and ``capacity``. Duplicate rows are packed
    separately, and other columns pass through. Sequence ids are unique but not consecutive. The result is
    deterministic regardless of cluster configuration. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    is_valid = col("length").between(1, capacity)
    size = when(is_valid, col("length")).otherwise(
        raise_error(f"every length must be between 1 and {capacity}")
    )
    hash_cols = (
        pieces[i]
        for i, (_, dtype) in enumerate(pieces.dtypes)
        if "<" not in dtype and dtype != "variant"
    )
    stored = BlockedRows(pieces, size=size.cast("int"), tie=xxhash64(*hash_cols)).rows
    numbered, num_pieces = add_row_position(
        stored.select("size", "tie", "row"), ["size", "tie", "row"]
    )

    position = col("row_position")
    initial = numbered.select(
        "row",
        "size",
        position.alias("item"),
        position.alias("bin"),
        position.alias("lot"),
    )
    is_underfilled = col("load") < breeding.well_filled * capacity
    packed, num_to_repack = stage_with_aggregate(
        _optimize_packing(initial, num_pieces, capacity, breeding),
        "packed",
        count_if(is_underfilled),
    )
    if num_to_repack and num_pieces > breeding.pool_size:
        to_repack = packed.where(is_underfilled).withColumn("lot", xxhash64("bin"))
        packed = packed.where(~is_underfilled).unionByName(
            _optimize_packing(to_repack, num_to_repack, capacity, breeding)
        )
    return stored.join(packed, "row").select(
        "document.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and per-piece ``doc_ids`` and ``lengths``, in order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            "parts.length",
        )
        .withColumnRenamed("length", "lengths")
    )


def _optimize_packing(
    items: DataFrame, num_items: int, capacity: int, breeding: GeneticPackingSettings
) -> DataFrame:
    """Optimise the ``bin`` assignments in pools bucketed by ``lot``. Each new bin's id is its minimum ``item``."""
    num_pools = max(math.ceil(num_items / breeding.pool_size), 1)
    members = sort_array(collect_list(struct("item", "row", "size", "bin"))).alias(
        "members"
    )
    pools = stage(
        items.groupBy(pmod("lot", lit(num_pools)).alias("pool")).agg(members), "pools"
    )
    islands = explode(sequence(lit(0), lit(breeding.islands - 1).cast("long")))
    packings = pools.select("pool", islands, "members.size", "members.bin").toDF(
        "pool", "island", "sizes", "packing"
    )
    # Rows are small but CPU-intensive, so set the partition count explicitly instead of sizing by bytes.
    num_islands = num_pools * breeding.islands
    num_partitions = min(
        num_islands,
        choose_group_count(items.sparkSession, num_islands, _ISLANDS_PER_TASK),
    )
    for epoch in range(breeding.epochs):
        by_island = packings.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        packings = apply_per_group(
            by_island, _run_epoch, _PACKING_SCHEMA, epoch, capacity, breeding
        )
    best = packings.groupBy("pool").agg(
        F.min(struct("bins", "evenness", "packing"))["packing"].alias("packing")
    )

    assignments = pools.join(best, "pool").select(
        "pool", inline(arrays_zip("members", "packing"))
    )
    bin_window = Window.partitionBy("pool", "packing")
    size = col("members.size")
    return assignments.select(
        "members.row",
        "members.size",
        "members.item",
        F.min("members.item").over(bin_window).alias("bin"),
        F.sum(size).over(bin_window).alias("load"),
        (F.sum(size).over(bin_window.orderBy(desc("members.item"))) - size).alias(
            "offset"
        ),
    )


def _run_epoch(
    epoch: int, capacity: int, breeding: GeneticPackingSettings, packings: pa.Table
) -> pa.Table:
    """Evolve one island for one epoch. Return its population plus a copy of its best packing for the next island."""
    pool_id = packings["pool"][0].as_py()
    island_id = packings["island"][0].as_py()
    sizes = packings["sizes"][0].values.to_numpy()
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([breeding.seed, pool_id, island_id, epoch]),
    )
    incoming = (
        np.unique(packing.values.to_numpy(), return_inverse=True)[1]
        for packing in packings["packing"]
    )
    population = sorted(incoming, key=np.ndarray.tobytes)
    if epoch == 0:
        # Island 0 is seeded with plain best-fit decreasing, so the result is never worse than that baseline.
        population += [
            island.founder(0.01 * (island_id + i) ** 3)
            for i in range(breeding.population)
        ]
    population = island.evolve(population, breeding.population, breeding.children)

    outgoing = [(island_id, packing) for packing in population] + [
        ((island_id + 1) % breeding.islands, population[0])
    ]
    rows = [
        (pool_id, dest_id, sizes, packing.astype(np.int32), *island.cost(packing))
        for dest_id, packing in outgoing
    ]
    return pa.table(
        list(map(list, zip(*rows))),
        ["pool", "island", "sizes", "packing", "bins", "evenness"],
    )

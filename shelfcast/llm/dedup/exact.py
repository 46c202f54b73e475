"""Exact deduplication by shuffling compressed fingerprints (Sanders et al., 2013).

1. Each block of documents sorts its distinct fingerprints, range-partitions them across reducers
   (``owner``) and Golomb-codes each range. A text yields one fingerprint per block however often it occurs.
2. Each reducer replies to every message with a bitmap of the fingerprints that also occur in another block.
3. Only candidate duplicates are shuffled, one copy of each text per block, and compared byte for byte.

Fingerprints are deliberately short. A collision costs an extra comparison but never affects correctness.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    xxhash64,
)

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets, run_start_mask
from shelfcast.llm.core.batches import apply_per_group
from shelfcast.llm.core.blocks import (
    BITMAP_SCHEMA,
    BlockedRows,
    build_block_bitmap,
    doc_id_sort_keys,
)
from shelfcast.llm.core.staging import choose_group_count
from shelfcast.llm.core.words import WHITESPACE
from shelfcast.llm.dedup import golomb
from shelfcast.sources.scratch import stage

FINGERPRINTS_PER_REDUCER = 2_000_000


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


class ExactDuplicates:
    """Groups of documents whose ``text`` is identical after applying ``normalize``.

    Each group keeps the row whose original text has the most characters, breaking ties by smallest
    ``doc_id``, nulls last. Exactly one row is kept even if both tie. Null text is treated as empty.
    Other columns do not affect the result, whatever their names. Empty input produces empty output.

    Args:
        spare_bits: Extra fingerprint bits. About one in ``2 ** spare_bits`` unique documents becomes a
            false-positive candidate.
    """

    def __init__(
        self,
        documents: DataFrame,
        normalize: Callable[[Column], Column] = without_whitespace,
        spare_bits: int = 10,
    ) -> None:
        text = coalesce("text", lit(""))
        self._blocks = BlockedRows(
            documents,
            doc_id=col("doc_id"),
            characters=length(text),
            text_sha256=sha2(normalize(text), 256),
        )
        self._suspects = stage(
            _find_duplicate_candidates(self._blocks.rows, spare_bits), "suspects"
        )
        content = normalize(coalesce("document.text", lit(""))).cast("binary")
        self._verdicts = _group_by_content(
            self._blocks.marked(self._suspects).withColumn("content", content)
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256`` per input row."""
        unique_df = self._blocks.unmarked(self._suspects).withColumns(
            {
                "keep_id": col("doc_id"),
                "group_size": lit(1).cast("long"),
                "kept": lit(True),
            }
        )
        columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        return unique_df.select(*columns).union(self._verdicts.select(*columns))

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows with all input columns."""
        return self._blocks.documents_except(self._verdicts.where(~col("kept")))


def _find_duplicate_candidates(df: DataFrame, spare_bits: int) -> DataFrame:
    """Return one bitmap per block, marking the rows whose fingerprint occurs more than once."""
    row_count = df.count()
    reducer_count = choose_group_count(
        df.sparkSession, row_count, FINGERPRINTS_PER_REDUCER
    )
    span = (row_count << spare_bits) // reducer_count + 1
    fingerprint = pmod(xxhash64("text_sha256"), lit(span * reducer_count))
    block_groups = df.select("block", "row", fingerprint.alias("fingerprint")).groupBy(
        "block"
    )
    messages = apply_per_group(
        block_groups,
        _partition_fingerprints,
        "owner long, block long, code binary",
        span,
    )
    replies = apply_per_group(
        messages.groupBy("owner"),
        _flag_duplicate_fingerprints,
        "owner long, block long, sent long, bitmap binary",
    )
    return block_groups.cogroup(replies.groupBy("block")).applyInArrow(
        _build_candidate_bitmap, BITMAP_SCHEMA
    )


def _partition_fingerprints(span: int, block: pa.Table) -> pa.Table:
    reducer_ids, values = np.divmod(np.unique(block["fingerprint"].to_numpy()), span)
    group_starts = np.flatnonzero(run_start_mask(reducer_ids))
    payloads = [
        golomb.encode(partition) for partition in np.split(values, group_starts[1:])
    ]
    return pa.table(
        {
            "owner": reducer_ids[group_starts],
            "block": block["block"][: len(payloads)],
            "code": payloads,
        }
    )


def _flag_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    fingerprints = [golomb.decode(payload) for payload in messages["code"].to_pylist()]
    lengths = np.array([len(values) for values in fingerprints])
    _, inverse, block_counts = np.unique(
        np.concatenate(fingerprints), return_inverse=True, return_counts=True
    )
    bitmaps = [
        np.packbits(flags).tobytes()
        for flags in RaggedArray(block_counts[inverse] > 1, lengths_to_offsets(lengths))
    ]
    return pa.table(
        {
            "owner": messages["owner"],
            "block": messages["block"],
            "sent": lengths,
            "bitmap": bitmaps,
        }
    )


def _build_candidate_bitmap(block: pa.Table, replies: pa.Table) -> pa.Table:
    _, inverse, local_counts = np.unique(
        block["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
    )
    in_other_blocks = [
        np.unpackbits(np.frombuffer(reply["bitmap"], np.uint8), count=reply["sent"])
        for reply in replies.sort_by("owner").to_pylist()
    ]
    is_candidate = local_counts + np.concatenate(in_other_blocks) > 1
    return build_block_bitmap(
        block["block"][0].as_py(), block["row"].to_numpy()[is_candidate[inverse]]
    )


def _group_by_content(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by ``content``, pre-aggregating within each block before aggregating across blocks."""
    sort_key = struct(
        (-col("characters")).alias("shortness"), *doc_id_sort_keys(), "row"
    )
    partial_agg_df = candidates_df.groupBy("block", "content").agg(
        F.min(sort_key).alias("best"),
        count("*").alias("copies"),
        collect_list(struct("row", "doc_id", "text_sha256")).alias("members"),
    )
    local_groups_df = stage(
        partial_agg_df.withColumn("local_group", col("best.row")), "local-groups"
    )
    content_window = Window.partitionBy("content")
    global_agg_df = local_groups_df.select(
        "local_group",
        F.min("best").over(content_window).alias("keeper"),
        F.sum("copies").over(content_window).alias("group_size"),
    )
    return (
        local_groups_df.select("local_group", "members")
        .join(global_agg_df, "local_group")
        .select(inline("members"), "keeper", "group_size")
        .withColumns(
            {"keep_id": col("keeper.doc_id"), "kept": col("row") == col("keeper.row")}
        )
    )

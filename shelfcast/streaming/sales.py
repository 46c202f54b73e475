"""Streaming aggregations over sale changes, backed by Spark's state store.

No watermark is set, so corrections are processed regardless of how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    zeroifnull,
)

from shelfcast.functions.dates import month_start, calendar_months_between
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.changes import details_after_change
from shelfcast.schemas import SALE_CHANGE_SCHEMA
from shelfcast.session import create_small_dataframe
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.store import TableStore
from shelfcast.streaming.feed import FileFeed, deduplicate_changes, run_feed_stream

_LATE_CHANGE_KEYS = ("change_date", "company_id", "month_start")


def stream_sale_changes(
    spark: SparkSession,
    data_dir: PathName,
    *,
    feed: FileFeed | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Maintain the latest state of each changed sale, handling duplicate and out-of-order events."""
    return _upsert_streaming_aggregate(
        spark, data_dir, feed, output_dir, "sale_states", sale_states, ["sale_id"]
    )


def stream_late_changes(
    spark: SparkSession,
    data_dir: PathName,
    *,
    feed: FileFeed | None = None,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Count daily changes to closed months, which indicate that a forecast used incomplete data."""
    per_sale_df = _upsert_streaming_aggregate(
        spark,
        data_dir,
        feed,
        output_dir,
        "late_changes",
        late_changes,
        [*_LATE_CHANGE_KEYS, "sale_id"],
    )
    return per_sale_df.groupBy(*_LATE_CHANGE_KEYS).agg(
        calendar_months_between(col("month_start"), col("change_date")).alias(
            "months_late"
        ),
        F.sum("change_count").alias("change_count"),
        count("*").alias("sale_count"),
    )


def sale_states(changes: DataFrame) -> DataFrame:
    """Return each sale's change count and latest change summary. Line items are summed before any shuffle."""
    quantities = details_after_change()["quantity"]
    zero = lit(0.0)
    total_quantity = F.aggregate(
        quantities,
        zero,
        lambda acc, quantity: acc + coalesce(finite_or_null(quantity), zero),
    )
    summaries_df = changes.select(
        *(
            "sale_id",
            "change_id",
            "change_type",
            "changed_at",
            "created_at",
            "company_id",
            "status_id",
        ),
        zeroifnull(array_size(quantities)).cast("bigint").alias("line_count"),
        coalesce(total_quantity, zero).alias("quantity"),
    )
    latest_change = max_by(struct(*summaries_df.drop("sale_id").columns), "change_id")
    states_df = (
        deduplicate_changes(summaries_df)
        .groupBy("sale_id")
        .agg(count("*").alias("change_count"), latest_change.alias("last"))
    )
    return states_df.select("sale_id", "change_count", "last.*")


def late_changes(changes: DataFrame) -> DataFrame:
    """Count late changes by day, company, closed month and sale.

    Keeping one small row per sale gives an exact distinct sale count without storing all of a day's
    sale IDs in a single state entry.
    """
    late_df = changes.where(
        calendar_months_between(col("created_at"), col("changed_at")) > 0
    ).select(
        "change_id",
        "sale_id",
        "company_id",
        col("changed_at").cast("date").alias("change_date"),
        month_start(col("created_at")).alias("month_start"),
    )
    return (
        deduplicate_changes(late_df)
        .groupBy(*_LATE_CHANGE_KEYS, "sale_id")
        .agg(count("*").alias("change_count"))
    )


def _upsert_streaming_aggregate(
    spark: SparkSession,
    data_dir: PathName,
    feed: FileFeed | None,
    output_dir: PathName | None,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into the table ``name`` and return that table."""

    def upsert_batch(store: TableStore, updates_df: DataFrame) -> None:
        store.upsert(name, updates_df, key)

    store_dir = resolve_output_folder(spark, output_dir) / name
    result_store = run_feed_stream(
        spark, data_dir, "sale_change", feed, store_dir, upsert_batch, aggregate
    )
    if name not in result_store:
        result_store.declare(
            name,
            aggregate(create_small_dataframe(spark, [], SALE_CHANGE_SCHEMA)).schema,
        )
    return result_store.read(name)

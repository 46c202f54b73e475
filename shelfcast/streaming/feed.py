"""Read a file feed as a stream and apply each micro-batch to stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources.files import Location, PathName, publishing
from shelfcast.sources.scratch import short_lived_scratch
from shelfcast.sources.store import TableStore
from shelfcast.sources.tables import TABLE_SCHEMAS, read_table

REPLAY_BATCHES = 3

# State never expires because late changes must not be dropped, so store it on disk rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileFeed:
    """A streaming source backed by a directory of incoming Parquet files.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: Trigger interval, such as ``"5 minutes"``. If set, the job runs until it is stopped.
            If ``None``, it processes the available files and returns.
        state_partitions: Number of state store partitions. This cannot change after the first run, so
            size it for the feed's expected growth. ``None`` uses the session's number of shuffle
            partitions.
    """

    folder: PathName
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file.
        reader = spark.readStream.schema(schema).options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(str(Location(spark, self.folder).require()))


def create_replay_feed(
    df: DataFrame, replay_dir: Location, num_batches: int = REPLAY_BATCHES
) -> FileFeed:
    """Split a stored table into a multi-batch file feed. Existing files are reused on restart."""
    parallelism = replay_dir.spark.sparkContext.defaultParallelism
    if not replay_dir.exists():
        files_per_batch = math.ceil(parallelism / num_batches)
        with publishing(replay_dir) as staging_dir:
            df.repartition(files_per_batch * num_batches).write.parquet(
                str(staging_dir)
            )
    num_files = sum(name.endswith(".parquet") for name in replay_dir.children())
    # A replay does not grow, so its state can be sized for the current parallelism.
    return FileFeed(
        str(replay_dir),
        math.ceil(num_files / num_batches),
        state_partitions=parallelism,
    )


def run_feed_stream(
    spark: SparkSession,
    data_dir: PathName,
    table_name: str,
    feed: FileFeed | None,
    store_dir: Location,
    apply_batch: Callable[[TableStore, DataFrame], object],
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> TableStore:
    """Stream ``feed`` into the table store at ``store_dir``, replaying ``table_name`` if no feed is given.

    ``transform`` is applied to the stream and may be stateful. ``apply_batch`` receives the rows updated
    by each micro-batch, and its writes are committed atomically. Spark may redeliver the last batch
    after a restart, so ``apply_batch`` must be idempotent.
    """
    feed = feed or create_replay_feed(
        read_table(spark, data_dir, table_name), store_dir / "replay"
    )
    stream_df = feed.read(spark, TABLE_SCHEMAS[table_name])
    store = TableStore(store_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            apply_batch(store, batch_df)
        store.notes["batch_id"] = batch_id
        store.commit()

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        (transform(stream_df) if transform else stream_df)
        .writeStream.outputMode("update")
        .trigger(**trigger)
    )
    with _override_state_config(spark, feed.state_partitions):
        query = writer.foreachBatch(commit_batch).start(
            checkpointLocation=str(store_dir / "checkpoint")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return TableStore(store_dir)


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate on ``change_id``, regardless of how late a duplicate arrives."""
    return changes_df.dropDuplicates(["change_id"])


@contextmanager
def _override_state_config(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily set the state partition count and any unset state store options while a query starts."""
    overrides = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_CONFIG.items()
    }
    if partitions:
        overrides["spark.sql.shuffle.partitions"] = str(partitions)
    original_config = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

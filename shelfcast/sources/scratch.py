"""Scratch storage in the cluster's shared checkpoint folder.

A result that is read more than once is *staged*: written there as Parquet and read back. Staging truncates
its lineage, protects it against executor loss, and gives the planner accurate size statistics, so that Spark
broadcasts it only when it is under the session's broadcast threshold.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.session import is_local
from shelfcast.sources.files import Location, PathName, default_work_area, unique_name
from shelfcast.sources.tables import write_table

logger = logging.getLogger(__name__)

_setup_lock = threading.RLock()
_staging_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_temp_folder: ContextVar[Location | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, or else the work area of the default file system.

    A cluster whose default file system is each machine's own disk has to name a folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    folder = default_work_area(spark) / "shelfcast"
    if folder.url.startswith("file:") and not is_local(spark):
        raise ShelfcastError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return folder


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder for reliable checkpoints, unless a checkpoint directory is already set."""
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(str(get_shared_folder(spark)))


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique scratch path. Outside :func:`short_lived_scratch`, it is kept until the application exits."""
    return (_temp_folder.get() or _get_staging_folder(spark)) / unique_name(label)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up data staged by this thread within the block, so long-running jobs do not accumulate it."""
    with _get_staging_folder(spark).temporary_child("block") as folder:
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def _get_staging_folder(spark: SparkSession) -> Location:
    shared_folder = get_shared_folder(spark)
    with _setup_lock:
        folders = _staging_folders.setdefault(spark.sparkContext, {})
        if str(shared_folder) not in folders:
            folders[str(shared_folder)] = str(
                shared_folder.child_until_exit("shelfcast-staging")
            )
    return Location(spark, folders[str(shared_folder)])


def resolve_output_folder(
    spark: SparkSession, output_dir: PathName | Location | None
) -> Location:
    """Return ``output_dir`` if given, otherwise a unique output path under the shared folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    folder = get_shared_folder(spark) / "shelfcast-output" / unique_name("run")
    logger.info("No output folder was given; writing to %s", folder)
    return folder


def stage(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet in scratch storage and read it back."""
    return write_table(df, scratch_folder(df.sparkSession, label), partition_by)


def stage_bucketed(df: DataFrame, label: str, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`stage`, but bucket by ``key`` so that joins and aggregations on it avoid a shuffle."""
    spark = df.sparkSession
    name = f"shelfcast_{uuid.uuid4().hex}"
    folder = scratch_folder(spark, label)
    df.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=folder.absolute, compression="zstd"
    )
    bucketed_df = spark.table(name)
    # Keep the catalog clean: the DataFrame retains its bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


class ObservedTable:
    """A DataFrame wrapper that collects aggregate metrics during a write, without an extra scan."""

    def __init__(self, df: DataFrame, **aggregates: Column) -> None:
        self._names = list(aggregates)
        self._observation = Observation()
        self.table = df.observe(
            self._observation, *(expr.alias(name) for name, expr in aggregates.items())
        )

    def __getitem__(self, name: str) -> Any:
        """Return the named metric. Call only after :attr:`table` has been written."""
        return self._observation.get[name]

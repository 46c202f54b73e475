"""File and folder operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from os import PathLike

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

PathName = str | PathLike


def unique_name(prefix: str) -> str:
    """Generate a unique file name. Names with the same prefix sort chronologically."""
    return (
        f"{prefix}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


class Location:
    """A path on a Hadoop-compatible file system. Pass ``str(location)`` to Spark readers."""

    def __init__(self, spark: SparkSession, path: PathName | Location) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/") or "/"

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._open()[1].getName()

    @property
    def parent(self) -> Location:
        fs, path = self._open()
        return Location(self.spark, fs.makeQualified(path).getParent().toString())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    @property
    def url(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        fs, path = self._open()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def require(self) -> Location:
        """Return this location, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"input not found: {self}")
        return self

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        return sorted(_base_names(self.spark, paths))

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> Location:
        fs, path = self._open()
        fs.mkdirs(path)
        return self

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Create a temporary subfolder and delete it when the context exits."""
        child = (self / unique_name(prefix)).make_folder()
        try:
            yield child
        finally:
            fs, path = child._open()
            fs.delete(path, True)

    def child_until_exit(self, prefix: str) -> Location:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = (self / unique_name(prefix)).make_folder()
        fs, path = child._open()
        fs.deleteOnExit(path)
        return child

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        fs, path = self._open()
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> dict:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        self.write_bytes(json.dumps(content, indent=1, default=str).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write this file atomically by renaming a temporary file. It must not already exist."""
        temp_file = self.parent / unique_name(".draft")
        fs, path = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def add_json(self, prefix: str, content: dict) -> None:
        """Write a JSON file to this folder with a unique name that sorts chronologically."""
        (self / f"{unique_name(prefix)}.json").write_json(content)

    def _open(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def default_work_area(spark: SparkSession) -> Location:
    """Return the temporary folder (``hadoop.tmp.dir``) on the session's default file system."""
    return Location(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``url`` of each input file of ``df``, without copying the listing from the JVM to Python."""
    spark = df.sparkSession
    urls = spark._jsparkSession.createDataset(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq(),
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING(),
    )
    return DataFrame(urls.toDF(), spark).toDF("url")


def put_in_place(finished: Location, target: Location) -> None:
    """Move ``finished`` to ``target``, archiving any existing target in the sibling ``_superseded`` folder."""
    finalize_folder_swap(target)
    if target.exists():
        target.move_to(_swap_backup_path(target))
    finished.move_to(target)
    finalize_folder_swap(target)


def finalize_folder_swap(target: Location) -> None:
    """Archive the backup from a folder swap, or restore it if an interrupted swap left ``target`` missing."""
    backup = _swap_backup_path(target)
    if backup.exists():
        backup.move_to(
            backup.parent / unique_name(target.name) if target.exists() else target
        )


@contextmanager
def publishing(target: Location) -> Iterator[Location]:
    """Yield a hidden staging folder that replaces ``target`` if the block succeeds.

    Unlike with Spark's overwrite mode, an interrupted run neither deletes the previous output nor
    exposes partial output to readers.
    """
    finalize_folder_swap(target)
    staging_folder = target.parent / unique_name("_incoming")
    yield staging_folder
    put_in_place(staging_folder, target)


def _swap_backup_path(target: Location) -> Location:
    return target.parent / "_superseded" / f"outgoing-{target.name}"


def _base_names(spark: SparkSession, paths: JavaArray) -> list[str]:
    # Concatenate the paths in the JVM to avoid one Py4J call per element of a large listing.
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined.split("\0") if path]

"""Distribution of this package to executors for tasks that run its Python code."""

from __future__ import annotations

import io
import threading
import zipfile
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import shelfcast
from shelfcast.sources.scratch import scratch_folder

_distribution_lock = threading.Lock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    package_dir = Path(shelfcast.__file__).parent
    with _distribution_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        # Executors that start later also need the archive, so it must outlive any enclosing short_lived_scratch block.
        folder = Context().run(scratch_folder, spark, "library")
        archive_path = folder / f"{folder.name}.zip"
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.url)
        _contexts_with_package.add(spark.sparkContext)

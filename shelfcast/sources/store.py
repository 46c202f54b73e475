"""Merge-on-read Parquet tables with atomic, crash-safe multi-table commits.

Data files are immutable. A small versioned JSON manifest, written last, lists the data in the
current snapshot, so an interrupted run leaves the previous snapshot intact. Upserts write only
the changed rows, and reads anti-join the older rows against the newer keys.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, IntegerType, StructType

from shelfcast.errors import ConcurrentWriteError, ShelfcastError
from shelfcast.functions.dates import date_literal
from shelfcast.operators.joins import join_on_keys, restrict_to
from shelfcast.schemas import record
from shelfcast.session import create_small_dataframe
from shelfcast.sources.files import Location, unique_name

# Compaction thresholds that limit read amplification: patch count, and total patch size relative to the base.
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.25

MONTH = "month_start"

# A patch holds new rows and one delete marker (_claims_key) per replaced key, which hides that key's older rows.
_PATCH_METADATA_SCHEMA = record(
    _patch=IntegerType(), _is_row=BooleanType(), _claims_key=BooleanType()
)

# Selects rows based only on their own values, like a filter or semi-join, without changing the columns.
RowFilter = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    return rows


def make_key_filter(keys: DataFrame) -> RowFilter:
    """Build a filter that keeps rows with a match in ``keys``."""
    return partial(restrict_to, keys=keys)


def make_month_filter(months: Collection[date], row_filter: RowFilter) -> RowFilter:
    """Add a month predicate to ``row_filter``. This enables partition pruning on tables partitioned by month."""
    return lambda rows: row_filter(
        rows.where(col(MONTH).isin([date_literal(month) for month in months]))
    )


class CommitLog:
    """A log of versioned snapshot manifests for a folder. Supports one writer at a time."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "_commits"

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, or ``(0, {})`` before the first commit.

        Versions are contiguous, so a binary search finds the latest one without listing the folder.
        """
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._file(version).exists(),
        )
        return version, self._file(version).read_json() if version else {}

    def commit(self, version: int, description: dict) -> None:
        try:
            self._file(version).write_json(description)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another run has committed version {version} in {self._folder}"
            ) from error

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"


class TableStore:
    """A snapshot of a folder's tables at one commit, plus any changes made through this instance.

    Previously returned DataFrames continue to reflect the snapshot they were read from.
    """

    def __init__(self, root: Location) -> None:
        self._root = root
        self.version, manifest = CommitLog(root).latest()
        self.notes: dict = manifest.get("notes", {})
        self._layouts: dict = manifest.get("tables", {})
        self._bases: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._layouts

    def read(self, name: str, row_filter: RowFilter = all_rows) -> DataFrame:
        """Read the table's current rows, optionally filtered by ``row_filter``.

        The filter is applied before the anti-join, so looking up a few keys never shuffles the whole table.
        """
        layout = self._layouts[name]
        base = self.read_base(name)
        if not layout["patches"]:
            return row_filter(base)
        return _apply_patches(
            base, self._patches(layout, layout["patches"]), layout["key"], row_filter
        )

    def pin(self, name: str, config: object) -> None:
        """Record the config used to build the tables. Raise if they were built with a different config."""
        if self.notes.setdefault(name, repr(config)) != repr(config):
            raise ShelfcastError(
                f"{self._root} was built for {self.notes[name]}; use a new folder for {config!r}"
            )

    def read_base(self, name: str) -> DataFrame:
        """Read the table without applying patches. The result is up to date for keys that were never replaced."""
        schema = StructType.fromJson(self._layouts[name]["schema"])
        folders = self._layouts[name]["base"]
        # Base files are immutable, so reuse the DataFrame to avoid listing them for every micro-batch.
        if name not in self._bases:
            self._bases[name] = self._scan(folders, schema).select(*schema.names)
        return self._bases[name]

    def declare(
        self, name: str, schema: StructType, by_month_and: Sequence[str] = ()
    ) -> None:
        """Create ``name`` as an empty table if it does not exist.

        With ``by_month_and``, its base is partitioned by month and sorted by those columns within each partition.
        """
        layout = {
            "schema": schema.jsonValue(),
            "by_month_and": list(by_month_and),
            "base": [],
            "patches": [],
        }
        self._layouts.setdefault(name, layout)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, using its declared partitioning and sort order."""
        self.declare(name, rows.schema)
        layout = self._layouts[name]
        if sort_columns := layout.get("by_month_and"):
            base = self._write(
                name,
                rows.hint("rebalance", MONTH).sortWithinPartitions(
                    MONTH, *sort_columns
                ),
                MONTH,
            )
        else:
            base = self._write(name, rows)
        layout.update(schema=rows.schema.jsonValue(), base=[base], patches=[])
        self._bases.pop(name, None)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows by their unique ``key`` using null-safe matching, and return the written rows."""
        self.declare(name, rows.schema)
        return self._patch(
            name, key, _with_patch_flags(rows, is_row=True, claims_key=True)
        )

    def replace_groups(self, name: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Delete all rows matching the distinct ``keys``, insert ``rows``, and return the written rows."""
        deletes = _with_patch_flags(keys, is_row=False, claims_key=True)
        patch = _with_patch_flags(rows, is_row=True, claims_key=False).unionByName(
            deletes, allowMissingColumns=True
        )
        return self._patch(name, keys.columns, patch)

    def commit(self) -> None:
        """Atomically commit all pending changes, making them visible to other readers."""
        CommitLog(self._root).commit(
            self.version + 1, {"notes": self.notes, "tables": self._layouts}
        )
        self.version += 1

    def unused_folders(self) -> list[Location]:
        """List folders orphaned by interrupted runs or compaction. Delete them only when no job is using the store."""
        referenced = {
            folder
            for layout in self._layouts.values()
            for folder in layout["base"] + layout["patches"]
        }
        existing = (
            f"{name}/{child}"
            for name in self._layouts
            for child in (self._root / name).children()
        )
        return [self._root / folder for folder in existing if folder not in referenced]

    def _patch(self, name: str, key: Sequence[str], patch: DataFrame) -> DataFrame:
        if len(self._layouts[name]["patches"]) >= MAX_PATCHES:
            self._compact(name)
        layout = self._layouts[name]
        folder = self._write(
            name, patch.withColumn("_patch", lit(len(layout["patches"]) + 1))
        )
        layout.update(key=list(key), patches=[*layout["patches"], folder])
        return (
            self._patches(layout, [folder])
            .where("_is_row")
            .drop(*_PATCH_METADATA_SCHEMA.names)
        )

    def _compact(self, name: str) -> None:
        """Compact a table's patches into one, or into its base if they exceed ``MAX_PATCH_SHARE`` of the base size."""
        layout = self._layouts[name]
        sizes = {
            part: sum((self._root / folder).size() for folder in layout[part])
            for part in ("base", "patches")
        }
        if sizes["patches"] > MAX_PATCH_SHARE * sizes["base"]:
            self.replace(name, self.read(name))
            return
        patches = self._patches(layout, layout["patches"])
        key = layout["key"]
        rows = _apply_patches(
            self._scan([], StructType.fromJson(layout["schema"])),
            patches,
            key,
            all_rows,
        )
        layout["patches"] = []
        self.replace_groups(
            name, patches.where("_claims_key").select(*key).distinct(), rows
        )

    def _patches(self, layout: dict, folders: Sequence[str]) -> DataFrame:
        return self._scan(
            folders,
            StructType(
                [*StructType.fromJson(layout["schema"]), *_PATCH_METADATA_SCHEMA]
            ),
        )

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        folder = f"{name}/{unique_name('part')}"
        rows.write.parquet(str(self._root / folder), partitionBy=partition_by)
        return folder

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        spark = self._root.spark
        if not folders:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *(str(self._root / folder) for folder in folders)
        )


@contextmanager
def transaction(root: Location) -> Iterator[TableStore]:
    """Yield the table store at ``root`` and commit its changes if the block succeeds."""
    tables = TableStore(root)
    yield tables
    tables.commit()


def _apply_patches(
    base: DataFrame, patches: DataFrame, key: Sequence[str], row_filter: RowFilter
) -> DataFrame:
    """Merge base and patch rows, dropping those whose key has a delete marker in a later patch."""
    deletes = patches.where("_claims_key").select(
        *key, col("_patch").alias("_claimed_in")
    )
    rows = base.withColumn("_patch", lit(0)).unionByName(
        patches.where("_is_row").drop("_is_row", "_claims_key")
    )
    return join_on_keys(
        row_filter(rows), deletes, key, "left_anti", col("_patch") < col("_claimed_in")
    ).drop("_patch")


def _with_patch_flags(rows: DataFrame, is_row: bool, claims_key: bool) -> DataFrame:
    return rows.withColumns({"_is_row": lit(is_row), "_claims_key": lit(claims_key)})

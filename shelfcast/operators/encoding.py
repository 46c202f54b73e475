"""Smoothed target encoding (Micci-Barreca, 2001), implemented with an aggregation and joins.

The encoding maps are kept as DataFrames because the product map grows with the catalogue. Each is read
from its own folder, so Spark estimates their sizes separately: it broadcasts those under the broadcast
threshold and shuffles the others, with adaptive query execution splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, try_divide

from shelfcast.operators.joins import join_on_keys
from shelfcast.schemas import LABEL
from shelfcast.session import create_small_dataframe
from shelfcast.settings import FeatureSpec
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import ObservedTable, scratch_folder, stage
from shelfcast.sources.tables import write_table


@dataclass(frozen=True)
class TargetEncodings:
    """One lookup table of ``category``, ``n`` and ``encoded_value`` per categorical column.

    ``global_mean`` is the fallback for unseen and null categories, or ``None`` if the training set was empty.
    ``movable_files`` is a staging folder from this run that already holds the maps in their output format.
    """

    maps: Mapping[str, DataFrame]
    global_mean: float | None
    train_rows: int
    movable_files: Location | None = None

    def apply(self, df: DataFrame, flag_unseen: str | None = None) -> DataFrame:
        """Add ``<column>_te`` for every encoded column.

        If ``flag_unseen`` names an encoded column, also add ``unseen`` to flag its values that have no encoding.
        """
        for key in self.maps:
            df = self._look_up(df, key, f"{key}_te")
        if flag_unseen:
            df = df.withColumn("unseen", isnull(f"{flag_unseen}_te"))
        return (
            df
            if self.global_mean is None
            else df.fillna(self.global_mean, [f"{key}_te" for key in self.maps])
        )

    def with_global_mean(self, df: DataFrame) -> DataFrame:
        """Add ``global_mean`` as a column, for reports that show it alongside the encodings."""
        return df.withColumn("global_mean", lit(self.global_mean).cast("double"))

    def table(self) -> DataFrame:
        """Union all maps into one DataFrame, with ``key_name`` identifying the encoded column."""
        tagged_maps = (
            lookup_df.select(lit(key).alias("key_name"), "*")
            for key, lookup_df in self.maps.items()
        )
        return reduce(DataFrame.unionByName, tagged_maps)

    def write(self, folder: Location) -> None:
        if self.movable_files:
            self.movable_files.move_to(folder)
        else:
            _write_by_key(self.table(), folder, list(self.maps))

    @classmethod
    def read(
        cls,
        folder: Location,
        keys: Sequence[str],
        global_mean: float | None,
        train_rows: int,
    ) -> TargetEncodings:
        maps = _read_by_key(
            folder, keys, "category string, n bigint, encoded_value double"
        )
        return cls(maps, global_mean, train_rows)

    def _look_up(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        lookup_df = self.maps[key].selectExpr(
            "category AS _category", f"encoded_value AS {output_column}"
        )
        return df.join(
            lookup_df, expr(f"CAST({key} AS STRING) = _category"), "left"
        ).drop("_category")


def unpivot_categories(
    df: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``keys`` into rows of ``key_name`` and string ``category``, retaining the ``keep`` columns."""
    cast_df = df.select(*keep, *(col(key).cast("string") for key in keys))
    return cast_df.unpivot(list(keep), list(keys), "key_name", "category")


def fit_encodings(train_df: DataFrame, spec: FeatureSpec) -> TargetEncodings:
    """Compute ``(label sum + m * global mean) / (n + m)`` for all categorical columns in one aggregation.

    Labels are summed as decimals, so the encodings, and any model trained on them, are bit-for-bit
    reproducible regardless of partitioning.
    """
    keys = spec.category_columns
    # Every key's categories cover all rows, so the ratio of the grand totals is the global mean.
    label_stats = ObservedTable(
        _aggregate_labels(train_df, keys), n=F.sum("n"), label_sum=F.sum("label_sum")
    )
    folder = scratch_folder(train_df.sparkSession, "encodings")
    _write_by_key(label_stats.table, folder, keys)
    global_mean = (
        float(label_stats["label_sum"] / label_stats["n"]) if label_stats["n"] else None
    )

    encoded_value = _smoothed_mean(lit(global_mean).cast("double"), spec)
    stats_by_key = _read_by_key(
        folder, keys, "category string, n bigint, label_sum decimal(38,15)"
    )
    maps = {
        key: df.dropna(subset="category").select("category", "n", encoded_value)
        for key, df in stats_by_key.items()
    }
    return TargetEncodings(maps, global_mean, (label_stats["n"] or 0) // len(keys))


class CompanyTargetEncodings:
    """Per-company equivalent of :func:`fit_encodings`, fitted for all companies at once and stored in ``folder``."""

    def __init__(
        self, train_df: DataFrame, spec: FeatureSpec, folder: Location
    ) -> None:
        spark = train_df.sparkSession
        self._keys = spec.category_columns
        label_stats = stage(
            _aggregate_labels(
                train_df.withColumn("_company", col("company_id")),
                self._keys,
                "_company",
            ),
            "sums",
        )
        totals = label_stats.where(col("key_name") == "company_id").collect()
        self._totals = {
            row["_company"]: (float(row.label_sum / row.n), row.n) for row in totals
        }
        means = [(company_id, mean) for company_id, (mean, _) in self._totals.items()]
        self._means = create_small_dataframe(
            spark, means, "_company bigint, _mean double"
        )
        maps = join_on_keys(
            label_stats.dropna(subset="category"), self._means, ["_company"]
        ).select(
            "_company", "key_name", "category", "n", _smoothed_mean(col("_mean"), spec)
        )
        partition_columns = ["_company", "key_name"]
        self._folder = folder
        self._maps = write_table(
            maps.hint("rebalance", *partition_columns), folder, partition_columns
        )

    def train_rows(self, company_id: int) -> int:
        return self._totals[company_id][1] if company_id in self._totals else 0

    def apply(self, df: DataFrame) -> DataFrame:
        """Encode each row with its company's encodings, dropping rows of companies with no training data."""
        df = join_on_keys(
            df.withColumn("_company", col("company_id")), self._means, ["_company"]
        )
        for key in self._keys:
            lookup_df = self._maps.where(col("key_name") == key).select(
                "_company", "category", "encoded_value"
            )
            keyed_df = df.withColumn("category", col(key).cast("string"))
            joined_df = join_on_keys(
                keyed_df, lookup_df, ["_company", "category"], "left"
            )
            df = joined_df.withColumn(
                f"{key}_te", coalesce("encoded_value", "_mean")
            ).drop("category", "encoded_value")
        return df.drop("_company", "_mean")

    def of(self, company_id: int) -> TargetEncodings:
        """Return one company's encodings.

        Writing them moves their files, so call :meth:`apply` and consume its result first.
        """
        folder = self._folder / f"_company={company_id}"
        for key in self._keys:
            (folder / f"key_name={key}").make_folder()
        return replace(
            TargetEncodings.read(folder, self._keys, *self._totals[company_id]),
            movable_files=folder,
        )


def _aggregate_labels(
    train_df: DataFrame, keys: Sequence[str], *group_keys: str
) -> DataFrame:
    decimal_df = train_df.withColumn("_label", col(LABEL).cast("decimal(18,15)"))
    return (
        unpivot_categories(decimal_df, keys, keep=["_label", *group_keys])
        .groupBy(*group_keys, "key_name", "category")
        .agg(
            count("_label").alias("n"),
            F.sum("_label").cast("decimal(38,15)").alias("label_sum"),
        )
    )


def _smoothed_mean(global_mean: Column, spec: FeatureSpec) -> Column:
    smoothed_sum = col("label_sum").cast("double") + global_mean * spec.smoothing
    return try_divide(smoothed_sum, col("n") + spec.smoothing).alias("encoded_value")


def _write_by_key(df: DataFrame, folder: Location, keys: Sequence[str]) -> None:
    df.write.parquet(str(folder), partitionBy="key_name")
    for key in keys:
        (folder / f"key_name={key}").make_folder()


def _read_by_key(
    folder: Location, keys: Sequence[str], schema: str
) -> dict[str, DataFrame]:
    return {
        key: folder.spark.read.schema(schema).parquet(str(folder / f"key_name={key}"))
        for key in keys
    }

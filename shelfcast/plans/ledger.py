"""Incremental maintenance of the stored monthly tables as sales are inserted, updated and deleted.

Each update propagates its affected keys to the next table downstream::

    changes -> demand lines -> monthly rollup -> products -> extract, features or forecast

Affected groups are recomputed from their current rows rather than adjusted by a delta, so retracting
a sale never leaves a rounding error. Only affected rows are aggregated and written. The demand lines
and the rollup are partitioned by month, so only the affected months are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, shiftright, xxhash64

from shelfcast.operators.changes import extract_changed_lines, filter_unapplied_changes
from shelfcast.operators.joins import restrict_to
from shelfcast.operators.rollup import demand_lines, monthly_rollup, count_months_sold
from shelfcast.schemas import COMPANY_PRODUCT_KEYS, MEASURES, SERIES_MONTH_KEYS
from shelfcast.settings import SalesScope
from shelfcast.sources.scratch import ObservedTable, stage
from shelfcast.sources.store import (
    MONTH,
    RowFilter,
    TableStore,
    all_rows,
    make_month_filter,
    make_key_filter,
)

CHANGES = "latest_changes"
DEMAND = "demand_lines"
SALE_MONTHS = "sale_months"

# Sale ids are roughly chronological, so 2 ** 10 consecutive ids span very few months.
_ID_RANGE_BITS = 10


def record_latest_changes(store: TableStore, changes_df: DataFrame) -> DataFrame:
    """Upsert and return the latest change per sale, unless the same or a later change is already stored.

    Deletes are kept as tombstones so that an older, late-arriving change cannot restore a deleted sale.
    """
    store.declare(CHANGES, changes_df.schema)
    applied_df = store.read(
        CHANGES, make_key_filter(changes_df.select("sale_id").distinct())
    )
    return store.upsert(
        CHANGES, filter_unapplied_changes(changes_df, applied_df), ["sale_id"]
    )


def stage_with_months(rows: DataFrame, label: str) -> tuple[DataFrame, list[date]]:
    """Stage rows and collect their distinct months in the same pass. The list is bounded by the date range."""
    observed = ObservedTable(rows, months=collect_set(MONTH))
    return stage(observed.table, label), observed["months"]


@dataclass(frozen=True)
class DerivedTable:
    """A stored table in which the rows for each ``key`` depend only on the source rows with that key.

    Rows are replaced by key hash, which keeps the set of affected keys small enough to broadcast.
    Keys whose hashes collide are recomputed together, so the result stays exact.
    """

    name: str
    key: tuple[str, ...]

    def read(self, store: TableStore, row_filter: RowFilter = all_rows) -> DataFrame:
        return store.read(self.name, row_filter).drop("key_hash")

    def replace(self, store: TableStore, rows: DataFrame) -> None:
        store.replace(self.name, self._hashed(rows))

    def refresh(
        self,
        store: TableStore,
        affected_df: DataFrame,
        compute_rows: Callable[[RowFilter], DataFrame],
    ) -> DataFrame:
        """Recompute and replace the rows for the keys in ``affected_df``, and return the distinct keys.

        ``compute_rows`` reads the source with the given row filter and computes this table's rows from it.
        """
        has_month_key = MONTH in self.key
        distinct_df = affected_df.select(*self.key).distinct()
        keys_df, months = (
            stage_with_months(distinct_df, "touched")
            if has_month_key
            else (stage(distinct_df, "touched"), None)
        )
        hashes_df = self._hashed(keys_df).select("key_hash")

        def filter_to_affected_keys(source_df: DataFrame) -> DataFrame:
            return source_df.join(
                hashes_df.toDF("_hash"), self._hash() == col("_hash"), "left_semi"
            )

        rows = compute_rows(
            make_month_filter(months, filter_to_affected_keys)
            if has_month_key
            else filter_to_affected_keys
        )
        store.replace_groups(self.name, hashes_df, self._hashed(rows))
        return keys_df

    def _hashed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("key_hash", self._hash())

    def _hash(self) -> Column:
        return xxhash64(*self.key)


class IncrementalRollup:
    """Maintains the in-scope demand lines and their monthly rollup at the given ``grain``."""

    def __init__(
        self, scope: SalesScope, grain: tuple[str, ...] = SERIES_MONTH_KEYS
    ) -> None:
        if scope.by_raw_name:
            raise ValueError(
                "stored tables are kept by cleaned name; by_raw_name is for one-off extracts"
            )
        self.scope = scope
        self.rollup = DerivedTable("monthly_rollup", grain)

    def is_open(self, store: TableStore) -> bool:
        """Return whether the tables are already initialized. Raise if they were built for a different scope."""
        store.pin("scope", self.scope)
        return DEMAND in store

    def open(self, store: TableStore, lines_df: DataFrame) -> None:
        """Run the initial load from ``lines_df``, before any changes are applied."""
        demand_df = self._demand(lines_df)
        store.declare(DEMAND, demand_df.schema, by_month_and=["sale_id"])
        store.replace(DEMAND, demand_df)
        rollup_df = self._roll_up(store.read(DEMAND))
        store.declare(
            self.rollup.name, rollup_df.schema, by_month_and=COMPANY_PRODUCT_KEYS
        )
        self.rollup.replace(store, rollup_df)

    def update(self, store: TableStore, changes_df: DataFrame) -> DataFrame:
        """Apply changes and return the affected rollup keys."""
        if SALE_MONTHS not in store:
            store.replace(SALE_MONTHS, _build_sale_month_index(store.read(DEMAND)))
        new_changes_df = record_latest_changes(store, changes_df)
        sale_ids_df = new_changes_df.select("sale_id")
        # Change records do not include the sale's previous month, so look it up in the small id-range index.
        candidate_months = (
            store.read(SALE_MONTHS, make_key_filter(sale_ids_df.select(_id_range())))
            .agg(collect_set(MONTH))
            .first()[0]
        )
        retracted_df = store.read(
            DEMAND, make_month_filter(candidate_months, make_key_filter(sale_ids_df))
        )
        inserted_df = store.replace_groups(
            DEMAND, sale_ids_df, self._demand(extract_changed_lines(new_changes_df))
        )
        store.upsert(
            SALE_MONTHS, _build_sale_month_index(inserted_df), ["id_range", MONTH]
        )
        affected_df = retracted_df.unionByName(inserted_df)
        return self.rollup.refresh(
            store,
            affected_df,
            lambda row_filter: self._roll_up(store.read(DEMAND, row_filter)),
        )

    def _demand(self, lines_df: DataFrame) -> DataFrame:
        return demand_lines(lines_df, self.scope).select(
            "sale_id", *self.rollup.key, *MEASURES
        )

    def _roll_up(self, demand_df: DataFrame) -> DataFrame:
        return monthly_rollup(demand_df, self.rollup.key)


class IncrementalExtract(IncrementalRollup):
    """An incremental rollup that also tracks product eligibility in order to produce the monthly extract."""

    products = DerivedTable("products", COMPANY_PRODUCT_KEYS)

    def open(self, store: TableStore, lines_df: DataFrame) -> None:
        super().open(store, lines_df)
        self.products.replace(store, self._count_months(store, all_rows))

    def update(self, store: TableStore, changes_df: DataFrame) -> DataFrame:
        """Apply changes and return the keys whose extract rows may have changed.

        These include the full history of any product whose eligibility changed.
        """
        eligible_before_df = self._eligible(store)
        affected_keys_df = super().update(store, changes_df)
        affected_products_df = self.products.refresh(
            store, affected_keys_df, partial(self._count_months, store)
        )
        before_and_after_df = restrict_to(
            eligible_before_df.unionByName(self._eligible(store)), affected_products_df
        )
        # Staging tells the planner how small this result is, which avoids shuffling the rollup in the join below.
        eligibility_changes_df = stage(
            before_and_after_df.groupBy(*COMPANY_PRODUCT_KEYS)
            .count()
            .where(col("count") == 1)
            .drop("count"),
            "turned",
        )
        return affected_keys_df.unionByName(
            self.rollup.read(store, make_key_filter(eligibility_changes_df)).select(
                *self.rollup.key
            )
        )

    def extract(self, store: TableStore, row_filter: RowFilter = all_rows) -> DataFrame:
        """Return the current monthly extract: the rollup filtered to eligible products."""
        rows = restrict_to(self.rollup.read(store, row_filter), self._eligible(store))
        return rows.select(*self.rollup.key, *MEASURES)

    def latest_month(self, store: TableStore) -> date | None:
        """Return the extract's latest month, reading only the small products table."""
        return (
            self.products.read(store)
            .where("eligible")
            .agg(F.max("last_month"))
            .first()[0]
        )

    def _eligible(self, store: TableStore) -> DataFrame:
        return self.products.read(store).where("eligible").select(*COMPANY_PRODUCT_KEYS)

    def _count_months(self, store: TableStore, row_filter: RowFilter) -> DataFrame:
        return count_months_sold(
            self.rollup.read(store, row_filter), self.scope.min_months
        )


def _id_range() -> Column:
    return shiftright("sale_id", _ID_RANGE_BITS).alias("id_range")


def _build_sale_month_index(demand_df: DataFrame) -> DataFrame:
    return demand_df.select(_id_range(), MONTH).distinct()

"""Jobs that incrementally apply the change feed to stored tables.

Each job runs a full load from the stored sales when ``output_dir`` is empty, and applies only changes
on later runs. Updates are idempotent: duplicate and stale changes are ignored, so the feed can safely
be replayed, reordered or split into batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from shelfcast.operators.changes import (
    mark_unchanged,
    extract_changed_headers,
    extract_changed_lines,
)
from shelfcast.operators.features import add_features
from shelfcast.operators.joins import join_on_keys
from shelfcast.operators.rollup import join_sale_lines
from shelfcast.plans.history import stored_lines
from shelfcast.plans.ledger import (
    CHANGES,
    DerivedTable,
    IncrementalExtract,
    record_latest_changes,
)
from shelfcast.schemas import (
    SALE_DETAIL_SCHEMA,
    SALE_LINE_SCHEMA,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
)
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.scratch import resolve_output_folder
from shelfcast.sources.store import transaction
from shelfcast.sources.tables import read_sales, read_table

HEADER, DETAIL = "sale_header", "sale_detail"
EXTRACT_TABLE = DerivedTable("monthly_extract", SERIES_MONTH_KEYS)
FEATURES_TABLE = DerivedTable("features", SERIES_KEYS)


def merge_sale_changes(
    spark: SparkSession, data_dir: PathName, *, output_dir: PathName | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into a copy of the header and detail tables, and return the sale lines.

    Both tables are updated in one commit, together with the record of the latest change applied to each sale.
    """
    with transaction(
        resolve_output_folder(spark, output_dir) / "merged_sales"
    ) as tables:
        if HEADER not in tables:
            header, detail = read_sales(spark, data_dir)
            tables.replace(HEADER, mark_unchanged(header))
            tables.replace(DETAIL, detail)
        new_changes = record_latest_changes(
            tables, read_table(spark, data_dir, "sale_change")
        )
        tables.replace_groups(
            HEADER, new_changes.select("sale_id"), extract_changed_headers(new_changes)
        )
        tables.replace_groups(
            DETAIL,
            new_changes.select("sale_id"),
            extract_changed_lines(new_changes).select(*SALE_DETAIL_SCHEMA.names),
        )
    # No anti-join is needed: unchanged sales take their lines from the base table, changed sales from their change record.
    unchanged = join_sale_lines(
        tables.read(HEADER).where(isnull("change_id")), tables.read_base(DETAIL)
    )
    lines = unchanged.unionByName(extract_changed_lines(tables.read(CHANGES)))
    return lines.select(
        "sale_id", "sale_detail_id", "change_id", "status_id", *SALE_LINE_SCHEMA.names
    )


def refresh_monthly_panel(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Incrementally refresh the monthly extract and return it with ``is_new`` and ``previous_quantity`` columns."""
    incremental = IncrementalExtract(settings.scope)
    with transaction(
        resolve_output_folder(spark, output_dir) / "panel_ledger"
    ) as tables:
        if not incremental.is_open(tables):
            incremental.open(tables, stored_lines(spark, data_dir, settings.scope))
            EXTRACT_TABLE.replace(tables, incremental.extract(tables))
        snapshot = EXTRACT_TABLE.read(tables)
        affected = incremental.update(
            tables, read_table(spark, data_dir, "sale_change")
        )
        EXTRACT_TABLE.refresh(tables, affected, partial(incremental.extract, tables))
    previous = snapshot.select(
        *SERIES_MONTH_KEYS,
        lit(False).alias("is_new"),
        col("quantity").alias("previous_quantity"),
    )
    return join_on_keys(
        EXTRACT_TABLE.read(tables), previous, SERIES_MONTH_KEYS, "left"
    ).fillna({"is_new": True})


def refresh_features(
    spark: SparkSession,
    data_dir: PathName,
    *,
    settings: Settings = PRODUCTION,
    output_dir: PathName | None = None,
) -> DataFrame:
    """Incrementally refresh the feature table, rewriting only the series affected by the changes.

    Each affected series is recomputed in full, since correcting one month changes the lag features of later months.
    """
    incremental = IncrementalExtract(settings.scope)
    featurize = partial(add_features, spec=settings.features)
    with transaction(
        resolve_output_folder(spark, output_dir) / "feature_ledger"
    ) as tables:
        tables.pin("features", settings.features)
        if not incremental.is_open(tables):
            incremental.open(tables, stored_lines(spark, data_dir, settings.scope))
            FEATURES_TABLE.replace(tables, featurize(incremental.extract(tables)))
        affected = incremental.update(
            tables, read_table(spark, data_dir, "sale_change")
        )
        FEATURES_TABLE.refresh(
            tables,
            affected,
            lambda row_filter: featurize(incremental.extract(tables, row_filter)),
        )
    return FEATURES_TABLE.read(tables)

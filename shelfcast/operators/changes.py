"""Change data capture (CDC). Each change is a full snapshot of its sale, and the highest ``change_id`` wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, inline, lit, max_by, struct, when

from shelfcast.operators.joins import join_on_keys
from shelfcast.operators.rollup import is_sale_in_scope, join_sales_in_scope
from shelfcast.schemas import ID, SALE_HEADER_SCHEMA
from shelfcast.settings import SalesScope

DELETE = "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per sale. Partial aggregation reduces a hot key to one row per task before the shuffle."""
    state = struct(*(column for column in changes.columns if column != "sale_id"))
    return (
        changes.groupBy("sale_id")
        .agg(max_by(state, "change_id").alias("state"))
        .select("sale_id", "state.*")
    )


def filter_unapplied_changes(
    changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Return the latest change per sale, unless that ``change_id`` or a later one has already been applied.

    ``applied_changes`` must have at most one row per sale.
    """
    applied_ids = applied_changes.select("sale_id", col("change_id").alias("_applied"))
    is_stale = col("change_id") <= col("_applied")
    return join_on_keys(
        get_latest_changes(changes), applied_ids, ["sale_id"], "left_anti", is_stale
    )


def details_after_change() -> Column:
    """Return the array of a sale's lines after a change; null or empty if there are none."""
    return when(col("change_type") != DELETE, array_compact("details"))


def extract_changed_headers(changes: DataFrame) -> DataFrame:
    """Return the headers of upserted sales, each with its ``change_id``."""
    return changes.where(col("change_type") != DELETE).select(
        *SALE_HEADER_SCHEMA.names, "change_id"
    )


def extract_changed_lines(changes: DataFrame) -> DataFrame:
    """Explode upserted sales into lines, with their header columns and ``change_id``."""
    return changes.select(
        *SALE_HEADER_SCHEMA.names, "change_id", inline(details_after_change())
    )


def mark_unchanged(stored_df: DataFrame) -> DataFrame:
    """Add a null ``change_id`` to mark stored rows that did not come from the change feed."""
    return stored_df.withColumn("change_id", lit(None).cast(ID))


def get_current_lines(
    header: DataFrame, detail: DataFrame, changes: DataFrame, scope: SalesScope
) -> DataFrame:
    """Return the lines of the sales that are in scope after applying all changes.

    Removing a changed sale's header is enough to drop its stored lines, so the large detail table
    is joined only once.
    """
    unchanged_headers = header.join(
        changes.select("sale_id").distinct(), "sale_id", "left_anti"
    )
    changed_lines = extract_changed_lines(
        get_latest_changes(changes).where(is_sale_in_scope(scope))
    )
    return mark_unchanged(
        join_sales_in_scope(unchanged_headers, detail, scope)
    ).unionByName(changed_lines)

"""Null-safe equi-joins: null keys match each other, as they do in a ``groupBy``.

These are also useful for joining a table with its own aggregate. Spark rewrites null-safe join keys, so
each side gets its own shuffle, which adaptive query execution (AQE) requires to split skewed partitions.
It also prevents a downstream window from reusing the join's partitioning and reintroducing the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Null-safe join on ``keys``, keeping only the left key columns. Do not use for right or full joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def restrict_to(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` with a null-safe left semi join on all columns of ``keys``."""
    return join_on_keys(table, keys, keys.columns, "left_semi")

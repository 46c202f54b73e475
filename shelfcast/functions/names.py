"""Product name normalization and composite product keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, trim, when


def clean_name(name: Column) -> Column:
    """Lowercase and trim a name, collapsing each run of up to eight spaces into one.

    Nine spaces therefore become two. Tabs, non-breaking spaces and accents are preserved.
    """
    collapsed = when(
        name.contains("  "), regexp_replace(name, " {2,8}", " ")
    ).otherwise(name)
    return lower(trim(collapsed))


def product_key(product_id: Column, name: Column) -> Column:
    """Build the key ``<id>_<name>``, so a reused ID does not inherit history. Return null if the name is null."""
    return concat(product_id.cast("string"), lit("_"), name)

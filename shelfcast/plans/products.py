"""Reporting jobs for product catalogue maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalog
from shelfcast.plans.history import load_demand_lines, load_monthly_extract
from shelfcast.settings import PRODUCTION, Settings
from shelfcast.sources.files import PathName
from shelfcast.sources.tables import read_table


def product_name_variants(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Count the raw name variants that normalization merges for each product, and report the most frequent one."""
    return catalog.name_variants(read_table(spark, data_dir, "sale_detail"))


def reused_product_ids(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Find product ids whose history is split because they were sold under multiple names."""
    return catalog.find_reused_ids(
        load_monthly_extract(spark, data_dir, settings.scope).rows
    )


def product_identity_groups(
    spark: SparkSession, data_dir: PathName, *, settings: Settings = PRODUCTION
) -> DataFrame:
    """Group product ids into connected components by shared names, so renumbered products can be reviewed."""
    return catalog.group_connected_products(
        load_demand_lines(spark, data_dir, settings.scope)
    )

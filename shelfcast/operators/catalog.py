"""Relationships between product ids and names: spelling variants, reused ids and renumbered products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from shelfcast.functions.names import clean_name, product_key
from shelfcast.operators.components import find_component_roots
from shelfcast.operators.joins import join_on_keys
from shelfcast.operators.ordering import add_group_rank
from shelfcast.sources.scratch import stage


def name_variants(detail: DataFrame) -> DataFrame:
    """Return the number of spellings and the most frequent one per product id and cleaned name."""
    spellings = (
        detail.dropna(subset=["product_id", "product_name"])
        .groupBy("product_id", col("product_name").alias("spelling"))
        .agg(count("*").alias("lines"))
    )
    frequency_sort_key = struct(-col("lines"), "spelling")
    return spellings.groupBy(
        "product_id", clean_name(col("spelling")).alias("product_name")
    ).agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("spellings"),
        F.min(frequency_sort_key)["spelling"].alias("usual_spelling"),
        F.max("lines").alias("usual_lines"),
    )


def find_reused_ids(panel: DataFrame) -> DataFrame:
    """Return one row per name for product ids with multiple names, ranked by month of first sale."""
    name_stats = (
        panel.where(col("product_name").isNotNull())
        .groupBy("product_id", "product_name")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count_distinct("month_start").alias("months_sold"),
            F.sum("quantity").alias("quantity"),
        )
    )
    # A catch-all id can have an unbounded number of free-text names, too many for one window partition.
    ranked_names = add_group_rank(
        name_stats, ["product_id"], ["first_month", "product_name"]
    )
    return ranked_names.where(col("group_size") > 1).select(
        "product_id",
        "product_name",
        product_key(col("product_id"), col("product_name")).alias("product_key"),
        col("group_size").alias("name_count"),
        col("group_rank").cast("int").alias("name_order"),
        "first_month",
        "last_month",
        "months_sold",
        "quantity",
    )


def group_connected_products(demand: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected through shared names.

    Each id is linked to the smallest id with the same name. This keeps the edge count linear in the
    number of ids per name, whereas linking them pairwise would be quadratic.
    """
    id_name_pairs = stage(
        demand.select("product_id", "product_name").distinct(), "product-names"
    )
    named_products = id_name_pairs.where(col("product_name") != "")
    min_ids = named_products.groupBy("product_name").agg(
        F.min("product_id").alias("parent")
    )
    edges = join_on_keys(
        named_products,
        min_ids,
        ["product_name"],
        condition=col("parent") < col("product_id"),
    )
    roots = find_component_roots(
        edges.select(col("product_id").alias("node"), "parent").distinct()
    )

    candidate_roots = id_name_pairs.select(
        "product_id", col("product_id").alias("root")
    ).union(roots.select("node", "parent"))
    group_members = candidate_roots.groupBy("product_id").agg(
        F.min("root").alias("group_id")
    )
    group_sizes = roots.groupBy(col("parent").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    return join_on_keys(group_members, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )

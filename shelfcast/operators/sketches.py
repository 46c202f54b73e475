"""Approximate profiling with sketches. Each profile is a single aggregation with fixed-size state per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from shelfcast.functions.dates import month_start

# 2**14 HyperLogLog registers give a standard error below 1%.
DISTINCT_PRECISION = 14

# The rank error of a quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_monthly_assortment(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct sales, products and product-site pairs per company and month."""
    product_id = col("product_id")
    # xxhash64 skips nulls, so a null flag stops (branch null, warehouse 5) colliding with (branch 5, warehouse null).
    product_site_hash = xxhash64(
        product_id, "branch_id", isnull("branch_id"), "warehouse_id"
    )
    return lines.groupBy(
        "company_id", month_start(col("created_at")).alias("month_start")
    ).agg(
        count("*").alias("line_count"),
        _distinct_estimate(col("sale_id")).alias("approx_sales"),
        _distinct_estimate(product_id).alias("approx_products"),
        _distinct_estimate(when(product_id.isNotNull(), product_site_hash)).alias(
            "approx_product_sites"
        ),
    )


def estimate_quantiles_by_split(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles without interpolation, returning one row per split, column and percentile."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = df.groupBy("split").agg(
        count("*").alias("n"),
        *(
            percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
            for name in columns
        ),
    )
    return (
        sketches.unpivot(["split", "n"], list(columns), "feature", "values")
        .select(
            "split", "feature", "n", posexplode("values").alias("index", "approx_value")
        )
        .select(
            "split",
            "feature",
            lit(list(percentiles))[col("index")].alias("percentile"),
            "n",
            "approx_value",
        )
    )


def find_frequent_products(lines: DataFrame, min_share: float) -> DataFrame:
    """Find all products that account for at least ``min_share`` of a warehouse's lines.

    A frequent-items sketch with k counters has an error below 3.5 / k of the line count. It is sized to keep
    the error under a quarter of ``min_share``, and estimates are filtered at three quarters of ``min_share``.
    False positives are therefore possible, but never for products below half of ``min_share``.
    """
    max_items_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k", col("product_id"), lit(top_k), lit(max_items_tracked)
    )
    return (
        lines.dropna(subset=["warehouse_id", "product_id"])
        .groupBy("warehouse_id")
        .agg(count("*").alias("warehouse_lines"), sketch.alias("products"))
        .select(
            "warehouse_id",
            "warehouse_lines",
            inline("products").alias("product_id", "approx_lines"),
        )
        .where(col("approx_lines") >= 0.75 * min_share * col("warehouse_lines"))
        .select("warehouse_id", "product_id", "warehouse_lines", "approx_lines")
    )


def _distinct_estimate(value: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(value, DISTINCT_PRECISION))

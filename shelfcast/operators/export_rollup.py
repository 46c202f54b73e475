"""The back-test's monthly panel, built from the flat export.

It intentionally differs from the production extract: all companies and dates are included, products
are keyed by id only, and the price floor is applied to the monthly mean instead of to each line.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from shelfcast.functions.dates import month_start, parse_sale_time
from shelfcast.functions.numbers import finite_or_null, mean_price
from shelfcast.schemas import SERIES_ID_KEYS, SERIES_MONTH_ID_KEYS


def parse_dates(export_df: DataFrame) -> DataFrame:
    """Parse the ``create_date`` string into ``created_at``, which is null if parsing fails."""
    return export_df.withColumn("created_at", parse_sale_time(col("create_date")))


def undated_rows(export_df: DataFrame) -> DataFrame:
    """Return rows without a valid date, with ``missing_date`` or ``unreadable_date`` as their ``reason``."""
    raw_date = col("create_date")
    reason = when(raw_date.isNull(), "missing_date").otherwise("unreadable_date")
    return export_df.where(parse_sale_time(raw_date).isNull()).withColumn(
        "reason", reason
    )


def aggregate_monthly_totals(lines: DataFrame) -> DataFrame:
    """Compute additive totals per month, site and product id, excluding lines with a null key."""
    return _aggregate_months(
        lines,
        F.count("*").alias("line_count"),
        _total_quantity(col("quantity")).alias("quantity"),
        F.sum("unit_price").cast("decimal(38,6)").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    )


def combine_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Merge two results of :func:`aggregate_monthly_totals` by summing per key."""
    sums = [
        F.sum(name).alias(name)
        for name in totals.columns
        if name not in SERIES_MONTH_ID_KEYS
    ]
    return totals.unionByName(other_totals).groupBy(*SERIES_MONTH_ID_KEYS).agg(*sums)


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Replace ``price_sum`` and ``price_count`` with the mean ``unit_price``."""
    mean = try_divide(col("price_sum").cast("double"), "price_count")
    return totals.withColumn("unit_price", mean).drop("price_sum", "price_count")


def build_export_panel(export_df: DataFrame, price_floor: Decimal | None) -> DataFrame:
    """Compute monthly ``quantity`` and mean ``unit_price``, keeping only means above ``price_floor`` if it is set."""
    totals = aggregate_monthly_totals(parse_dates(export_df))
    if price_floor is not None:
        totals = totals.where(
            _mean_exceeds(col("price_sum"), col("price_count"), price_floor)
        )
    return with_mean_price(totals).drop("line_count")


def compare_price_floors(export_df: DataFrame, price_floor: Decimal) -> DataFrame:
    """Return the series-months where the per-line and monthly-mean price floors keep different numbers of lines."""
    quantity = col("quantity")
    price = col("unit_price")
    line_passes = price > lit(price_floor)
    month_passes = _mean_exceeds(F.sum(price), F.count(price), price_floor)
    return _aggregate_months(
        parse_dates(export_df),
        count_if(line_passes).alias("line_rule_lines"),
        _total_quantity(when(line_passes, quantity)).alias("line_rule_quantity"),
        mean_price(when(line_passes, price)).alias("line_rule_price"),
        when(month_passes, F.count("*")).otherwise(0).alias("month_rule_lines"),
        when(month_passes, _total_quantity(quantity))
        .otherwise(0.0)
        .alias("month_rule_quantity"),
        when(month_passes, mean_price(price)).alias("month_rule_price"),
    ).where(col("line_rule_lines") != col("month_rule_lines"))


def _aggregate_months(lines: DataFrame, *aggregates: Column) -> DataFrame:
    # Drop undated lines by filtering on an aggregate: a plain filter would be pushed down below the
    # projection and parse every date a second time.
    return (
        lines.dropna(subset=SERIES_ID_KEYS)
        .withColumn("month_start", month_start(col("created_at")))
        .groupBy(*SERIES_MONTH_ID_KEYS)
        .agg(*aggregates, F.count("month_start").alias("_dated"))
        .where(col("_dated") > 0)
        .drop("_dated")
    )


def _total_quantity(quantity: Column) -> Column:
    return coalesce(F.sum(finite_or_null(quantity)), lit(0.0))


def _mean_exceeds(total: Column, count: Column, threshold: Decimal) -> Column:
    """Check whether the mean strictly exceeds ``threshold``, using decimals and no division to avoid rounding error."""
    return total > count * lit(threshold)

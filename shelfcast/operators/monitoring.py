"""Monitoring metrics for series history, target encoding coverage and feature drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.dates import calendar_months_between
from shelfcast.operators.accuracy import ZERO_TOLERANCE
from shelfcast.operators.encoding import TargetEncodings, unpivot_categories
from shelfcast.operators.features import (
    TEST,
    TRAIN,
    all_not_null,
    series_window,
    train_test_split_column,
)
from shelfcast.operators.horizon import is_recent
from shelfcast.session import create_small_dataframe
from shelfcast.settings import Settings


def profile_series(
    features: DataFrame, latest_month: Column, settings: Settings
) -> DataFrame:
    """Return each series' date range, gaps, train and test row counts, and whether it is still active.

    The window and the aggregation reuse the partitioning from feature computation.
    """
    month = col("month_start")
    previous_month = lag(month).over(series_window(features, settings.features))
    annotated = features.withColumns(
        {
            "_gap": greatest(
                calendar_months_between(previous_month, month) - 1, lit(0)
            ).cast("bigint"),
            "_split": when(
                all_not_null(features.columns),
                train_test_split_column(settings.split_date),
            ),
        }
    )
    profiles = annotated.groupBy(*settings.features.series_columns).agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        count("*").alias("months_sold"),
        F.sum("_gap").alias("missing_months"),
        F.max("_gap").alias("longest_gap"),
        *(
            count_if(col("_split") == split).alias(f"{split}_rows")
            for split in (TRAIN, TEST)
        ),
    )
    return profiles.withColumn(
        "active", is_recent(col("last_month"), latest_month, settings.recency_months)
    )


def compute_fallback_rates(
    populations: Mapping[str, DataFrame], encodings: TargetEncodings
) -> DataFrame:
    """Compute how often null or unseen categories fall back to the global mean, per population and encoded column."""
    keys = list(encodings.maps)
    encoding_lookup = encodings.table().select("key_name", "category", "encoded_value")
    tagged_dfs = (
        df.select(lit(name).alias("population"), *keys)
        for name, df in populations.items()
    )
    categories = unpivot_categories(
        reduce(DataFrame.unionByName, tagged_dfs), keys, keep=["population"]
    )
    counts = categories.groupBy("population", "key_name", "category").agg(
        count("*").alias("rows")
    )
    # Add zero counts so that empty populations still appear in the report.
    zero_counts = create_small_dataframe(
        encoding_lookup.sparkSession,
        [(name, key, 0) for name in populations for key in keys],
        "population string, key_name string, rows bigint",
    )
    joined = counts.join(encoding_lookup, ["key_name", "category"], "left").unionByName(
        zero_counts, allowMissingColumns=True
    )

    is_missing = isnull("category")
    is_unseen = ~is_missing & isnull("encoded_value")
    return (
        joined.groupBy("population", "key_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_missing, col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(when(is_unseen, col("rows")).otherwise(0)).alias("unseen_rows"),
            count_if(is_unseen).alias("unseen_categories"),
        )
        .withColumn(
            "fallback_share",
            try_divide(col("null_rows") + col("unseen_rows"), "row_count"),
        )
    )


def compute_monthly_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the shift of each test month's mean from the training mean, in training standard deviations."""
    # Group all training rows under a null month so that one aggregation computes both train and test statistics.
    periods = df.withColumn(
        "month_start", when(col("split") == TEST, col("month_start"))
    )
    summaries = [
        struct(
            lit(name).alias("feature"),
            avg(name).alias("month_mean"),
            stddev_pop(name).alias("stddev"),
        )
        for name in columns
    ]
    statistics = (
        periods.groupBy("month_start")
        .agg(count("*").alias("n"), array(*summaries).alias("summaries"))
        .select("month_start", "n", inline("summaries"))
    )
    is_train = isnull("month_start")
    feature_window = Window.partitionBy("feature")
    comparison = statistics.select(
        "month_start",
        "feature",
        "n",
        "month_mean",
        F.max(when(is_train, col("month_mean")))
        .over(feature_window)
        .alias("train_mean"),
        F.max(when(is_train, col("stddev"))).over(feature_window).alias("train_stddev"),
    )
    train_stddev = col("train_stddev")
    shift = when(
        train_stddev >= ZERO_TOLERANCE,
        (col("month_mean") - col("train_mean")) / train_stddev,
    )
    return comparison.where(~is_train).withColumn("shift", shift)

"""Test metrics, quality checks, ordering, connected components and sketches against known and brute-force results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfcast.operators import accuracy, catalog, ordering, sketches
from shelfcast.plans import extraction_sql, preparation_sql, profiling
from shelfcast.session import create_small_dataframe
from tests.support import records, run_sql, values


def test_regression_metrics_and_r2_edge_cases(spark):
    cases = {
        "usual": [(1, 1), (2, 2), (3, 5)],
        "constant and perfect": [(0.1, 0.1)] * 3,
        "constant and wrong": [(0.1, 0.1), (0.1, 2), (0.1, 0.1)],
        "single": [(1, 3)],
    }
    rows = [(name, *pair) for name, pairs in cases.items() for pair in pairs]
    df = create_small_dataframe(
        spark, rows, "name string, actual double, predicted double"
    )
    metrics = {
        row["name"]: row for row in records(accuracy.regression_metrics(df, ["name"]))
    }
    usual = metrics["usual"]
    assert [usual["mae"], usual["rmse"], usual["bias"]] == pytest.approx(
        [2 / 3, (4 / 3) ** 0.5, -2 / 3]
    )
    assert [metrics[name]["r2"] for name in cases] == pytest.approx([-1, 1, 0, None])
    assert accuracy.regression_metrics(df.where("actual > 9"), []).isEmpty()


@pytest.mark.parametrize("partitions", [2, 3, 7])
def test_constant_actuals_have_zero_variance_for_any_partitioning(spark, partitions):
    df = spark.range(26, numPartitions=partitions).selectExpr(
        "expm1(log1p(2D)) actual", "2.5D predicted"
    )
    assert values(accuracy.regression_metrics(df, []), "actual_variance", "r2") == [
        (0, 0)
    ]


def test_worst_products_are_ranked_by_mae_then_lowest_id(spark):
    errors = create_small_dataframe(
        spark,
        [(4, 2.0), (1, 0.5), (3, 2.0), (2, 7.0), (5, 2.0)],
        "product_id bigint, mae double",
    )
    worst_products = accuracy.rank_worst_products(errors, 3).collect()
    assert [tuple(row) for row in worst_products] == [
        (1, 2, 7.0),
        (2, 3, 2.0),
        (3, 4, 2.0),
    ]


def test_row_numbering_follows_sort_order_with_skewed_groups(spark):
    rows = [
        (None if index % 50 == 0 else min(index % 7, 2), f"{index * 7919 % 3001:04d}")
        for index in range(3000)
    ]
    df = create_small_dataframe(spark, rows, "kind int, label string")
    sorted_rows = values(df, "kind", "label")

    numbered, count = ordering.add_row_position(df, ["kind", "label"])
    assert count == 3000
    assert values(numbered, "row_position", "kind", "label") == [
        (index, *row) for index, row in enumerate(sorted_rows)
    ]

    group_sizes = Counter(kind for kind, _ in rows)
    seen = Counter()
    ranked = ordering.add_group_rank(df, ["kind"], ["label"])
    for kind, _, rank, size in values(
        ranked, "kind", "label", "group_rank", "group_size"
    ):
        seen[kind] += 1
        assert (rank, size) == (seen[kind], group_sizes[kind])
    assert seen == group_sizes


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, [None, None]), (1, [1, 1]), (30, [3, 27]), (31, [4, 28])],
)
def test_exact_quantiles_round_rank_up(spark, count, expected):
    probabilities = [Fraction(1, 10), Fraction(9, 10)]
    assert ordering.exact_quantiles(spark.range(count, 0, -1), "id", probabilities) == (
        expected,
        count,
    )


def test_exact_quantiles_count_ties_and_ignore_nulls(spark):
    df = create_small_dataframe(
        spark, zip([1.0] + [5.0] * 7 + [9.0, 9.5] + [None] * 20), "value double"
    )
    probabilities = [Fraction(decile, 10) for decile in (1, 2, 8, 9)]
    assert ordering.exact_quantiles(df, "value", probabilities) == ([1, 5, 5, 9], 10)


def compute_expected_groups(pairs):
    groups = {product: {product} for product, _ in pairs}
    for name in {name for _, name in pairs if name}:
        merged = set().union(
            *(
                groups[product]
                for product, product_name in pairs
                if product_name == name
            )
        )
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (product, min(group), len(group)) for product, group in groups.items()
    )


def collect_identity_groups(spark, pairs):
    lines = create_small_dataframe(
        spark, pairs, "product_id bigint, product_name string"
    )
    return values(
        catalog.group_connected_products(lines), "product_id", "group_id", "group_size"
    )


@settings(max_examples=4)
@given(
    st.lists(
        st.tuples(
            st.integers(-5, 30), st.sampled_from([None, "", *"abcdefghijklmnopqrst"])
        ),
        min_size=35,
    )
)
def test_connected_components_match_brute_force(spark, pairs):
    assert collect_identity_groups(spark, pairs) == compute_expected_groups(pairs)


def test_long_name_chain_and_hot_key_form_two_connected_components(spark):
    ids = random.Random(1).sample(range(300), 300)
    chain_pairs = [
        (product, f"name {index + offset}")
        for index, product in enumerate(ids)
        for offset in (0, 1)
    ]
    hot_key_pairs = [(product, "miscellaneous") for product in range(1000, 6000)]
    assert Counter(
        row[1:] for row in collect_identity_groups(spark, chain_pairs + hot_key_pairs)
    ) == {(0, 300): 300, (1000, 5000): 5000}


def test_approximate_distinct_counts_are_accurate_at_low_and_high_cardinality(
    spark, untidy_shop
):
    exact = run_sql(
        f"""
        SELECT company_id, month_start, count(*), count(DISTINCT sale_id), count(DISTINCT product_id),
               count(DISTINCT (branch_id, warehouse_id, product_id)) FILTER (product_id IS NOT NULL)
        FROM ({extraction_sql.lines_in_scope_sql(company="IS NOT NULL")}) GROUP BY ALL
        """,
        untidy_shop,
    )
    estimated = profiling.approx_monthly_assortment(spark, untidy_shop)
    for actual, expected in zip(
        values(estimated, *estimated.columns),
        values(exact, *exact.column_names),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], abs=1)

    high_volume_month = spark.range(300_000).selectExpr(
        "1 company_id",
        "date'2024-01-01' created_at",
        "id div 3 sale_id",
        "id % 20000 product_id",
    )
    lines = high_volume_month.withColumns(
        {"branch_id": col("sale_id"), "warehouse_id": lit(1)}
    )
    assert sketches.estimate_monthly_assortment(lines).first()[3:] == pytest.approx(
        (100_000, 20_000, 300_000), rel=0.03
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, larger_sample_shop):
    rows = records(run_sql(preparation_sql.COMPLETE_ROWS, larger_sample_shop))
    quantiles = records(profiling.approx_feature_quantiles(spark, larger_sample_shop))
    assert len(quantiles) == 2 * 8 * 7
    for quantile in quantiles:
        sorted_values = sorted(
            row[quantile["feature"]]
            for row in rows
            if row["split"] == quantile["split"]
        )
        value = quantile["approx_value"]
        tolerance = 0.001 * len(sorted_values) + 1
        min_rank = bisect_left(sorted_values, value - 1e-9) + 1
        max_rank = bisect_right(sorted_values, value + 1e-9)
        assert quantile["n"] == len(sorted_values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile["percentile"] * len(sorted_values) / 100
            <= max_rank + tolerance
        )


def test_frequent_products_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    shares = (
        {product: 0.01 for product in range(20)}
        | {product: 0.0049 for product in range(20, 40)}
        | {40: 0.3}
    )
    products = [
        product
        for product, share in shares.items()
        for _ in range(round(share * 100_000))
    ]
    products += range(100, 100 + 100_000 - len(products))
    random.Random(2).shuffle(products)
    rows = [(1, product) for product in products] + [(2, 7), (2, None), (None, 7)]
    result = sketches.find_frequent_products(
        create_small_dataframe(spark, rows, "warehouse_id bigint, product_id bigint"),
        0.01,
    )

    *high_volume_rows, low_volume_row = values(
        result, "warehouse_id", "product_id", "warehouse_lines", "approx_lines"
    )
    assert low_volume_row == (2, 7, 1, 1)
    assert [product for _, product, _, _ in high_volume_rows] == [*range(20), 40]
    for _, product, line_count, estimate in high_volume_rows:
        assert line_count == 100_000
        assert math.isclose(
            estimate, shares[product] * line_count, abs_tol=0.0025 * line_count
        )


def test_frequent_products_per_warehouse_have_no_false_negatives(
    spark, larger_sample_shop
):
    lines = run_sql(
        extraction_sql.lines_in_scope_sql(extraction_sql.STORED_LINES),
        larger_sample_shop,
    )
    counts = Counter(
        pair for pair in values(lines, "warehouse_id", "product_id") if None not in pair
    )
    totals = Counter(warehouse for warehouse, _ in counts.elements())
    report = profiling.approx_frequent_products(
        spark, larger_sample_shop, min_share=0.02
    )
    rows_by_key = {
        (row["warehouse_id"], row["product_id"]): row for row in records(report)
    }
    assert (
        rows_by_key.keys()
        >= {pair for pair, count in counts.items() if count >= 0.02 * totals[pair[0]]}
        != set()
    )
    for pair, row in rows_by_key.items():
        assert row["warehouse_lines"] == totals[pair[0]]
        assert row["approx_lines"] == pytest.approx(
            counts[pair], abs=0.005 * totals[pair[0]]
        )

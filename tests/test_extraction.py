"""Tests for aggregating sale line items into monthly rows, using a minimal dataset for each rule."""

import math
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shelfcast.errors import SchemaError
from shelfcast.plans import backtest, extraction, preparation
from shelfcast.schemas import SALE_DETAIL_SCHEMA, SALE_HEADER_SCHEMA, conform_to_schema
from shelfcast.settings import PRODUCTION, SalesScope
from shelfcast.sources.tables import read_table
from tests.shops import SalesDataBuilder, make_line_item
from tests.support import records, values

ALL_PRODUCTS_CONFIG = replace(PRODUCTION, scope=SalesScope(min_months=1))


def test_price_floor_is_exclusive_and_start_date_is_inclusive(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.sell("2022-12-31 23:59:59.999999", make_line_item(1, price=1.01))
    builder.sell(
        "2023-01-01", make_line_item(2, price=1), make_line_item(3, price=1.01)
    )
    builder.sell("2023-01-01", make_line_item(4), status_id=20)
    builder.sell("2023-01-01", make_line_item(5), company_id=151)
    monthly_df = extraction.extract_monthly_sales(
        spark, builder.write(tmp_path), settings=ALL_PRODUCTS_CONFIG
    )
    assert values(monthly_df, "product_id") == [3]


def test_all_scope_filters_are_configurable(spark, tmp_path):
    builder = SalesDataBuilder()
    for day in ("2019-12-31", "2020-01-01", "2020-02-01"):
        builder.sell(
            day,
            make_line_item(1, price=0.6),
            make_line_item(2, price=0.5),
            company_id=9,
            status_id=1,
        )
    scope = SalesScope(9, 1, Decimal("0.5"), date(2020, 1, 1), min_months=2)
    monthly_df = extraction.extract_monthly_sales(
        spark, builder.write(tmp_path), settings=replace(PRODUCTION, scope=scope)
    )
    assert values(monthly_df, "month_start", "product_id") == [
        (date(2020, 1, 1), 1),
        (date(2020, 2, 1), 1),
    ]


def test_min_months_counts_across_warehouses_but_not_companies(spark, tmp_path):
    builder = SalesDataBuilder()
    for month in range(1, 7):
        builder.sell(date(2024, month, 1), make_line_item(1), warehouse_id=month % 2)
        builder.sell(
            date(2024, month, 1), make_line_item(2), company_id=150 + month // 6
        )
        builder.sell(date(2024, 1, month), make_line_item(3))
    assert (
        values(
            extraction.extract_all_companies(spark, builder.write(tmp_path)),
            "product_id",
        )
        == [1] * 6
    )


def test_quantity_is_summed_and_price_is_an_unweighted_mean(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.sell(
        "2024-01-05",
        make_line_item(1, "Green  Tea", 1, 10),
        make_line_item(1, "green tea", 9, 20),
        make_line_item(2, None, math.nan, 5),
    )
    monthly_df = extraction.extract_monthly_sales(
        spark, builder.write(tmp_path), settings=ALL_PRODUCTS_CONFIG
    )
    assert values(monthly_df, "product_name", "quantity", "unit_price") == [
        (None, None, 5),
        ("green tea", 10, 15),
    ]


def test_grouping_by_raw_name_leaks_same_month_into_lag(spark, tmp_path):
    builder = SalesDataBuilder()
    builder.sell(
        "2024-01-05",
        make_line_item(1, "green  tea", 1, 10),
        make_line_item(1, "green tea", 9, 20),
    )
    input_dir = builder.write(tmp_path)
    settings = replace(PRODUCTION, scope=SalesScope(min_months=1, by_raw_name=True))
    features_df = preparation.build_features(spark, input_dir, settings=settings)
    assert values(features_df, "quantity", "lag_1") == [
        (1, None),
        (9, pytest.approx(math.log(2))),
    ]
    assert values(
        preparation.active_series(spark, input_dir, settings=settings), "unit_price"
    ) == [20]


def test_extract_is_sorted_by_month_descending(spark, sample_shop):
    months = [
        row["month_start"]
        for row in records(extraction.extract_monthly_sales(spark, sample_shop))
    ]
    assert len(set(months)) > 1
    assert months == sorted(months, reverse=True)


def test_extract_all_companies_overwrites_table_on_rerun(
    spark, sample_shop, seasonal_shop, tmp_path
):
    expected_count = extraction.extract_all_companies(spark, seasonal_shop).count()
    extraction.extract_all_companies(spark, sample_shop, output_dir=tmp_path)
    assert (
        extraction.extract_all_companies(
            spark, seasonal_shop, output_dir=tmp_path
        ).count()
        == expected_count
    )
    assert (
        spark.read.parquet(str(tmp_path / "monthly_extract" / "company_id=152")).count()
        == 10
    )


def test_line_and_monthly_price_floors_differ_with_low_priced_items(spark, tmp_path):
    builder = SalesDataBuilder()
    common_fields = {
        "create_date": "2024-01-05",
        "company_id": 1,
        "branch_id": 1,
        "warehouse_id": 1,
    }
    items_with_mean_at_floor = [
        make_line_item(2, price=price) for price in (0.1, 0.2, 2.7)
    ]
    line_items = [
        make_line_item(1, quantity=1, price=0.5),
        make_line_item(1, quantity=2, price=2.5),
        *items_with_mean_at_floor,
    ]
    builder.rows["sales_export"] = [{**common_fields, **item} for item in line_items]
    comparison_df = backtest.price_floor_comparison(spark, builder.write(tmp_path))
    columns = (
        "product_id",
        "line_rule_quantity",
        "line_rule_price",
        "month_rule_quantity",
        "month_rule_price",
    )
    assert values(comparison_df, *columns) == [
        (1, 2, 2.5, 3, 1.5),
        (2, 1, 2.7, 0, None),
    ]


def test_undated_export_rows_are_quarantined_and_counted(
    spark, seasonal_shop, tmp_path, caplog
):
    backtest.export_monthly_panel(spark, seasonal_shop, output_dir=tmp_path)
    quarantined_df = spark.read.parquet(str(tmp_path / "undated_rows"))
    assert values(quarantined_df, "create_date", "reason") == [
        ("31/12/2024", "unreadable_date")
    ]
    assert "1 export rows have no readable date" in caplog.text


def test_all_schema_errors_are_reported_at_once(spark, sample_shop):
    invalid_df = (
        read_table(spark, sample_shop, "sale_header")
        .drop("status_id")
        .withColumn("created_at", lit("today"))
    )
    with pytest.raises(
        SchemaError,
        match="sale_header: column created_at is string.*column status_id is missing",
    ):
        conform_to_schema(invalid_df, SALE_HEADER_SCHEMA, "sale_header")


def test_narrower_types_are_cast_to_schema(spark):
    detail_df = spark.sql(
        "SELECT 1 sale_detail_id, 2BD sale_id, 3S product_id, 'tea' product_name, 4 quantity, 1.5D unit_price, 0 note"
    )
    conformed_df = conform_to_schema(detail_df, SALE_DETAIL_SCHEMA, "sale_detail")
    assert conformed_df.schema.simpleString() == SALE_DETAIL_SCHEMA.simpleString()
    assert tuple(conformed_df.first()) == (1, 2, 3, "tea", 4.0, Decimal("1.5"))


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="sale_header.parquet"):
        extraction.extract_monthly_sales(spark, tmp_path)

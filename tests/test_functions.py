"""Edge-case tests for the column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from shelfcast.functions import csv_fields, dates, names, numbers
from shelfcast.session import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, inputs, data_type):
        df = create_small_dataframe(
            spark, [(value,) for value in inputs], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_expected_outputs(column_fn, cases, data_type="string"):
        assert dict(zip(cases, evaluate(column_fn, cases, data_type))) == cases

    return assert_expected_outputs


def test_clean_name_collapses_each_run_of_up_to_eight_spaces(check):
    check(
        names.clean_name,
        {
            f"a{' ' * num_spaces}b": f"a{' ' * math.ceil(num_spaces / 8)}b"
            for num_spaces in range(26)
        },
    )


def test_clean_name_preserves_other_whitespace_and_accents(check):
    preserved_chars = "\t\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}"
    cases = {
        "  Green TEA ": "green tea",
        "ÑANDÚ": "ñandú",
        f"{preserved_chars}E{preserved_chars}": f"{preserved_chars}e{preserved_chars}",
    }
    check(names.clean_name, {**cases, "   ": "", "": "", None: None})


def test_product_key_is_null_only_when_name_is_null(check):
    check(
        lambda name: names.product_key(lit(7), name),
        {"tea": "7_tea", "": "7_", None: None},
    )


def test_parse_sale_time_accepts_valid_timestamps(check):
    check(
        dates.parse_sale_time,
        {
            "2024-02-29": datetime(2024, 2, 29),
            "0001-01-01": datetime(1, 1, 1),
            "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
            "2024-03-01T23:59:59.5": datetime(2024, 3, 1, 23, 59, 59, 500000),
            "9999-12-31 23:59:59.999999": datetime.max,
        },
    )


def test_parse_sale_time_returns_null_for_invalid_timestamps(check):
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
    ]
    malformed = [
        "2024-1-1",
        "2024-01",
        "2024-01-01 10:00",
        "2024-01-01 10:00:00.",
        "2024-01-01 10:00:00.1234567",
    ]
    invalid_chars_or_empty = [
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 10:00:00Z",
        "٢٠٢٤-01-01",
        "today",
        "",
        None,
    ]
    check(
        dates.parse_sale_time,
        dict.fromkeys(out_of_range + malformed + invalid_chars_or_empty),
    )


def test_month_start_at_month_boundaries(check):
    cases = {
        datetime(2024, 1, 31, 23, 59, 59, 999999): date(2024, 1, 1),
        datetime(2024, 2, 1): date(2024, 2, 1),
    }
    check(dates.month_start, cases, "timestamp_ntz")


def test_month_range():
    assert dates.month_range(date(2024, 10, 1), date(2025, 4, 1), step=3) == [
        date(2024, 10, 1),
        date(2025, 1, 1),
        date(2025, 4, 1),
    ]
    assert dates.month_range(date(2024, 12, 2), date(2025, 1, 1)) == [date(2025, 1, 1)]
    assert (
        dates.month_range(date(2025, 1, 1), date(2024, 12, 1))
        == dates.month_range(date(2025, 1, 1), None)
        == []
    )


def test_to_log_is_null_for_net_returns_and_non_finite_values(check):
    check(
        numbers.to_log,
        {0.0: 0.0, **dict.fromkeys([-1.0, -2.0, math.nan, math.inf, -math.inf, None])},
        "double",
    )


def test_round_hundredths_rounds_scaled_value_half_to_even(check):
    check(
        numbers.round_hundredths,
        {1.015: 1.01, 0.125: 0.12, 0.375: 0.38, -0.125: -0.12},
        "double",
    )


def test_whole_units_ignore_noise_below_half_a_hundredth(evaluate):
    log_forecasts = [math.log1p(units) for units in (2.004, 2.006, 0.004, -0.3)]
    assert evaluate(numbers.whole_units, log_forecasts, "double") == [2, 3, 0, 0]


def test_split_record_enforces_strict_csv_quoting(check):
    check(
        lambda line: transform(csv_fields.split_record(line), csv_fields.field_value),
        {
            "a, b ,": ["a", " b ", None],
            '"a,b","","say ""hi""",\\': ["a,b", None, 'say "hi"', "\\"],
            '""""': ['"'],
            ',"🌿"': [None, "🌿"],
            **dict.fromkeys(
                ['"open', 'in"side', '"a"b', ' "a"', '"a" ', '"""', '"a"\r']
            ),
        },
    )


def test_split_record_handles_very_long_quoted_record(evaluate):
    line = '"' + 'x""' * 100_000 + '"' + ',"y"' * 50_000
    (fields,) = evaluate(csv_fields.split_record, [line], "string")
    assert (len(fields), len(fields[0])) == (50_001, 300_002)

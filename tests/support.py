"""Helpers for running SQL over a directory of Parquet tables and for comparing results."""

from __future__ import annotations

import csv
import io
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.settings import (
    BACKTEST,
    PRODUCTION,
    GridSearch,
    TreeSettings,
    backtest_search,
    production_search,
)

# Small ensembles for testing the pipeline around the model. Accuracy tests use full-length ensembles.
SMALL_TREES = TreeSettings(trees=2, leaves=8, min_leaf_rows=2)
STUMP = replace(SMALL_TREES, leaves=2)
SMALL = replace(
    PRODUCTION,
    learner=SMALL_TREES,
    search=GridSearch((STUMP, SMALL_TREES), folds=5, metric="mae"),
)
SMALL_BACKTEST = replace(
    BACKTEST,
    learner=SMALL_TREES,
    search=GridSearch((STUMP, SMALL_TREES), folds=3, metric="r2"),
)
FULL_LENGTH = replace(
    PRODUCTION, search=production_search(100, leaves=(2, 4), min_leaf_rows=(30,))
)
FULL_LENGTH_BACKTEST = replace(
    BACKTEST,
    learner=replace(BACKTEST.learner, trees=100),
    search=backtest_search(
        (100,), leaves=(2, 4), min_leaf_rows=(20,), learning_rates=(0.05,)
    ),
)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, preserving their order."""
    return _to_arrow(result).to_pylist()


def values(result: DataFrame | pa.Table, *columns: str) -> list:
    """Collect the given columns, sorted with nulls first, as tuples (or scalars for a single column)."""
    rows = sorted(
        (tuple(row.values()) for row in records(result.select(list(columns)))),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [row[0] for row in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    left, right = (
        sorted((tuple(row.values()) for row in t.to_pylist()), key=_sort_key)
        for t in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in filename order without Spark, and return their shared header and all rows."""
    headers, rows = set(), []
    for part_file in sorted(folder.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            header, *data_rows = csv.reader(stream)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


def read_folder_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def configured(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_config = {key: spark.conf.get(key) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started inside the ``with`` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    original_group_id = sc.getLocalProperty("spark.jobGroup.id")
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", original_group_id)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    def value_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (1, value)

    return tuple(map(value_key, row))

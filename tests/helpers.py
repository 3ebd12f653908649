"""Test helpers for comparing DataFrames with reference SQL and injecting job failures."""

import io
import itertools
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from orderstrata.queries.catalog import load_reference_sql
from orderstrata.sources import files
from orderstrata.sources.shop import INPUT_SCHEMAS

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@contextmanager
def setting(spark, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class Crash(Exception):
    pass


_writes_left: dict[str, Iterator[int]] = {}
_original_publish = files.publish


@contextmanager
def crash_after_writes(folder: Path, count: int):
    """Allow ``count`` new batch writes under ``folder``. Raise ``Crash`` right after the last and on any later ones."""
    _writes_left[str(folder)] = itertools.count(count - 1, -1)
    try:
        yield
    finally:
        del _writes_left[str(folder)]


def publish_or_crash(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Wrap ``files.publish`` in all tests, injecting failures only inside ``crash_after_writes``."""
    countdown = next(
        (
            counter
            for folder, counter in list(_writes_left.items())
            if path.startswith(f"{folder}/")
        ),
        None,
    )
    remaining_writes = (
        1
        if countdown is None or files.exists(rows.sparkSession, path)
        else next(countdown)
    )
    if remaining_writes >= 0:
        _original_publish(rows, path, partition_by)
    if remaining_writes <= 0:
        raise Crash(path)


def connect(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = folder / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows read by its file scans, excluding pruned files and row groups."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows written by all of its shuffles."""

    def sum_shuffle_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_rows(node.plan())
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_rows + sum(
            sum_shuffle_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_rows(df._jdf.queryExecution().executedPlan())


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components of an undirected edge list as sets of nodes."""
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, frozenset([left])) | component_by_node.get(
            right, frozenset([right])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, since floats may differ in the last digits."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(x, rel=1e-12) if isinstance(x, float) else x
            for x in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, name: str, folder: Path) -> None:
    """Assert that ``result`` has the same columns, types and rows as the named reference SQL query."""
    with connect(folder) as connection:
        expected = connection.sql(load_reference_sql(name))
        expected_types = [
            SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.collect(), expected.fetchall())

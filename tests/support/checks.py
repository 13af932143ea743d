"""Helpers for comparing results with SQL definitions and expected values."""

import itertools
import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.definitions import load_job_definitions
from matchlake.warehouse.store import Warehouse


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas for use in a brute-force reference implementation."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def join_match_column(data_dir: str, fact_table: str, column: str) -> pd.DataFrame:
    """Join one ``match_history`` column onto a fact table, dropping rows where it is null."""
    matches_pdf = table(data_dir, "match_history")[["match_id", column]].dropna()
    return table(data_dir, fact_table).merge(matches_pdf, on="match_id")


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in an in-process DuckDB with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.execute(sql)


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return type(one) is type(other) and one == other


def assert_matches_definition(result_df: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the columns and rows match the job's SQL definition, ignoring row order."""
    cursor = query(data_dir, load_job_definitions()[job])
    assert result_df.columns == [column[0] for column in cursor.description]
    expected = sorted(cursor.fetchall(), key=_non_float_sort_key)
    actual = sorted(map(tuple, result_df.collect()), key=_non_float_sort_key)
    for actual_row, expected_row in itertools.zip_longest(actual, expected):
        assert (
            actual_row
            and expected_row
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} is not {expected_row}"


def snapshot_warehouse(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Return the sorted row reprs of every non-blank warehouse table, keyed by table name."""
    warehouse = Warehouse(spark, root)
    return {
        name: sorted(map(repr, df.collect()))
        for name, df in warehouse.tables().items()
        if not warehouse.is_blank(name)
    }


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, keyed by path."""
    files = filter(Path.is_file, Path(directory).rglob("*"))
    return {str(file): file.stat().st_mtime_ns for file in files}


def submit_job_checks(
    request: pytest.FixtureRequest, check: Callable[[SparkSession, str, str], None]
) -> dict[str, Future]:
    """Run ``check(session, job, root)`` for the ``job`` of each selected test using the calling fixture.

    Checks run concurrently, each in its own warehouse, as one job on so little data leaves cores idle.
    """
    spark, tmp_path_factory = map(
        request.getfixturevalue, ("spark", "tmp_path_factory")
    )
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(
                check, spark.newSession(), job, str(tmp_path_factory.mktemp(job))
            )
            for job in (test.callspec.params["job"] for test in tests)
        }

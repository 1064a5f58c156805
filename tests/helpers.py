"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.queries.statements import get_statement
from lapsewatch.sources.files import RecordStore
from lapsewatch.sources.tables import SCHEMAS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def build_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows))


def write_table(folder: str | Path, name: str, rows: Iterable[Mapping]) -> None:
    pq.write_table(build_arrow_table(name, rows), f"{folder}/{name}.parquet")


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(data: DataFrame | list[dict], key: str) -> dict:
    rows = data if isinstance(data, list) else records(data)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows."""
    return run_sql(data_dir, get_statement(name))


def _sort_key(row: Mapping) -> tuple:
    """Build a sort key with floats last, so rounding error only affects otherwise equal rows."""
    non_null = [value for value in row.values() if value is not None]
    floats = [round(value, 7) for value in non_null if isinstance(value, float)]
    exact_values = [
        value for value in non_null if not isinstance(value, float | dict | list)
    ]
    return [value is None for value in row.values()], exact_values, floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual_rows, expected_rows = (
        sorted(data if isinstance(data, list) else records(data), key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        assert all(
            map(_values_match, left.values(), right.values())
        ), f"{left} instead of {right}"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(path_part: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a crash just before a journal write to a path containing ``path_part``.

    The first ``after`` matching writes succeed.
    """
    original_create = RecordStore.create
    write_counter = count()

    def create_or_crash(store: RecordStore, name: str, record: dict) -> None:
        if path_part in store.path and next(write_counter) >= after:
            raise SimulatedCrash("stopped for the test")
        original_create(store, name, record)

    with patch.object(RecordStore, "create", create_or_crash):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)

"""Helpers for building small tables and comparing results."""

import datetime
import math
import uuid
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evalframe.sources.tables import SCHEMAS

START = datetime.datetime(2025, 1, 6, tzinfo=datetime.UTC)


def timestamp_at(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with nulls.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (0,) if value is None else (1, value)


def _approx_equal(left: object, right: object) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _approx_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"found {actual_row!r}, wanted {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def run_sql(sql: str, tables_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that a DataFrame matches the result of a DuckDB query and return the row count."""
    expected = run_sql(sql, tables_dir)
    assert_same_rows(records(df), expected)
    return len(expected)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


class EventRecorder:
    """Records events from inside Spark tasks, as files in a folder."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self._folder = folder

    def add(self, event: str) -> None:
        (self._folder / uuid.uuid4().hex).write_text(event, encoding="utf-8")

    def events(self) -> list[str]:
        return sorted(
            path.read_text(encoding="utf-8") for path in self._folder.iterdir()
        )

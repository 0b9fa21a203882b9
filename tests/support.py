"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def rows_of(result: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing float rounding."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    got, wanted = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    got, wanted = (
        sorted(diff.elements(), key=sort_key) for diff in (got - wanted, wanted - got)
    )
    for row, other in zip(got, wanted):
        matches = row == other or (
            len(row) == len(other) and all(map(_is_close, row, other))
        )
        assert matches, f"got {row}, expected {other}"
    assert len(got) == len(wanted), f"surplus {got[-3:]}, missing {wanted[-3:]}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same schema and rows as ``sql`` returns in DuckDB.

    A trailing ``loaded_at`` column only needs to hold a single non-null value.
    """
    with connect(data_dir) as connection:
        sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert result.dtypes == expected, f"got {result.dtypes}, expected {expected}"
    rows = rows_of(result)
    if result.columns[-1] == "loaded_at":
        load_times = {row[-1] for row in rows}
        assert len(load_times) <= 1 and None not in load_times
        rows, sql = [
            row[:-1] for row in rows
        ], f"SELECT * EXCLUDE (loaded_at) FROM ({sql})"
    assert_same_rows(rows, fetch_sql_rows(data_dir, sql))


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b

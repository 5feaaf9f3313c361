"""Helpers for comparing Spark results with DuckDB queries and plain Python rows."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ratewise.sources.catalog import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def connect_duckdb(
    data_dir: str, tables: Iterable[str] = SCHEMAS
) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load each of the ``tables`` that exists in ``data_dir``."""
    connection = duckdb.connect()
    for name in tables:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.register("incoming", pq.read_table(path))
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [repr(round(value, 6) + 0.0) for value in floats], floats


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance of 1e-9 for floats."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` on the tables in ``data_dir``."""
    with connect_duckdb(data_dir, tables) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(actual, expected.fetchall())


def get_formatted_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string. Thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(df: DataFrame) -> str:
    plan = get_formatted_plan(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    return plan


@contextmanager
def checked_writes(session: SparkSession) -> Iterator[list[str]]:
    """Check and collect the query plan of every Parquet write in the session, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if writer._spark is session:
            plans.append(assert_scalable_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield plans

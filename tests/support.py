"""Helpers for comparing Spark results with DuckDB results and hand-computed expected rows."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when

from tablewarden.sources.datasets import current_paths
from tablewarden.sources.files import Folder


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving order. Uses Arrow to keep extreme timestamps exact."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def query_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == list(expected.columns)
        assert_same_rows(actual_df, expected.fetchall())


def explain_plan(df: DataFrame) -> str:
    """Return the query plan that ``explain("formatted")`` would print."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def inject_read_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return a copy of ``df`` whose last column fails the task when evaluated for a row matching ``condition``."""
    last_column = df.columns[-1]
    return df.withColumn(
        last_column,
        when(condition, raise_error("made-up failure")).otherwise(col(last_column)),
    )


def read_csv_records(dataset: str | Path) -> list[list[str]]:
    """Read an export's records in file order with Python's CSV reader, as an external consumer would."""
    records = []
    for part in sorted(Path(dataset).glob("part-*")):
        with part.open(encoding="utf-8-sig", newline="") as file:
            records += list(csv.reader(file))[1:]
    return records


def read_published_ids(folder: Folder, dataset: str) -> list[int] | None:
    """The sorted numbers in the first column of an export's current version; none if it is not published."""
    paths = list(map(Path, current_paths(folder, dataset)))
    files = [
        file
        for path in paths
        for file in (path.glob("part-*") if path.is_dir() else [path])
    ]
    lines = (line for file in files for line in file.read_text().splitlines()[1:])
    return sorted(int(line.partition(",")[0]) for line in lines) if paths else None


def read_visible_files(directory: str | Path) -> dict[str, bytes]:
    """Return file contents keyed by relative path, skipping files and directories prefixed with ``_`` or ``.``."""
    files = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    visible = (
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (directory / path).read_bytes() for path in sorted(visible)}


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

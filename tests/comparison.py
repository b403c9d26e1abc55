"""Helpers for comparing query results against reference SQL."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_RESULT_COLUMNS_TEXT = Path(__file__).with_name("result_columns.txt").read_text()
RESULT_COLUMNS = dict(
    re.findall(r"(?m)^(\w+): (.*)", _RESULT_COLUMNS_TEXT.replace("\n    ", " "))
)


def validate_result_schema(query_name: str, result_df: DataFrame) -> DataFrame:
    """Assert that column names and types match the query's expected schema, if listed, and return the DataFrame."""
    actual_schema = ", ".join(map(" ".join, result_df.dtypes))
    assert actual_schema == RESULT_COLUMNS.get(query_name, actual_schema)
    return result_df


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, reference_sql: str
) -> None:
    """Assert multiset equality on the reference query's columns, comparing doubles to ten significant digits."""
    connection.register("actual", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {reference_sql}")
    columns = ", ".join(
        f"""printf('%.9e', "{name}")""" if dtype == "DOUBLE" else f'"{name}"'
        for name, dtype, *_ in connection.execute("DESCRIBE expected").fetchall()
    )

    def diff_rows(left: str, right: str) -> list[tuple]:
        diff_sql = (
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
        )
        return connection.execute(f"{diff_sql} ORDER BY ALL LIMIT 2").fetchall()

    unexpected = diff_rows("actual", "expected")
    missing = diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"\nunexpected: {unexpected}\nmissing:    {missing}"

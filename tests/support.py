"""Helpers for building small input tables and comparing Spark results against DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ourives.feeds import FEEDS
from ourives.specification import duckdb_sql

_ARCHIVE_COLUMNS = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "file_text": "string",
}
TABLES = {feed.table: feed.bronze_columns for feed in FEEDS} | {
    "landing_files": _ARCHIVE_COLUMNS,
    "landing_rewrites": _ARCHIVE_COLUMNS,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {
    "date": date.fromisoformat,
    "decimal(10,2)": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for `scale_factor` under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build a typed Arrow table from tuples, parsing date, timestamp and decimal strings."""
    rows = list(rows)
    arrays = {}
    for index, (name, sql_type) in enumerate(columns.items()):
        parse = _TEXT_PARSERS.get(sql_type, str)
        values = [
            parse(row[index]) if isinstance(row[index], str) else row[index]
            for row in rows
        ]
        arrays[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(arrays)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], **columns: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all five input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_clean_data(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the cleaned `clientes`, `vendas` and `suporte` available as CTEs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"WITH {duckdb_sql('clean_data')} {query}").fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` has the same schema and rows as `query` run in DuckDB over `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types)), df.dtypes
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == _with_tolerance(
            expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _with_tolerance(row: tuple) -> tuple:
    return tuple(
        pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
        for cell in row
    )


def _sort_key(row: tuple) -> list:
    return [(cell is not None, cell) for cell in row]

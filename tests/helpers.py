"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.queries import sql
from forecourt.sources.feeds import COLUMN_DICTIONARY, FEEDS, OUTLET_REGISTRY

DEFAULT_LOADED_AT = datetime(2025, 1, 2, 3, 4, 5)

RAW_COLUMNS = {
    **{
        feed.table: (*feed.columns, "arquivo_origem", "data_ingestao") for feed in FEEDS
    },
    OUTLET_REGISTRY.table: (
        *OUTLET_REGISTRY.columns,
        "arquivo_origem",
        "lote_id",
        "data_ingestao",
    ),
    COLUMN_DICTIONARY.table: COLUMN_DICTIONARY.columns,
    "load_log": ("lote_id", "tabela", "fonte", "data_ingestao", "raw_root"),
}


def make_raw_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw table from partial rows. Missing lineage columns get defaults; other missing columns are null."""
    schema = pa.schema(
        (name, pa.timestamp("us") if name == "data_ingestao" else pa.string())
        for name in RAW_COLUMNS[table]
    )
    defaults = {
        "arquivo_origem": "a.csv",
        "lote_id": "b1",
        "data_ingestao": DEFAULT_LOADED_AT,
    }
    return pa.Table.from_pylist([defaults | dict(row) for row in rows], schema)


def write_raw_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder`` and return its path. Tables that are not provided are written empty."""
    for table in RAW_COLUMNS:
        pq.write_table(
            make_raw_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


_shared_connection = cache(connect)


def run_reference_sql(data_dir: str, query_name: str) -> duckdb.DuckDBPyRelation:
    """Run one of the library's SQL queries in DuckDB, caching its result and dependencies as tables for later tests."""
    connection = _shared_connection(data_dir)
    for name in (*sql.get_dependencies(query_name), query_name):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {name} AS\n{sql.read_query_body(name)}"
        )
    return connection.table(query_name)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Only floats use a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or as scalars for a single column, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final only after ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings_changed(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)

"""Helpers for building source folders and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from callweave.definitions import build_definition_query
from callweave.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_METRICS = {
    "FileSourceScanExec": {"scanned": "numOutputRows", "files": "numFiles"},
    "ShuffleExchangeExec": {"shuffled": "shuffleRecordsWritten"},
}


def get_env_folder_or_skip(env_var: str) -> Path:
    """Return the folder path from an environment variable, or skip the test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a DDL-style schema such as ``a int, b string``."""
    return spark.createDataFrame(
        _table(dict(column.split() for column in schema.split(",")), rows)
    )


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the source table's declared schema."""
    return _table(SCHEMAS[table_name], rows)


def write_sources(folder: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every source table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the folder's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def run_sql_definition(source_dir: str, name: str) -> pa.Table:
    """Return the result of one of the library's SQL definitions."""
    return run_sql(source_dir, build_definition_query(name))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, column.to_pylist())
        for column in (table.select(columns) if columns else table)
    ]
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floating-point noise."""
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} should be {wanted}"


def collect_plan_metrics(df: DataFrame) -> Counter:
    """Execute a DataFrame and return its plan's counts of rows ``scanned``, rows ``shuffled`` and ``files`` read."""
    df.collect()
    metrics = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        for name, spark_metric in _METRICS.get(node_type, {}).items():
            metrics[name] += node.longMetric(spark_metric).value()
        stack += map(children.apply, range(children.size()))
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
    return metrics


def get_scanned_files(df: DataFrame) -> set[str]:
    """Return the input files that contribute rows to a simple scan."""
    return {path for (path,) in df.select(input_file_name()).distinct().collect()}


def _table(columns: Mapping[str, str], rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (1, round(value, 9) if isinstance(value, float) else value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

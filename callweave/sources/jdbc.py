"""Parallel reads from a relational database.

Equal-width ranges partition sparse, skewed and string ids poorly. Instead, split boundaries come from
quantiles queried from the database, and each connection reads the rows matching one predicate.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField

DEFAULT_CONNECTIONS = 8
_FETCH_SIZE = 10_000

# Types that round-trip exactly as SQL literals, and large text types that cannot be sorted.
_EXACT_TYPES = ("byte", "short", "integer", "long", "decimal", "double", "string")
_LARGE_OBJECT_TYPES = ("CLOB", "NCLOB", "LONG VARCHAR")


class _Split(NamedTuple):
    rows: int
    condition: str


def get_column_bounds(
    spark: SparkSession, url: str, table: str, column: str
) -> tuple[int, int]:
    """Query the database for a column's minimum and maximum; return zeros if it has no values."""
    query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(url, query).first()
    return lower_bound or 0, upper_bound or 0


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: Sequence[str],
    max_connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a table in at most ``max_connections`` partitions, each with at most twice an even share of rows.

    Rows are split on the first column of ``split_by``, which should be indexed. Skewed values, including
    null, are split again on the next column, so only rows that are equal in all columns must share a
    partition. Missing or unsortable columns are skipped. Every row is read exactly once, even if it is
    inserted after the split boundaries were computed.
    """
    reader = spark.read.option("fetchsize", _FETCH_SIZE)
    unpartitioned_df = reader.jdbc(url, table)
    splittable_columns = {
        field.name.lower(): f'"{field.name}"'
        for field in unpartitioned_df.schema
        if _is_splittable(field)
    }
    split_columns = [
        splittable_columns[name] for name in split_by if name in splittable_columns
    ]
    if max_connections < 2 or not split_columns:
        return unpartitioned_df
    splitter = _TableSplitter(spark, url, table)
    (root_split,) = splitter.measure(["1 = 1"])
    splits = list(
        splitter.cut(
            root_split, split_columns, math.ceil(root_split.rows / max_connections)
        )
    )
    return reader.jdbc(
        url, table, predicates=_assign_splits_to_connections(splits, max_connections)
    )


class _TableSplitter:
    """Computes a table's splits using single-row queries."""

    def __init__(self, spark: SparkSession, url: str, table: str):
        self._spark = spark
        self._url = url
        self._table = table

    def measure(self, predicates: Sequence[str]) -> list[_Split]:
        """Count the rows matching each predicate in a single scan."""
        count_exprs = (
            f"COUNT(CASE WHEN {predicate} THEN 1 END) AS n{index}"
            for index, predicate in enumerate(predicates)
        )
        return list(
            map(_Split, map(int, self._ask(", ".join(count_exprs), "")), predicates)
        )

    def cut(
        self, split: _Split, columns: Sequence[str], target_rows: int
    ) -> Iterator[_Split]:
        """Recursively divide a split into splits of at most ``target_rows`` rows, as far as ``columns`` allow."""
        if split.rows <= target_rows or not columns:
            yield split
            return
        column = columns[0]
        bounds = list(self._quantiles(split, columns[0], target_rows))
        inner_ranges = [
            f"{column} > {low} AND {column} < {high}" for low, high in pairwise(bounds)
        ]
        outer_ranges = (
            [f"< {bounds[0]}", f"> {bounds[-1]}"] if bounds else ["IS NOT NULL"]
        )
        comparisons = [*outer_ranges, *(f"= {bound}" for bound in bounds), "IS NULL"]
        predicates = [
            *inner_ranges,
            *(f"{column} {comparison}" for comparison in comparisons),
        ]
        for child_split in self.measure(
            [f"{split.condition} AND {predicate}" for predicate in predicates]
        ):
            yield from self.cut(child_split, columns[1:], target_rows)

    def _quantiles(self, split: _Split, column: str, target_rows: int) -> Iterator[str]:
        """Yield a boundary value every ``target_rows`` rows, ascending in the database's collation."""
        seek_comparison = "IS NOT NULL"
        offset_clause = (
            f"ORDER BY {column} OFFSET {target_rows - 1} ROWS FETCH NEXT 1 ROWS ONLY"
        )
        for _ in range(split.rows // target_rows):
            row = self._ask(
                column,
                f"WHERE {split.condition} AND {column} {seek_comparison} {offset_clause}",
            )
            if not row or not (bound := _to_sql_literal(row[0])):
                return
            yield bound
            seek_comparison = f"> {bound}"

    def _ask(self, columns: str, clauses: str) -> Row | None:
        query = f"(SELECT {columns} FROM {self._table} {clauses}) answer"
        return self._spark.read.jdbc(self._url, query).first()


def _is_splittable(field: StructField) -> bool:
    is_sortable = field.metadata.get("jdbcClientType") not in _LARGE_OBJECT_TYPES
    return is_sortable and field.dataType.typeName() in _EXACT_TYPES


def _to_sql_literal(value: int | float | Decimal | str) -> str | None:
    """Format a value as a SQL literal, or return None if it has no portable representation."""
    if isinstance(value, str):
        return (
            None
            if "\\" in value or not value.isprintable()
            else "'" + value.replace("'", "''") + "'"
        )
    if isinstance(value, float):
        return f"{value:.16E}" if math.isfinite(value) else None
    return f"{Decimal(value):f}"


def _assign_splits_to_connections(
    splits: Sequence[_Split], max_connections: int
) -> list[str]:
    """Greedily assign each split, largest first, to the connection with the fewest rows."""
    connection_heap = [(0, []) for _ in range(max_connections)]
    for split in sorted(splits, reverse=True):
        row_count, predicates = connection_heap[0]
        heapq.heapreplace(
            connection_heap,
            (row_count + split.rows, [*predicates, f"({split.condition})"]),
        )
    return [" OR ".join(predicates) for _, predicates in connection_heap if predicates]

"""Permissive source reads, so that a single invalid value cannot fail a load.

An id that arrives as a string, decimal or double and is not exactly a 64-bit integer is read as null and
recorded with its raw value; so is a position or flag that is not a 32-bit integer. Rows quarantined for
such a value during landing are read back the same way, so a load gives the same result before and
after landing.
"""

import logging
import random
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from callweave.operators.stacking import union_with_label
from callweave.sources.schemas import (
    SCHEMAS,
    UPSTREAM_SOURCES,
    conform_to_schema,
    build_id_casts,
)
from callweave.sources.tables import Sources, quarantine_path, read_raw, table_path
from callweave.storage import files
from callweave.storage.scratch import Measured

log = logging.getLogger(__name__)

SOURCE_FILE_COLUMN = "source_file"
# Maximum number of files in a pushed-down file filter, which lets the scan skip all other files.
MAX_NAMED_FILES = 100_000


class _OpenedTable(NamedTuple):
    rows: DataFrame
    bad_ids: DataFrame | None


class SourceReader:
    """Reads the tables at one location. ``on_bad_ids`` is called with each table's ``bad_ids``, if any."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_bad_ids: Callable[[str, DataFrame], None] | None = None,
    ):
        self._spark = spark
        self._location = location
        self._set_aside = on_bad_ids
        self._database_stamp = (
            random.getrandbits(63) if location.startswith("jdbc:") else None
        )
        self._opened: dict[str, _OpenedTable] = {}
        self._locks = defaultdict(Lock)

    def sources(self) -> Sources:
        """Return the tables conformed to their declared schemas."""
        return Sources(self._spark, self.rows, self.bad_ids)

    def rows(self, table: str) -> DataFrame:
        """Return a table with its ids cast and ``SOURCE_FILE_COLUMN``, a hash of each row's source file.

        The hash covers the file's path, size and modification time. A database has no files, so all its
        rows share one value, which is regenerated on each run.
        """
        return self._open(table).rows

    def listing(self, table: str) -> DataFrame:
        """Return ``SOURCE_FILE_COLUMN`` for each of a table's current files, without opening them."""
        if self._database_stamp is not None:
            return self._spark.range(1).select(self._file())
        reader = self._spark.read.format("binaryFile")
        file_listings = (
            reader.load(table_path(location, table))
            for location in self._locations(table)
        )
        return reduce(
            DataFrame.union, (df.select(self._file()) for df in file_listings)
        )

    def stamps(self, tables: Sequence[str]) -> dict[str, int]:
        """Return a fingerprint per table that changes whenever a file is added, removed or rewritten."""
        file_hashes = union_with_label(
            {table: self.listing(table) for table in tables}, "table_name"
        )
        return dict.fromkeys(tables, 0) | dict(
            file_hashes.groupBy("table_name").agg(bit_xor(SOURCE_FILE_COLUMN)).collect()
        )

    def rows_in(self, table: str, requested_files: DataFrame) -> DataFrame:
        """Return at least the ``rows`` whose ``SOURCE_FILE_COLUMN`` appears in ``requested_files``."""
        file_hashes = (
            requested_files.select(SOURCE_FILE_COLUMN)
            .distinct()
            .limit(MAX_NAMED_FILES + 1)
            .collect()
        )
        if len(file_hashes) > MAX_NAMED_FILES:
            return self.rows(table)
        in_list = ", ".join(f"{file_hash}L" for (file_hash,) in file_hashes)
        return self.rows(table).filter(
            f"{SOURCE_FILE_COLUMN} IN ({in_list})" if file_hashes else "false"
        )

    def bad_ids(self, table: str) -> DataFrame | None:
        """Return each invalid value's ``column_name``, ``raw_value`` and row ids, or None if all are valid."""
        return self._open(table).bad_ids

    def _open(self, table: str) -> _OpenedTable:
        with self._locks[table]:
            if table not in self._opened:
                self._opened[table] = self._screen(table)
            return self._opened[table]

    def _locations(self, table: str) -> list[str]:
        quarantine_dir = quarantine_path(self._location)
        has_quarantine = self._database_stamp is None and files.exists(
            self._spark, table_path(quarantine_dir, table)
        )
        return [self._location, quarantine_dir] if has_quarantine else [self._location]

    def _file(self) -> Column:
        if self._database_stamp is not None:
            return lit(self._database_stamp).cast("bigint").alias(SOURCE_FILE_COLUMN)
        metadata_columns = (
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        return xxhash64(*metadata_columns).alias(SOURCE_FILE_COLUMN)

    def _screen(self, table: str) -> _OpenedTable:
        file_hash = self._file()
        conformed_dfs = []
        cast_failure_dfs = []
        for raw_df in (
            read_raw(self._spark, location, table)
            for location in self._locations(table)
        ):
            casts = build_id_casts(raw_df, table) if table in UPSTREAM_SOURCES else {}
            conformed_dfs.append(
                conform_to_schema(
                    raw_df.withColumns({**casts, SOURCE_FILE_COLUMN: file_hash}),
                    table,
                    also=[SOURCE_FILE_COLUMN],
                )
            )
            cast_failure_dfs += [_find_cast_failures(raw_df, table)] if casts else []
        df = reduce(DataFrame.unionByName, conformed_dfs)
        if (
            not cast_failure_dfs
            or not (
                bad_ids := Measured(
                    reduce(DataFrame.union, cast_failure_dfs).distinct()
                )
            ).count
        ):
            return _OpenedTable(df, None)
        log.warning(
            "%s: %d values are no ids and are read as null", table, bad_ids.count
        )
        if self._set_aside:
            self._set_aside(table, bad_ids.rows)
        return _OpenedTable(df, bad_ids.rows)


def _find_cast_failures(df: DataFrame, table: str) -> DataFrame:
    casts = build_id_casts(df, table)
    id_names = (
        name
        for name, declared_type in SCHEMAS[table].items()
        if declared_type == "bigint"
    )
    id_columns = (
        casts.get(name, col(name)).cast("bigint").alias(name) for name in id_names
    )
    failure_structs = (
        when(
            isnotnull(name) & cast_value.isNull(),
            struct(
                lit(name).alias("column_name"),
                col(name).cast("string").alias("raw_value"),
            ),
        )
        for name, cast_value in casts.items()
    )
    return df.select(*id_columns, inline(array(*failure_structs))).filter(
        isnotnull("column_name")
    )

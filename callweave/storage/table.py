"""A file-backed keyed table with atomic writes.

Spark cannot overwrite a folder it is reading, and a partial overwrite loses the old data. Each
write therefore goes to a new subfolder, ``write=<n>``, and is committed by creating the empty marker
``_<n>.<mode>`` next to it; ``_<n>.<mode>.<m>`` means it also supersedes the writes from ``m``
onward. Files are never renamed or deleted, so a DataFrame is a snapshot of the table at the time
``read`` was called. Concurrent writers are not supported.
"""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import LongType, StructField, StructType

from callweave.operators.bloom import prefilter_by_keys
from callweave.operators.joins import semi_join, anti_join
from callweave.storage import files
from callweave.storage.formats import PARQUET, FileFormat
from callweave.storage.scratch import Measured, materialize

# Appends and upserts write only their own rows. At MAX_PARTS parts, the small, recent ones are merged.
# Full compaction runs only once upserts grow the table beyond MAX_GROWTH times its largest part.
MAX_PARTS = 64
MAX_GROWTH = 3
# A delete rewrites individual files and marks the originals retired. Above this limit it rewrites the table.
MAX_RETIRED_FILES = 10_000

_WRITE = "write"
_FILE = "_file"
_RETIRED = "_retired"
_FOLDER = re.compile(rf"{_WRITE}=(\d+)")
_MARKER = re.compile(r"_(\d+)\.(replace|append|upsert)(?:\.(\d+))?")


class _WriteEntry(NamedTuple):
    number: int
    mode: str


class Table:
    """A persisted table. It is created by its first write and reads as empty until then."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key or self.schema.names)
        self._format = file_format
        self._nulls = file_format.has_null_keys
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._current_writes())

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        writes = self._current_writes()
        if not writes:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self._latest(self._scan(writes), writes).select(self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, "replace")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for existing keys."""
        self._write(df, "append")
        self._compact_if_due()

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys. Nulls also overwrite stored values."""
        self._write(df, "upsert")
        self._compact_if_due()

    def insert_absent(self, df: DataFrame) -> None:
        """Insert only the rows of ``df`` with new keys, leaving existing rows unchanged."""
        self.append(self.absent(df))

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        batch = Measured(df)
        if not batch.count:
            return batch.rows
        return anti_join(
            batch.rows,
            self.candidates(batch.rows.select(self.key)),
            self.key,
            self._nulls,
        )

    def lookup(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``df``."""
        keys_df = df.select(self.key)
        return semi_join(self.candidates(keys_df), keys_df, self.key, self._nulls)

    def candidates(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter the table for a join, returning a superset of the rows matching ``keys_df`` on its columns."""
        is_broadcastable = files.fits_broadcast_threshold(self.spark, self.folders())
        return (
            self.read() if is_broadcastable else prefilter_by_keys(self.read(), keys_df)
        )

    def keys(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the stored keys, optionally prefiltered to a superset of those in ``filter_df``.

        Upserts never remove keys, so this skips filtering out superseded rows and may return duplicates.
        """
        writes = self._current_writes()
        keys_df = (self._scan(writes) if writes else self.read()).select(self.key)
        skip_prefilter = filter_df is None or files.fits_broadcast_threshold(
            self.spark, self.folders()
        )
        return keys_df if skip_prefilter else prefilter_by_keys(keys_df, filter_df)

    def delete(self, df: DataFrame) -> None:
        """Delete the stored rows whose key appears in ``df``, rewriting only the affected files.

        If the table has received upserts, its keys must be unique.
        """
        if not (writes := self._current_writes()):
            return
        keys_df = materialize(df.select(self.key))
        stored_df = self._scan(writes)
        files_df = semi_join(
            prefilter_by_keys(stored_df, keys_df), keys_df, self.key, self._nulls
        ).select(_FILE, _WRITE)
        affected_files = dict(
            files_df.distinct().limit(MAX_RETIRED_FILES + 1).collect()
        )
        if len(affected_files) + len(self._retired(writes)) > MAX_RETIRED_FILES:
            self.replace(anti_join(self.read(), keys_df, self.key, self._nulls))
        elif affected_files:
            current_df = self._latest(
                stored_df.filter(_build_file_predicate(affected_files)), writes
            )
            # Rows rewritten from an upsert must still supersede older rows with the same key.
            mode = (
                "upsert"
                if any((n, "upsert") in writes[1:] for n in affected_files.values())
                else "append"
            )
            self._write(
                anti_join(current_df, keys_df, self.key, self._nulls),
                mode,
                retiring=list(affected_files),
            )
            self._compact_if_due()

    def compact(self) -> None:
        """Rewrite the table into a single folder, which other tools can read directly."""
        self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the folders that hold the current rows, oldest first."""
        return [self._folder(write.number) for write in self._current_writes()]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and failed writes, for the table owner to clean up."""
        active_folders = set(self.folders())
        return [
            path
            for path in map(self._folder, self._numbers())
            if path not in active_folders
        ]

    def _write(
        self,
        df: DataFrame,
        mode: str,
        merged_from: int = 0,
        retiring: Sequence[str] = (),
    ) -> None:
        write_id = max(self._numbers(), default=0) + 1
        prior_writes = [] if mode == "replace" else self._current_writes()
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        existing_folders = [self._folder(write.number) for write in prior_writes]
        row_count = self._format.save(
            typed_df, self._folder(write_id), existing_folders, self._partition_by
        )
        if retired_files := [*self._retired(prior_writes), *retiring]:
            files.create_file(
                self.spark,
                f"{self._folder(write_id)}/{_RETIRED}",
                "\n".join(retired_files).encode(),
            )
        marker = (
            f"_{write_id}.{mode}.{merged_from}"
            if merged_from
            else f"_{write_id}.{mode}"
        )
        # Skip the commit for a no-op append or upsert, so that it does not add an empty part.
        if row_count or merged_from or retiring or not prior_writes:
            files.create_file(self.spark, f"{self.path}/{marker}")

    def _compact_if_due(self) -> None:
        writes = self._current_writes()
        may_exceed_growth = len(writes) > MAX_GROWTH and writes[-1].mode == "upsert"
        if not may_exceed_growth and len(writes) < MAX_PARTS:
            return
        sizes = [
            files.size_in_bytes(self.spark, self._folder(write.number))
            for write in writes
        ]
        if may_exceed_growth and sum(sizes) > MAX_GROWTH * max(sizes):
            self.compact()
        elif len(writes) >= MAX_PARTS:
            # Limit write amplification: rewrite a part only once the newer parts total at least its size.
            merge_starts = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._merge(writes[next(merge_starts, len(writes) - 2) :])

    def _merge(self, recent_writes: Sequence[_WriteEntry]) -> None:
        df = self._scan(recent_writes)
        if any(write.mode == "upsert" for write in recent_writes):
            self._write(self.lookup(df), "upsert", merged_from=recent_writes[0].number)
        else:
            self._write(df, "append", merged_from=recent_writes[0].number)

    def _scan(self, writes: Sequence[_WriteEntry]) -> DataFrame:
        scan_schema = StructType([*self.schema, StructField(_WRITE, LongType())])
        write_ids = [write.number for write in writes]
        df = self._format.load(
            self.spark, scan_schema, self.path, list(map(self._folder, write_ids))
        )
        scan_df = df.selectExpr("*", f"_metadata.file_name AS {_FILE}").filter(
            col(_WRITE).isin(write_ids)
        )
        return (
            scan_df.filter(f"NOT {_build_file_predicate(retired_files)}")
            if (retired_files := self._retired(writes))
            else scan_df
        )

    def _latest(self, df: DataFrame, writes: Sequence[_WriteEntry]) -> DataFrame:
        if not (upserts := [write for write in writes[1:] if write.mode == "upsert"]):
            return df
        upserts_df = self._scan(upserts)
        if files.fits_broadcast_threshold(
            self.spark, (self._folder(write.number) for write in upserts)
        ):
            upserts_df = broadcast(upserts_df)
        return anti_join(df, upserts_df, self.key, self._nulls, higher=_WRITE)

    def _retired(self, writes: Sequence[_WriteEntry]) -> list[str]:
        manifests = (
            files.read_text(self.spark, f"{self._folder(n)}/{_RETIRED}")
            for n, _ in writes[-1:]
        )
        return "".join(manifests).split()

    def _current_writes(self) -> list[_WriteEntry]:
        markers = map(_MARKER.fullmatch, files.list_names(self.spark, self.path))
        writes = []
        for marker in sorted(filter(None, markers), key=lambda marker: int(marker[1])):
            write_id, mode = int(marker[1]), marker[2]
            superseded_from = 0 if mode == "replace" else int(marker[3] or write_id)
            writes = [
                *(write for write in writes if write.number < superseded_from),
                _WriteEntry(write_id, mode),
            ]
        return writes

    def _numbers(self) -> list[int]:
        matches = map(_FOLDER.fullmatch, files.list_names(self.spark, self.path))
        return sorted(int(match[1]) for match in matches if match)

    def _folder(self, write_id: int) -> str:
        return f"{self.path}/{_WRITE}={write_id}"


def _build_file_predicate(file_names: Iterable[str]) -> str:
    return f"{_FILE} IN ({', '.join(map(repr, file_names))})"

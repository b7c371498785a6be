"""Parquet formats clustered by key for efficient point lookups and deletes.

Each file covers a narrow key range and has Bloom filters on the key columns, so lookups skip most
files and deletes rewrite only a few.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callweave.operators.joins import get_shuffle_partitions
from callweave.storage import files
from callweave.storage.formats import TEXT_PARQUET, FileFormat

FILE_ROWS = 1_000_000

_BUCKETS = "_buckets"
# A bucket sized for one task would otherwise fill about one file, which defeats file skipping.
_FILES_PER_SIZED_BUCKET = 8


@dataclass(frozen=True)
class Clustered(FileFormat):
    """A format whose files are range-partitioned and sorted by ``key``."""

    key: Sequence[str] = ()

    @classmethod
    def by(cls, key: Sequence[str], **layout_options) -> "Clustered":
        """Create a format clustered by ``key``, with adaptively sized Bloom filters."""
        options = {
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.block.row.count.limit": FILE_ROWS,
        }
        for column in key:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.candidates.number#{column}"] = 10
        return cls("parquet", options, key=key, **layout_options)

    def save(
        self,
        df: DataFrame,
        folder: str,
        existing_folders: Sequence[str],
        partition_by: Sequence[str],
    ) -> int:
        partitioned_df = (
            df if _is_broadcastable(df) else df.repartitionByRange(*self.key)
        )
        return super().save(
            partitioned_df.sortWithinPartitions(*self.key),
            folder,
            existing_folders,
            partition_by,
        )


@dataclass(frozen=True)
class BucketedFormat(Clustered):
    """A bucketed, sorted format that Spark joins on its key without a shuffle. Keys must not be null.

    The bucket count is ``buckets``, or the number of shuffle partitions, and is fixed until the table is
    replaced. Files within a bucket hold consecutive key ranges. Spark reads bucketing metadata only from
    its catalog, so the folder is temporarily registered as an external table to plan a read or run a write.
    """

    buckets: int | None = None
    has_null_keys = False

    def save(
        self,
        df: DataFrame,
        folder: str,
        existing_folders: Sequence[str],
        partition_by: Sequence[str],
    ) -> int:
        spark = df.sparkSession
        num_buckets = (
            get_bucket_count(spark, existing_folders[0])
            if existing_folders
            else self.buckets or get_shuffle_partitions(df)
        )
        if not num_buckets:
            return super().save(df, folder, existing_folders, partition_by)
        writer, observation = self.writer(df.repartition(num_buckets, *self.key))
        rows_per_file = (
            FILE_ROWS // _FILES_PER_SIZED_BUCKET if self.buckets else FILE_ROWS
        )
        writer = writer.options(
            path=files.qualify_path(spark, folder), maxRecordsPerFile=rows_per_file
        )
        writer = writer.options(**TEXT_PARQUET.write_options)
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(num_buckets, *self.key).sortBy(*self.key).saveAsTable(
                table_name
            )
        files.create_file(spark, f"{folder}/{_BUCKETS}", str(num_buckets).encode())
        return observation.get["rows"]

    def load(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        folders: Sequence[str],
    ) -> DataFrame:
        num_buckets = get_bucket_count(spark, folders[0])
        key_sql = ", ".join(self.key)
        if not num_buckets:
            return super().load(spark, schema, base_path, folders)
        with _temporary_table_name(spark) as table_name:
            layout_sql = f"USING parquet CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS"
            sql_args = {"base": files.qualify_path(spark, base_path)}
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) {layout_sql} LOCATION :base",
                sql_args,
            )
            return spark.table(table_name)


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df``. Data this small is read in full and not worth a shuffle."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_bucket_count(spark: SparkSession, folder: str) -> int:
    """Return a folder's bucket count, or 0 if unbucketed. A table stays unbucketed until it is compacted."""
    return int(files.read_text(spark, f"{folder}/{_BUCKETS}") or 0)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are preserved."""
    table_name = f"callweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

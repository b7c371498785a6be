"""File formats with read and write options that round-trip arbitrary text losslessly."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)
    has_null_keys: ClassVar[bool] = True

    def save(
        self,
        df: DataFrame,
        folder: str,
        existing_folders: Sequence[str],
        partition_by: Sequence[str],
    ) -> int:
        """Write ``df`` to a new ``folder`` compatible with ``existing_folders`` and return the row count."""
        writer, observation = self.writer(df)
        writer.partitionBy(list(partition_by)).save(folder)
        return observation.get["rows"]

    def load(
        self,
        spark: SparkSession,
        schema: StructType,
        base_path: str,
        folders: Sequence[str],
    ) -> DataFrame:
        """Read ``folders`` as partitions of ``base_path``. Subclasses may read additional partitions."""
        reader = spark.read.format(self.name).options(**self.read_options)
        return reader.schema(schema).option("basePath", base_path).load(list(folders))

    def writer(self, df: DataFrame) -> tuple[DataFrameWriter, Observation]:
        """Return a writer with this format's options and an Observation with the row count as ``rows``."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        return (
            observed_df.write.format(self.name).options(**self.write_options),
            observation,
        )


PARQUET = FileFormat("parquet")

# For text-heavy tables. Id tables would compress so well that Spark would broadcast oversized ones.
TEXT_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})

JSON_LINES = FileFormat(
    "json",
    write_options={"ignoreNullFields": False, "timeZone": "UTC"},
    read_options={"mode": "FAILFAST"},
)

# Both JSON formats read plain and gzipped files. Gzip is not splittable, so cap the records per file.
GZIP_JSON_LINES = FileFormat(
    "json",
    write_options={
        **JSON_LINES.write_options,
        "compression": "gzip",
        "maxRecordsPerFile": 250_000,
    },
    read_options=JSON_LINES.read_options,
)

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader converts any value equal to
# nullValue to null, so use a sentinel that appears in no file. Multiline CSV files are not
# splittable, so cap the records per file.
CSV = FileFormat(
    "csv",
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": 1_000_000},
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)

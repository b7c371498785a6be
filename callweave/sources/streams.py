"""Structured Streaming file readers for the source tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from callweave.sources.schemas import (
    SCHEMAS,
    get_column_types,
    conform_to_schema,
    is_wider_numeric_type,
)
from callweave.sources.tables import read_raw, table_path

# A backlog is processed in micro-batches of about this size. Files are never skipped because of their age.
_SOURCE_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30, "maxFileAge": "36500d"}
_EMPTY_SOURCE_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream a source table from either a single Parquet file or a directory that receives new files."""
    try:
        raw_df = read_raw(spark, source_dir, table)
        conform_to_schema(raw_df, table, complete=True)
        actual_types = get_column_types(raw_df)
        declared_types = SCHEMAS[table]
        type_overrides = {
            name: actual_type
            for name, actual_type in actual_types.items()
            if is_wider_numeric_type(actual_type, declared_types.get(name))
        }
    except AnalysisException as exc:
        if exc.getCondition() != _EMPTY_SOURCE_ERROR_CLASS:
            raise
        type_overrides = {}
    schema = ", ".join(
        f"{name} {type_overrides.get(name, declared_type)}"
        for name, declared_type in SCHEMAS[table].items()
    )
    # A file stream requires a directory unless given a glob pattern, which can also match a single file.
    glob_pattern = table_path(source_dir, f"{{{table}}}")
    return conform_to_schema(
        spark.readStream.schema(schema)
        .options(**_SOURCE_OPTIONS)
        .parquet(glob_pattern),
        table,
    )

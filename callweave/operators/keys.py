"""Surrogate key generation and validation checks that emulate database constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number

from callweave.errors import ConstraintError, InvalidRowsError
from callweave.operators.joins import hash_bucket

_ID_BUCKETS = 4_096


def assign_ids(df: DataFrame, key_cols: Sequence[str], after: int = 0) -> DataFrame:
    """Add a unique surrogate ``id`` greater than ``after``. Rows must be unique on ``key_cols``.

    Rows are hashed into buckets that are numbered independently with interleaved ids. This takes
    one balanced shuffle and is deterministic. As with a database sequence, the ids may have gaps.
    """
    bucket = hash_bucket(key_cols, lit(_ID_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)).cast("bigint")
        - 1
    )
    return df.withColumn("id", row_index * _ID_BUCKETS + bucket + (after + 1))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("copies"))
    )
    return key_counts.filter(col("copies") > 1)


def require_unique(df: DataFrame, key_cols: Sequence[str], description: str) -> None:
    """Raise ``ConstraintError`` if any key is duplicated."""
    example = find_duplicate_keys(df, key_cols).first()
    if example is not None:
        raise ConstraintError(f"repeated key in {description}: {example.asDict()}")


def require_empty(invalid_df: DataFrame, description: str) -> None:
    """Raise ``InvalidRowsError`` if ``invalid_df`` has any rows."""
    example = invalid_df.first()
    if example is not None:
        raise InvalidRowsError(f"invalid {description}, for example {example.asDict()}")


def add_missing_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each missing column with its default value. Nulls in existing columns are not filled."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in defaults if name.lower() not in existing_cols]
    return df.select("*", *(lit(defaults[name]).alias(name) for name in missing_cols))

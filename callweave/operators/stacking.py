"""Unions and row counts across multiple named tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "kind"
) -> DataFrame:
    """Union tables by column name, prepending ``label_col`` to identify each row's source table."""
    labelled_dfs = (
        df.select(lit(label).alias(label_col), "*") for label, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def row_counts(
    tables: Mapping[str, DataFrame], count_col: str, label_col: str = "kind"
) -> DataFrame:
    """Return one row per table with its row count in ``count_col``."""
    return union_with_label(
        {label: df.agg(count("*").alias(count_col)) for label, df in tables.items()},
        label_col,
    )


def counts_by(key_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows per ``key_col`` in one shuffle, with a count column named after each table."""
    keys = union_with_label(
        {name: df.select(key_col) for name, df in tables.items()}, "_table"
    )
    return keys.groupBy(key_col).agg(
        *(count_if(col("_table") == name).alias(name) for name in tables)
    )

"""Top-k selection and deduplication per group.

Spark plans a filtered ``row_number`` as a window group limit, applied both before and after the
shuffle. Each task therefore shuffles at most ``k`` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lag, row_number

Order = Sequence[str | Column]


def sort_keys(order_by: Order) -> list[Column]:
    """Convert ``order_by`` to sort expressions. A bare column name sorts ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 in ``rank_col``."""
    window = Window.partitionBy(*group_cols).orderBy(*sort_keys(order_by))
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def keep_first(df: DataFrame, group_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row of each group. Null is treated as a regular grouping value."""
    return top_k(df, group_cols, order_by, 1, "_rank").drop("_rank")


def keep_first_within_blocks(
    df: DataFrame, block_cols: Sequence[str], key_col: str, order_by: Order
) -> DataFrame:
    """Keep the first row per ``block_cols`` and ``key_col``, for data partitioned into bounded-size blocks.

    Spark sets up a window per group, so one per block is cheaper than ``keep_first`` if most groups have one row.
    """
    window = Window.partitionBy(*block_cols).orderBy(key_col, *sort_keys(order_by))
    is_duplicate = (row_number().over(window) > 1) & lag(key_col).over(
        window
    ).eqNullSafe(col(key_col))
    return (
        df.withColumn("_repeated", is_duplicate)
        .filter(~col("_repeated"))
        .drop("_repeated")
    )

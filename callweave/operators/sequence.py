"""Running aggregates, row numbers and lag values within ordered groups of any size.

A plain window processes a whole group in one task. Here the rows are first range-partitioned into
evenly sized blocks. One window runs within each block, and a second, over one summary row per block,
carries in the aggregate of the preceding blocks. No task processes more than one block of a group.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from callweave.operators.ranking import Order, sort_keys
from callweave.storage.scratch import materialize


class RunningAggregate(NamedTuple):
    """An associative aggregate of ``value`` and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a sum over preceding rows; 0 for a group's first row."""
    return RunningAggregate(value, F.sum, _with_nulls_as_zero(operator.add))


def running_xor(value: Column) -> RunningAggregate:
    """Define a bitwise XOR over preceding rows; 0 for a group's first row."""
    return RunningAggregate(
        value, bit_xor, _with_nulls_as_zero(lambda a, b: a.bitwiseXOR(b))
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a maximum over the non-null values of preceding rows; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in ``aggregates``, computed over the preceding rows of the group.

    Group columns must not be null, and ``order_by`` must have no ties within a group.
    """
    sort_exprs = sort_keys(order_by)
    range_partitioned = df.repartitionByRange(*group_cols, *sort_exprs)
    with_block_id = materialize(
        range_partitioned.withColumn("_block", spark_partition_id())
    )
    block_cols = [*group_cols, "_block"]
    frame = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*block_cols).orderBy(*sort_exprs).rowsBetween(*frame)
    )

    block_aggs, carry_exprs, result_exprs = [], {}, {}
    for name, (value, aggregate, combine) in aggregates.items():
        carry_col = f"_carried_{name}"
        block_aggs.append(aggregate(value).alias(carry_col))
        carry_exprs[carry_col] = aggregate(col(carry_col)).over(preceding_blocks)
        result_exprs[name] = combine(
            col(carry_col), aggregate(value).over(preceding_rows)
        )

    # Only the few groups that span a block boundary need a carry-over value.
    carryovers = (
        with_block_id.groupBy(*block_cols)
        .agg(*block_aggs)
        .withColumns(
            {**carry_exprs, "_continues": count("*").over(preceding_blocks) > 0}
        )
        .filter("_continues")
    )
    return (
        with_block_id.join(carryovers, block_cols, "left")
        .withColumns(result_exprs)
        .select(*df.columns, *aggregates)
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Number rows consecutively within each group, or globally if ``group_cols`` is empty."""
    numbered = with_running_aggregates(
        df, group_cols, order_by, **{output_col: running_sum(lit(1))}
    )
    return numbered.withColumn(output_col, col(output_col) + start)


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_by`` and ``value_cols`` columns.

    It is null for a group's first row. The order is ascending and its columns must not be null.
    """
    return with_running_aggregates(
        df, group_cols, order_by, previous=running_max(struct(*order_by, *value_cols))
    )


def _with_nulls_as_zero(combine: Callable[[Column, Column], Column]):
    return lambda left, right: combine(zeroifnull(left), zeroifnull(right))

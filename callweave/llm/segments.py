"""Split conversations that are too large for one task into ordered segments at turn boundaries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from callweave.operators.joins import salted_join
from callweave.operators.ranking import Order
from callweave.operators.sequence import (
    RunningAggregate,
    with_running_aggregates,
    running_sum,
)
from callweave.storage.scratch import Measured, materialize


@dataclass(frozen=True)
class SegmentSize:
    """Segment limits: at most ``turns`` turns and, excluding the last turn, ``chars`` characters."""

    turns: int = 1_024
    chars: int = 4 << 20


def split_large_conversations(
    messages: DataFrame,
    order: Order,
    char_count: Column,
    size: SegmentSize,
    **aggregates: RunningAggregate,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the messages of single-segment conversations, and those of oversized ones (or ``None``).

    Size depends only on the message count and ``char_count``, never on turn numbers. Null ids form one
    conversation. Oversized conversations gain ``conversation`` (``conv_id`` in a struct, as a null-safe
    join key), ascending ``position`` and ``segment`` columns, ``is_last`` and the running ``aggregates``.
    Positions are computed over range partitions, so no task processes an entire conversation.
    """
    capacity = size.turns * size.chars
    weight = greatest(lit(size.chars), char_count.cast("long") * size.turns)
    weighted_df = messages.withColumns(
        {"conversation": struct("conv_id"), "load": weight}
    )
    totals_df = weighted_df.groupBy("conversation").agg(
        F.sum("load").alias("full_load")
    )
    oversized = Measured(totals_df.filter(col("full_load") > capacity))
    if not oversized.count:
        return messages, None
    small_df, large_df = (
        salted_join(
            weighted_df,
            oversized.rows,
            ["conversation"],
            how,
            spread_by=messages.columns,
        )
        for how in ("left_anti", "inner")
    )
    # Duplicate messages need a tiebreaker. Ids generated while reading files are stable across task retries.
    numbered_df = materialize(large_df).withColumn(
        "copy", monotonically_increasing_id()
    )
    positioned_df = with_running_aggregates(
        numbered_df,
        ["conversation"],
        [*order, "copy"],
        position=running_sum(col("load")),
        **aggregates,
    )
    segment = call_function("div", col("position"), lit(capacity)).alias("segment")
    is_last = (col("position") + col("load") == col("full_load")).alias("is_last")
    segmented_df = positioned_df.select(
        *messages.columns, "conversation", "position", segment, is_last, *aggregates
    )
    return small_df.select(messages.columns), segmented_df

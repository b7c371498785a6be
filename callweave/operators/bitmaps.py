"""Bitmap filters that restrict a large table to a dense set of integer ids before a shuffle.

A bitmap is a row that marks which of 4,096 consecutive ids are in the set, so sequential ids cost about
one bit each. Sparse ids would need one bitmap each, so callers check ``bitmap_count`` first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    zeroifnull,
)

from callweave.session import allows_broadcasts

# Limits the broadcast to about 45 MB.
MAX_BITMAPS = 80_000
# Break-even point: one bitmap is as large as a Bloom filter for this many ids.
MIN_IDS_PER_BITMAP = 200

_WORD_BITS = 6
_WORDS = 2**_WORD_BITS


def bitmap_count(column: str) -> Column:
    """Return an aggregate expression that estimates how many bitmaps a column's ids need."""
    return approx_count_distinct(shiftright(_id_or_zero(column), 2 * _WORD_BITS))


def can_use_bitmaps(df: DataFrame, column: str) -> bool:
    """Return whether a column's ids are dense enough for bitmaps and the bitmaps can be broadcast."""
    if not allows_broadcasts(df.sparkSession):
        return False
    num_ids, num_bitmaps = df.agg(count(column), bitmap_count(column)).first()
    return 0 < num_bitmaps <= min(MAX_BITMAPS, num_ids // MIN_IDS_PER_BITMAP)


def bitmap_semi_join(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the exact semi join on an id column without shuffling ``left``; see ``can_use_bitmaps``."""
    is_not_null = isnotnull(column)
    return filter_by_bitmaps(
        left.filter(is_not_null),
        column,
        build_bitmaps(right.filter(is_not_null), column),
    )


def build_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """Build the bitmaps for the ids in a column."""
    by_word = df.groupBy(shiftright(_id_or_zero(column), _WORD_BITS).alias("word"))
    entry = struct(_bit_offset(col("word")), "bits")
    dense_words = transform(
        sequence(lit(0), lit(_WORDS - 1)), lambda i: zeroifnull(col("words")[i])
    )
    return (
        by_word.agg(bit_or(_bit_mask(column)).alias("bits"))
        .groupBy(shiftright("word", _WORD_BITS).alias("_bitmap"))
        .agg(map_from_entries(collect_list(entry)).alias("words"))
        .select("_bitmap", dense_words.alias("_words"))
    )


def filter_by_bitmaps(df: DataFrame, column: str, bitmaps: DataFrame) -> DataFrame:
    """Broadcast ``bitmaps`` and keep the rows whose id is set in them. A null id is treated as 0."""
    word_index = shiftright(_id_or_zero(column), _WORD_BITS)
    is_bit_set = (
        col("_words")[_bit_offset(word_index)].bitwiseAND(_bit_mask(column)) != 0
    )
    same_bitmap = shiftright(word_index, _WORD_BITS) == col("_bitmap")
    return df.join(broadcast(bitmaps), [same_bitmap, is_bit_set], "left_semi")


def _id_or_zero(column: str) -> Column:
    return coalesce(col(column).cast("bigint"), lit(0))


def _bit_offset(value: Column) -> Column:
    return value.bitwiseAND(_WORDS - 1).cast("int")


def _bit_mask(column: str) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), _bit_offset(_id_or_zero(column))
    )

"""Prefilter a large table by a batch's join keys before it is shuffled.

The keys go into a split-block Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007): a key's hash selects a block of eight words and one bit in each. Each block is a row, so an
aggregation builds the filter and a broadcast join probes it, at about three bytes per key.
"""

from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from callweave.operators.bitmaps import (
    MAX_BITMAPS,
    MIN_IDS_PER_BITMAP,
    bitmap_count,
    build_bitmaps,
    filter_by_bitmaps,
)
from callweave.storage.scratch import Measured

# Limits the broadcast to about 45 MB. Larger batches skip the Bloom filter.
MAX_FILTERED_KEYS = 16_000_000
# Up to this many ids are pushed down as an IN list, which lets Parquet use its own Bloom filters.
MAX_IN_LIST_IDS = 256
# Larger sets are pushed down as at most this many ranges, so a few old ids don't force a scan of all newer data.
MAX_RANGES = 16

_SLOT_BITS = 12
_WORDS = 8
# Sixteen bits per key give a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys`` on its columns, plus some false positives, without shuffling ``df``.

    Matching is null-safe. A predicate on the first column is pushed down to skip files when they are clustered
    by it. Dense ids use bitmaps, one set per column, when those are smaller than a Bloom filter.
    """
    dtypes = dict(df.dtypes)
    first_key = keys.columns[0]
    id_columns = (
        keys.columns if all(dtypes[name] == "bigint" for name in keys.columns) else []
    )
    batch = Measured(
        keys.select(*(col(name).cast(dtypes[name]) for name in keys.columns)),
        nulls=count_if(isnull(first_key)),
        distinct=approx_count_distinct(xxhash64(*keys.columns)),
        lowest=F.min(first_key),
        highest=F.max(first_key),
        bitmaps=sum(map(bitmap_count, id_columns), lit(0)),
    )
    if not batch.count:
        return df.limit(0)
    min_value = batch.measures["lowest"]
    max_value = batch.measures["highest"]
    use_in_list = batch.count <= MAX_IN_LIST_IDS and dtypes[first_key] == "bigint"
    if use_in_list:
        predicate = col(first_key).isin(
            list(
                {
                    row[first_key]
                    for row in batch.rows.dropna(subset=first_key).collect()
                }
            )
        )
    elif dtypes[first_key] == "bigint" and min_value is not None:
        ranges = _covering_ranges(batch.rows.select(first_key), min_value, max_value)
        predicate = expr(
            " OR ".join(
                f"`{first_key}` >= {low}L AND `{first_key}` <= {high}L"
                for low, high in ranges
            )
        )
    else:
        predicate = col(first_key).between(lit(min_value), lit(max_value))
    df = df.filter(
        predicate | isnull(first_key) if batch.measures["nulls"] else predicate
    )
    if use_in_list and len(keys.columns) == 1:
        return df
    return filter_by_bitmap_or_bloom(
        df, batch.rows, batch.measures["distinct"], batch.measures["bitmaps"]
    )


def filter_by_bitmap_or_bloom(
    df: DataFrame, keys: DataFrame, expected_keys: int, num_bitmaps: int
) -> DataFrame:
    """Keep a superset of the rows that match ``keys``, using the smaller filter for ``expected_keys`` keys.

    ``num_bitmaps`` is the total across the key columns, or 0 if they are not integer ids. All rows are
    kept if neither bitmaps nor a Bloom filter are small enough to broadcast.
    """
    if 0 < num_bitmaps <= min(MAX_BITMAPS, expected_keys // MIN_IDS_PER_BITMAP):
        for name in keys.columns:
            df = filter_by_bitmaps(df, name, build_bitmaps(keys, name))
        return df
    return (
        df if expected_keys > MAX_FILTERED_KEYS else bloom_join(df, keys, expected_keys)
    )


def bloom_join(
    df: DataFrame, keys: DataFrame, expected_keys: int, how: str = "left_semi"
) -> DataFrame:
    """Return the rows that may match ``keys``, or with ``left_anti`` those that definitely do not.

    The key columns must have the same types on both sides. The filter is sized for ``expected_keys``,
    capped at ``MAX_FILTERED_KEYS``; beyond that the false positive rate rises.
    """
    num_blocks = min(expected_keys, MAX_FILTERED_KEYS) // _KEYS_PER_BLOCK + 1
    key_hash = xxhash64(*keys.columns)
    block = pmod(key_hash, num_blocks)
    masks = {
        f"_word_{word_index}": _bit_mask(key_hash, word_index)
        for word_index in range(_WORDS)
    }
    word_aggs = (bit_or(mask).alias(name) for name, mask in masks.items())
    bloom_filter = keys.groupBy(block.alias("_block")).agg(*word_aggs)
    bit_checks = [col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()]
    return df.join(broadcast(bloom_filter), [block == col("_block"), *bit_checks], how)


def _covering_ranges(ids: DataFrame, min_id: int, max_id: int) -> list[tuple[int, int]]:
    """Return ranges that cover ``ids``, split at the widest gaps between a few thousand equal-width bins."""
    bin_index = shiftright("id", max((max_id - min_id).bit_length() - _SLOT_BITS, 0))
    bin_bounds = (
        ids.toDF("id")
        .dropna()
        .groupBy(bin_index)
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
    )
    gaps = [
        (prev.high, curr.low) for prev, curr in pairwise(sorted(bin_bounds.collect()))
    ]
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted([min_id, *chain(*widest_gaps), max_id])
    return list(zip(bounds[::2], bounds[1::2]))


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_offset = (
        shiftright(xxhash64(key_hash), 6 * word_index).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)

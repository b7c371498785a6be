"""Joins for nullable and skewed keys. Only id sets of known size get a broadcast hint; Spark plans the rest."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from callweave.operators.bitmaps import (
    MAX_BITMAPS,
    bitmap_count,
    build_bitmaps,
    filter_by_bitmaps,
)
from callweave.operators.ranking import Order, keep_first_within_blocks
from callweave.storage.scratch import Measured, materialize

DEFAULT_SALT_BUCKETS = 8
# For lookup tables too large to replicate many times; adaptive execution handles the remaining skew.
SMALL_SALT_BUCKETS = 2
TILE_SIDE = 1_000
# Broadcasting this many ids takes a few megabytes.
MAX_BROADCAST_IDS = 250_000
# ``join_by_id_run`` is worthwhile when the mean and maximum rows per run are within these limits.
MIN_MEAN_RUN_SIZE = 16
MAX_RUN_SIZE = 100_000
# Sorting this many passages of a few sentences each takes about 400 megabytes.
MAX_TASK_ROWS = 1_500_000

_BITS_PER_COARSENING = 4
_RUN, _RUN_BITS = "_run", 6


def semi_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], nulls: bool = True
) -> DataFrame:
    """Return the rows whose join key occurs in ``other_df``.

    With ``nulls``, the join is null-safe. Without it, Spark can join bucketed files without a shuffle.
    """
    return df.join(
        _select_prefixed(other_df, key), _join_conditions(key, nulls), "left_semi"
    )


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    nulls: bool = True,
    *,
    higher: str | None = None,
) -> DataFrame:
    """Return the rows with no match in ``other_df``, the complement of ``semi_join``.

    If ``higher`` is set, a row of ``other_df`` matches only if it has a greater value in that column.
    """
    if higher is None:
        return df.join(
            _select_prefixed(other_df, key), _join_conditions(key, nulls), "left_anti"
        )
    other_is_higher = col(higher) < col(f"_other_{higher}")
    return df.join(
        _select_prefixed(other_df, [*key, higher]),
        [*_join_conditions(key, nulls), other_is_higher],
        "left_anti",
    )


def filter_by_id_range(df: DataFrame, other_df: DataFrame, id_col: str) -> DataFrame:
    """Drop the rows whose id is outside the id range of ``other_df``. Null ids are kept.

    Unlike a join, this filter is pushed down to the scan. Ids tend to increase over time, so a recent
    incremental batch lets Spark skip most files of a large table.
    """
    min_id, max_id = other_df.agg(F.min(id_col), F.max(id_col)).first()
    return df.filter(col(id_col).between(lit(min_id), lit(max_id)) | isnull(id_col))


def prefilter_by_ids(df: DataFrame, other_df: DataFrame, id_col: str) -> DataFrame:
    """Filter ``df`` to the integer ids in ``other_df`` without shuffling it. May keep false positives.

    Dense ids are broadcast as bitmaps. Sparse ids that exceed the broadcast limit are coarsened into
    progressively larger blocks until they fit, so more nearby ids pass the filter as the id set
    grows. The id range is also pushed down to the scan.
    """
    id_stats = {
        "lowest": F.min(id_col),
        "highest": F.max(id_col),
        "bitmaps": bitmap_count(id_col),
    }
    ids = Measured(other_df.select(id_col).dropna(), **id_stats)
    in_range = col(id_col).between(
        lit(ids.measures["lowest"]), lit(ids.measures["highest"])
    )
    if ids.measures["bitmaps"] <= min(MAX_BITMAPS, MAX_BROADCAST_IDS):
        return filter_by_bitmaps(
            df.filter(in_range), id_col, materialize(build_bitmaps(ids.rows, id_col))
        )
    blocks = ids.advance(ids.rows.toDF("_block").distinct())
    shift_bits = 0
    while blocks.count > max(MAX_BROADCAST_IDS, 2**_BITS_PER_COARSENING):
        coarser_blocks = blocks.rows.select(
            shiftright("_block", _BITS_PER_COARSENING).alias("_block")
        )
        blocks = blocks.advance(coarser_blocks.distinct())
        shift_bits = shift_bits + _BITS_PER_COARSENING
    in_block = shiftright(id_col, shift_bits) == col("_block")
    return df.filter(in_range).join(broadcast(blocks.rows), in_block, "left_semi")


def join_by_id_run(
    df: DataFrame, other_df: DataFrame, id_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Inner join on an integer id, partitioning by runs of 64 consecutive ids.

    Adjacent rows tend to share values, so both the shuffle and any subsequent write compress much
    better than when partitioning by id. Each row is compared with every row in the matching run.
    """
    left_id = col(id_col)
    right_id = col("_other_id")
    left, right = (
        repartition_if_needed(_with_id_run(side, id_col), num_partitions, _RUN)
        for side in (df, other_df)
    )
    right = right.withColumnsRenamed({id_col: "_other_id", _RUN: "_other_run"})
    # Use between because an equality condition would make Spark shuffle by the id itself.
    joined = left.join(
        right, [col(_RUN) == col("_other_run"), left_id.between(right_id, right_id)]
    )
    return joined.select(
        id_col, *joined.drop(id_col, _RUN, "_other_id", "_other_run").columns
    )


def deduplicate_by_id_run(
    df: DataFrame, id_col: str, order_by: Order, num_partitions: int | None = None
) -> DataFrame:
    """Keep the first row per id, partitioned so that ``join_by_id_run`` need not reshuffle the result."""
    return keep_first_within_blocks(
        shuffled(_with_id_run(df, id_col), num_partitions, _RUN),
        [_RUN],
        id_col,
        order_by,
    )


def has_clustered_ids(df: DataFrame, id_col: str) -> bool:
    """Return whether the id runs are dense enough on average and none has too many rows."""
    run_sizes = df.dropna(subset=id_col).groupBy(shiftright(id_col, _RUN_BITS)).count()
    mean_size, max_size = run_sizes.agg(avg("count"), F.max("count")).first()
    return (
        mean_size is not None
        and mean_size >= MIN_MEAN_RUN_SIZE
        and max_size <= MAX_RUN_SIZE
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    salts: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup_df`` with few rows per key.

    Each key is split into ``salts`` buckets by the hash of ``spread_by``. No adjacent stage is
    partitioned by the salt, so the join gets its own shuffles, which adaptive execution requires
    in order to split any partitions that are still skewed.
    """
    salted = df.withColumn("_salt", hash_bucket(spread_by, lit(salts)))
    # Unlike explode, unpivot lets the optimizer estimate the size of the replicated lookup table.
    with_salt_cols = lookup_df.selectExpr(
        "*", *(f"{salt} AS _copy_{salt}" for salt in range(salts))
    )
    replicated = with_salt_cols.unpivot(lookup_df.columns, None, "_copy", "_salt").drop(
        "_copy"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def look_up(
    df: DataFrame,
    key_col: str,
    lookup_df: DataFrame,
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join a skewed ``key_col`` to the first column of a large ``lookup_df``, adding its other columns."""
    renamed_lookup = lookup_df.withColumnRenamed(lookup_df.columns[0], key_col)
    return salted_join(
        df,
        renamed_lookup,
        [key_col],
        how,
        spread_by=[spread_by],
        salts=SMALL_SALT_BUCKETS,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    side: int = TILE_SIDE,
) -> DataFrame:
    """Run a many-to-many join in which both sides may be skewed on the same key.

    Adaptive execution detects skew by input size, so it misses joins whose output is skewed. This
    splits each key's matches into tiles of about ``side`` by ``side`` rows and distributes them
    across the cluster. Both inputs are read twice, so they should be cheap to compute. The key should
    be an id or a string: Spark reshuffles floating-point keys and may then coalesce small tiles.
    """
    tagged_keys = left.select(key, lit(True).alias("_left")).union(
        right.select(key, lit(False))
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        ceil(count_if(col("_left")) / side).alias("_height"),
        ceil(count_if(~col("_left")) / side).alias("_width"),
    )
    skewed_keys = Measured(grid_sizes.filter(col("_height") * col("_width") > 1))
    if not skewed_keys.count:
        return left.join(right, key)
    height, width = (coalesce(dimension, lit(1)) for dimension in ("_height", "_width"))
    left_tiles = salted_join(
        left, skewed_keys.rows, [key], "left", spread_by=[left_id]
    ).select(
        *left.columns,
        hash_bucket([left_id], height).alias("_y"),
        explode_buckets(width).alias("_x"),
    )
    right_tiles = salted_join(
        right, skewed_keys.rows, [key], "left", spread_by=[right_id]
    ).select(
        *right.columns,
        explode_buckets(height).alias("_y"),
        hash_bucket([right_id], width).alias("_x"),
    )
    # A broadcast join or partition coalescing would put the tiles back in the same task.
    tile_key = [key, "_y", "_x"]
    num_partitions = get_shuffle_partitions(left)
    partitioned_left = left_tiles.repartition(num_partitions, *tile_key).hint("merge")
    return partitioned_left.join(
        right_tiles.repartition(num_partitions, *tile_key), tile_key
    ).drop("_y", "_x")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(df: DataFrame, count: int) -> int | None:
    """Return the partition count needed to sort ``count`` rows in memory, or None if the session's is enough."""
    default_partitions = get_shuffle_partitions(df)
    multiplier = math.ceil(count / (default_partitions * MAX_TASK_ROWS))
    return default_partitions * multiplier if multiplier > 1 else None


def repartition_if_needed(
    df: DataFrame, num_partitions: int | None, *key: str
) -> DataFrame:
    """Repartition by ``key`` if ``num_partitions`` is set; otherwise leave any shuffle to Spark."""
    return df.repartition(num_partitions, *key) if num_partitions else df


def shuffled(df: DataFrame, num_partitions: int | None, *key: str) -> DataFrame:
    """Repartition by ``key``, letting Spark choose the partition count if ``num_partitions`` is None."""
    return (
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
    )


def hash_bucket(columns: Sequence[str], buckets: Column) -> Column:
    """Assign each row to a bucket by hashing ``columns``, so the result is deterministic across task retries."""
    return pmod(xxhash64(*columns), buckets).cast("int")


def explode_buckets(buckets: Column) -> Column:
    """Replicate each row once per bucket."""
    return explode(sequence(lit(0), buckets.cast("int") - 1))


def _with_id_run(df: DataFrame, id_col: str) -> DataFrame:
    return (
        df if _RUN in df.columns else df.withColumn(_RUN, shiftright(id_col, _RUN_BITS))
    )


def _select_prefixed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(name).alias(f"_other_{name}") for name in columns))


def _join_conditions(key: Sequence[str], nulls: bool) -> list[Column]:
    column_pairs = [(col(name), col(f"_other_{name}")) for name in key]
    return [
        left.eqNullSafe(right) if nulls else left == right
        for left, right in column_pairs
    ]

"""A left join for large, wide tables with few matches that avoids shuffling most unmatched rows."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from callweave.operators.bloom import bloom_join
from callweave.storage import files
from callweave.storage.scratch import Measured


def sparse_left_join(
    left_df: DataFrame, right: Measured, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``right``, which matches only a small fraction of ``left_df``, on ``join_keys``.

    If ``right`` is too large to broadcast, ``left_df`` is read twice: rows that a Bloom filter rules out
    bypass the join, and only the remaining candidates are shuffled.
    """
    input_dirs = {path.rpartition("/")[0] for path in right.rows.inputFiles()}
    if files.fits_broadcast_threshold(left_df.sparkSession, map(unquote, input_dirs)):
        return left_df.join(right.rows, list(join_keys), "left")
    candidates_df, unmatched_df = (
        bloom_join(left_df, right.rows.select(*join_keys), right.count, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df.join(right.rows, list(join_keys), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )

"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so exact duplicates cost one row. They are then bucketed into cells
by bit blocks, such that any two within the Hamming distance threshold share a cell. Oversized cells are
split recursively in the same way, on the bits that still vary within them. Each task indexes its cells
(see ``gray_index``) and emits a spanning forest of the similarity graph rather than all pairs.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from callweave.llm.arrays import runs
from callweave.llm.gray_index import GrayIndex
from callweave.llm.tasks import Batches, append_columns, map_batches
from callweave.llm.text_joins import prepare_text_join
from callweave.operators.connectivity import connected_components
from callweave.operators.joins import look_up, salted_join, get_shuffle_partitions
from callweave.storage.scratch import Measured, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 30_000
HASH_SEED = 42

_BITS = 64
_KEY_BLOCKS = 2
_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s|\Z")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with its 64-bit ``fingerprint``, stored as a signed long.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the text's shingles, including duplicates. A text with fewer words than a
    shingle is treated as one shingle; a null, empty or blank text has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            np.frombuffer(
                b"".join(_compute_fingerprint(text, shingle_words) for text in encoded),
                np.int64,
            )
        ]

    return append_columns(
        docs, ["text"], fingerprint_batch, "fingerprint long", consume=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their ``fingerprints`` differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the document's connected component. It is null only if all
    ids in the component are null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints_df = materialize(
        fingerprints(docs.select("doc_id", "text"), shingle_words)
    )
    return group_fingerprints(fingerprints_df, max_distance, cell_size)


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Compute ``near_duplicate_groups`` from materialized ``doc_id`` and ``fingerprint`` columns.

    ``cell_size`` limits how many fingerprints are indexed together and does not affect the result.
    """
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    )
    cells_df = _assign_cells(distinct_df.select("fingerprint"), max_distance, cell_size)
    find_edges = partial(_spanning_forest_edges, max_distance=max_distance)
    edges_df = map_batches(
        cells_df.sortWithinPartitions("cell"), find_edges, "src long, dst long"
    )
    connected_df = connected_components(edges_df).toDF("fingerprint", "component")
    connected_df = materialize(connected_df.join(distinct_df, "fingerprint"))
    component_ids_df = connected_df.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    labelled_df = look_up(
        connected_df, "component", component_ids_df, spread_by="fingerprint"
    )
    components_df = distinct_df.join(
        labelled_df.select("fingerprint", "component_id"), "fingerprint", "left"
    ).select("fingerprint", coalesce("component_id", "lowest").alias("component_id"))
    grouped_df = look_up(
        fingerprints_df.select("doc_id", "fingerprint"),
        "fingerprint",
        components_df,
        spread_by="doc_id",
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by a hash of the text,
    and identical rows are deduplicated. Null, empty and blank texts form one group.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    groups_df = near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    canonical_df = groups_df.filter(col("doc_id") == col("component_id"))
    canonical_keys = Measured(
        canonical_df.groupBy(col("doc_id").alias("identity")).count(),
        copies=F.max("count"),
    )
    keyed_df = docs.select(row_key.alias("identity"), struct("*").alias("row"))
    matched_df = keyed_df.join(prepare_text_join(canonical_keys), "identity")
    return (
        matched_df
        if canonical_keys.measures["copies"] == 1
        else matched_df.dropDuplicates(["identity"])
    ).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches of bounded size."""
    words, start, too_short = [], 0, True
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + _CHUNK_BYTES).end()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        start = end
        too_short = too_short and len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and too_short:
        yield iter([b" ".join(words)])


def _masks(unsigned_masks: Iterable[int]) -> list[Column]:
    signed_masks = np.array(list(unsigned_masks), np.uint64).view(np.int64)
    return [lit(mask).cast("long") for mask in signed_masks.tolist()]


def _build_key_masks(max_distance: int) -> list[Column]:
    """Build bitmasks such that any two fingerprints within ``max_distance`` match under at least one.

    The differing bits fall in at most ``max_distance`` blocks, so the remaining blocks are identical.
    """
    n_blocks = max_distance + _KEY_BLOCKS
    boundaries = [_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return _masks(map(sum, combinations(block_masks, _KEY_BLOCKS)))


def _assign_cells(
    distinct_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` one ``cell`` per key and partition by cell. Hash collisions merge cells."""
    keys = (
        xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        for mask in _build_key_masks(max_distance)
    )
    keyed_df, finalized_dfs = (
        distinct_df.select(explode(array(*keys)).alias("cell"), "fingerprint"),
        [],
    )
    # Above 2 ** max_distance fingerprints, every block has a varying bit, so splitting always shrinks a cell.
    is_oversized = col("count") > max(cell_size, 2.0**max_distance)
    while (
        oversized := Measured(
            keyed_df.groupBy("cell").count().filter(is_oversized).select("cell")
        )
    ).count:
        small_df, large_df = (
            salted_join(
                keyed_df, oversized.rows, ["cell"], how, spread_by=["fingerprint"]
            )
            for how in ("left_anti", "left_semi")
        )
        finalized_dfs.append(small_df)
        keyed_df = materialize(_split_cells(materialize(large_df), max_distance + 1))
    if not finalized_dfs:
        return keyed_df.repartition("cell")
    # Full cells are CPU-heavy but small in bytes, so AQE must not coalesce their partitions.
    return reduce(DataFrame.unionByName, finalized_dfs, keyed_df).repartition(
        get_shuffle_partitions(keyed_df), "cell"
    )


def _split_cells(members_df: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each cell's varying bits round-robin to ``n_blocks`` blocks, creating a subcell per block value."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    all_bits = array(*_masks(1 << index for index in range(_BITS)))
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = transform(sequence(lit(0), lit(n_blocks - 1)), build_block_mask)
    cell_masks_df = (
        members_df.groupBy("cell")
        .agg(varying_mask.alias("varying"))
        .select("cell", masks.alias("masks"))
    )
    masked_df = look_up(
        members_df, "cell", cell_masks_df, spread_by="fingerprint"
    ).withColumn("mask", explode("masks"))
    subcell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return masked_df.select(subcell.alias("cell"), "fingerprint")


def _spanning_forest_edges(
    batches: Batches, max_distance: int
) -> Iterator[list[np.ndarray]]:
    for cells, members in _rebatch_by_cell(batches):
        sizes = runs(cells)[1]
        non_singleton = np.repeat(sizes > 1, sizes)
        index = GrayIndex(cells[non_singleton], members[non_singleton].view(np.uint64))
        members = index.fingerprints.view(np.int64)
        roots = members[index.components(max_distance)]
        yield [members[members != roots], roots[members != roots]]


def _rebatch_by_cell(batches: Batches) -> Iterator[np.ndarray]:
    """Regroup batches that are sorted by cell, so that no cell spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_cell_start]
        buffer = buffer[:, last_cell_start:]
    yield buffer

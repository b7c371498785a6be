"""Near-duplicate detection for embeddings using a random-projection forest.

Identical vectors are deduplicated first. The distinct vectors are shuffled to the cells of a
``projection_forest``, where each task splits them into leaves, generates candidate pairs per leaf, verifies
their cosine similarity in double precision and merges linked vectors with union-find. Tasks emit a link
count and a root (``leader``) per vector, never the pairs themselves.

Splits cannot separate a dense cluster of near-duplicates, so task skew is handled in two ways. A large
cluster is covered by a *ball*: vectors within half the threshold angle of its centre are all linked to each
other, so they only need to be compared with nearby vectors outside it. Any cell that is still too large is
split into tiles. Neither step reduces recall.

Clusters are detected from size-bounded samples. A uniform sample would miss a million-row cluster in a
billion-row table, so additional samples are drawn from the densest regions.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import product
from math import acos

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from callweave.functions.conditions import total
from callweave.llm.arrays import offsets
from callweave.llm.projection_forest import Forest, filter_first_collisions
from callweave.llm.tasks import append_columns, map_batches
from callweave.operators.connectivity import connected_components
from callweave.operators.joins import (
    hash_bucket,
    explode_buckets,
    look_up,
    salted_join,
    get_shuffle_partitions,
)
from callweave.storage.scratch import Measured, materialize

MIN_COSINE = 0.9

_CELL_COMPONENTS = 1 << 21
_BLOCK_ROWS = 1_024
_MIN_SAMPLED_CLUSTER_SIZE = 8
_DENSE_SAMPLES = 2
_DRAWN_PER_SIGNATURE = 2 * _MIN_SAMPLED_CLUSTER_SIZE
_PROBE_COMPONENTS = 1 << 23
# Rounding tolerances for the float32 candidate prefilter and for the angular bounds that guarantee links.
_SCREEN_SLACK, _ANGLE_SLACK = 1e-3, 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the approximate similarity search.

    The forest has enough trees to find a pair exactly at the threshold with probability ``recall``; recall
    is higher for closer pairs. ``spill`` is the fraction of vectors that a split routes to both children.
    ``leaf_rows`` and ``cell_rows`` are the average leaf and cell sizes; cells are smaller for
    high-dimensional vectors. ``sample_rows`` caps the samples used to detect dense clusters, an optimization
    that never reduces recall.
    """

    recall: float = 0.99
    spill: float = 0.1
    leaf_rows: int = 256
    cell_rows: int = 16_384
    sample_rows: int = 4_096


def embedding_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Link and group ``embeddings`` (``vec_id``, ``embedding``) with cosine similarity >= ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether it has that id). Pairs
    below the threshold are never linked, identical vectors always are, and ``SearchConfig`` controls recall
    for the rest.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never linked.
    Dimensions may vary, but only vectors of the same dimension are compared. Duplicate rows are preserved
    and linked to each other. Rows with a null id are compared but never marked ``kept``. Other columns are
    ignored, and empty input produces empty output.
    """
    if (
        not 0 < min_cosine <= 1
        or not 0 < search.recall < 1
        or not 0 <= search.spill < 0.5
    ):
        raise ValueError(
            "expected a cosine in (0, 1], a recall in (0, 1) and a spill in [0, 0.5)"
        )
    vector = col("embedding")
    digest = when(
        _is_valid_vector(vector), struct(xxhash64(vector), xxhash64(lit(1), vector))
    )
    hashed = embeddings.select(
        col("vec_id").cast("long"), digest.alias("digest"), "embedding"
    )
    deduplicated = (
        hashed.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("lowest"),
        )
    )
    with_node_ids = deduplicated.withColumn("node", monotonically_increasing_id())
    distinct = Measured(with_node_ids, width=avg(F.size(vector)))
    nodes = distinct.rows.drop("embedding")
    links = materialize(_find_similarity_links(distinct, min_cosine, search))

    components = connected_components(links.select("node", "leader")).join(
        nodes.select("node", "lowest"), "node"
    )
    components = materialize(components)
    component_ids = components.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    node_labels = look_up(
        components, "component", component_ids, spread_by="node"
    ).select("node", "component_id")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.join(degrees.join(node_labels, "node"), "node", "left").select(
        "digest",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "lowest").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    return look_up(
        hashed.drop("embedding"), "digest", groups, "left", spread_by="vec_id"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    min_cosine: float = MIN_COSINE,
    probes: int = 1_024,
) -> DataFrame:
    """Estimate the link recall of ``groups`` from ``embedding_groups`` against a brute-force search.

    Up to ``probes`` vectors are sampled by id hash and compared with all vectors in a single pass.
    Returns one row with the number of ``probes``, their ground-truth ``links``, the number ``found``, and
    the ``recall`` (null if there are no links). Invalid vectors are excluded. Rows with a null or duplicate
    id, or with more than about 8 million / ``probes`` dimensions, are compared but never used as probes.
    """
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    valid_df = df.filter(_is_valid_vector(col("embedding")))
    duplicate_ids = df.groupBy("vec_id").count().filter("count > 1")
    eligible_df = valid_df.filter(
        isnotnull("vec_id")
        & (F.size("embedding") <= _PROBE_COMPONENTS / max(probes, 1))
    )
    sample = (
        eligible_df.orderBy(xxhash64("vec_id"))
        .limit(probes)
        .join(duplicate_ids, "vec_id", "left_anti")
        .toArrow()
    )
    ids = sample["vec_id"].to_numpy()
    vectors = sample["embedding"].combine_chunks()
    probes_by_dim = {
        matrix.shape[1]: (ids[rows], matrix)
        for rows, matrix in _group_by_dimension(vectors)
    }

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for _, matrix in _group_by_dimension(batch.column(0)):
                if matrix.shape[1] in probes_by_dim:
                    probe_ids, queries = probes_by_dim[matrix.shape[1]]
                    blocks = np.split(
                        matrix, range(_BLOCK_ROWS, len(matrix), _BLOCK_ROWS)
                    )
                    yield probe_ids, sum(
                        (_cosine_similarities(queries, block) >= min_cosine).sum(1)
                        for block in blocks
                    )

    match_counts = map_batches(
        valid_df.select("embedding"), count_matches, "vec_id long, close long"
    )
    ground_truth = match_counts.groupBy("vec_id").agg(
        (F.sum("close") - 1).alias("links")
    )
    totals = ground_truth.join(
        groups.select("vec_id", "n_links"), "vec_id", "left"
    ).agg(
        count("*").alias("probes"),
        total("links").alias("links"),
        total("n_links").alias("found"),
    )
    return totals.withColumn("recall", try_divide("found", "links"))


def _is_valid_vector(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _find_similarity_links(
    distinct: Measured, min_cosine: float, search: SearchConfig
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count to sum per node, and a ``leader`` in its component."""
    cell_rows = max(
        min(
            search.cell_rows, int(_CELL_COMPONENTS / (distinct.measures["width"] or 1))
        ),
        1,
    )
    leaf_rows = min(search.leaf_rows, cell_rows)
    sample_rows = min(search.sample_rows, 4 * cell_rows)
    forest = Forest.sized_for(
        distinct.count, cell_rows, leaf_rows, search.spill, min_cosine, search.recall
    )
    balls = _find_balls(distinct, sample_rows, leaf_rows, min_cosine)
    schema = "ball long, cells array<long>"
    assigned = append_columns(
        distinct.rows,
        ["embedding"],
        lambda batch: _assign_cells(batch, forest, balls),
        schema,
    )
    assigned = materialize(
        assigned.select("node", "copies", "embedding", "ball", "cells")
    )

    # Tiles are small but compute-intensive, so AQE must not coalesce their partitions.
    tiles = _tiles(assigned, 2 * cell_rows).repartition(
        get_shuffle_partitions(assigned), "cell", "tile"
    )
    tile_links = tiles.groupBy("cell", "tile").applyInArrow(
        lambda tile: _link_tile(tile, forest, min_cosine),
        "node long, links long, leader long",
    )
    ball_members = assigned.filter(col("ball") < 0).select("node", "copies", "ball")
    ball_stats = ball_members.groupBy("ball").agg(
        F.sum("copies").alias("crowd"), F.min("node").alias("leader")
    )
    ball_links = look_up(ball_members, "ball", ball_stats, spread_by="node")
    return tile_links.union(
        ball_links.select("node", col("crowd") - col("copies"), "leader")
    )


def _find_balls(
    distinct: Measured, sample_rows: int, min_cluster_size: int, min_cosine: float
) -> "_Balls":
    """Detect clusters in a uniform sample, then sample dense regions if it is too small to find them all."""
    min_share = min_cluster_size / max(distinct.count, 1)
    uniform_sample = distinct.rows.filter(
        pmod(xxhash64("digest"), max(distinct.count, 1)) < sample_rows
    )
    balls = _Balls.find(
        _collect_unit_sample(uniform_sample, sample_rows), min_share, min_cosine
    )
    for _ in range(
        _DENSE_SAMPLES if 0 < min_share * sample_rows < _MIN_SAMPLED_CLUSTER_SIZE else 0
    ):
        dense_sample = _sample_dense_regions(
            distinct, balls, sample_rows, min_cluster_size
        )
        new_balls = _Balls.find(
            _collect_unit_sample(dense_sample, sample_rows), 0, min_cosine
        )
        if not len(new_balls.centres):
            break
        balls = _Balls(*map(np.concatenate, zip(astuple(balls), astuple(new_balls))))
    return balls


def _sample_dense_regions(
    distinct: Measured, balls: "_Balls", size: int, min_cluster_size: int
) -> DataFrame:
    """Sample up to ``size`` vectors out of range of ``balls``, a few from each of the largest LSH buckets.

    Buckets are keyed by a random-projection sign signature with enough bits that only dense clusters
    produce many collisions.
    """
    dim = balls.centres.shape[1]
    num_bits = distinct.count.bit_length()
    sample_hash = xxhash64("digest")

    def compute_signatures(vectors: pa.ListArray) -> list:
        unit_vectors = _l2_normalize(next(_group_by_dimension(vectors))[1])
        signs = (
            unit_vectors @ np.random.default_rng(0).standard_normal((dim, num_bits)) > 0
        )
        in_range = (unit_vectors @ balls.centres.T >= balls.in_reach).any(axis=1)
        return [pa.array(signs @ (1 << np.arange(num_bits)), mask=in_range)]

    same_dim = distinct.rows.filter(F.size("embedding") == dim).select(
        sample_hash.alias("lot"), "embedding"
    )
    signatures = materialize(
        append_columns(
            same_dim, ["embedding"], compute_signatures, "signature long", consume=True
        ).dropna()
    )
    dense_buckets = (
        signatures.groupBy("signature").count().filter(col("count") >= min_cluster_size)
    )
    top_buckets = dense_buckets.orderBy(desc("count"), "signature").limit(
        size // _DRAWN_PER_SIGNATURE
    )
    members = signatures.join(broadcast(top_buckets), "signature")
    sample = (
        members.filter(pmod("lot", "count") < _DRAWN_PER_SIGNATURE)
        .orderBy("lot")
        .limit(size)
    )
    return distinct.rows.join(broadcast(sample), sample_hash == col("lot"), "left_semi")


def _collect_unit_sample(df: DataFrame, size: int) -> np.ndarray:
    """Collect up to ``size`` vectors in digest order; return those of the most common dimension, L2-normalized."""
    vectors = (
        df.orderBy("digest").limit(size).select("embedding").toArrow()["embedding"]
    )
    matrices = (
        _l2_normalize(matrix)
        for _, matrix in _group_by_dimension(vectors.combine_chunks())
    )
    return max(matrices, key=len, default=np.empty((0, 0)))


@dataclass(frozen=True)
class _Balls:
    """Balls covering dense clusters, defined by unit-length ``centres`` and two cosine thresholds.

    ``inside`` is the minimum similarity to the centre for membership, and ``in_reach`` is the minimum at
    which a vector could link to a member.
    """

    centres: np.ndarray
    inside: np.ndarray
    in_reach: np.ndarray

    @classmethod
    def find(cls, sample: np.ndarray, min_share: float, min_cosine: float) -> "_Balls":
        """Fit a ball to each cluster containing at least ``min_share`` of the sample, largest first."""
        max_angle = acos(min_cosine)
        centres = []
        radii = []
        sample_f32 = sample.astype(np.float32)
        adjacency = sample_f32 @ sample_f32.T >= min_cosine
        degrees = adjacency.sum(axis=0)
        unassigned = np.ones(len(sample), bool)
        while degrees.max(initial=0) >= max(
            min_share * len(sample), _MIN_SAMPLED_CLUSTER_SIZE
        ):
            cluster = adjacency[:, degrees.argmax()] & unassigned
            centres.append(_l2_normalize(sample[cluster].sum(axis=0, keepdims=True))[0])
            cluster_radius = acos(np.clip((sample[cluster] @ centres[-1]).min(), -1, 1))
            radii.append(
                min(2 * cluster_radius + _ANGLE_SLACK, max_angle / 2 - _ANGLE_SLACK)
            )
            degrees = degrees - adjacency[cluster].sum(axis=0)
            unassigned = unassigned & ~cluster
        radii = np.array(radii)
        member_thresholds = np.where(radii > 0, np.cos(radii), np.inf)
        centre_matrix = np.reshape(centres, (len(centres), sample.shape[1]))
        return cls(
            centre_matrix,
            member_thresholds,
            np.cos(radii + max_angle + 2 * _ANGLE_SLACK),
        )

    def place(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's ball id (0 if none), and the row indices and cell ids of all ball assignments.

        Balls are cells with negative ids. A vector is a member of the first ball that contains it, and is
        also assigned to any earlier ball in range, so each pair is compared in at most one ball.
        """
        ball_ids = np.zeros(len(unit_vectors), np.int64)
        if unit_vectors.shape[1] != self.centres.shape[1]:
            return ball_ids, ball_ids[:0], ball_ids[:0]
        cosines = unit_vectors @ self.centres.T
        is_inside = cosines >= self.inside
        no_prior_match = np.cumsum(is_inside, axis=1) == is_inside
        rows, ball_indices = np.nonzero(is_inside & no_prior_match)
        ball_ids[rows] = ~ball_indices
        rows, ball_indices = np.nonzero((cosines >= self.in_reach) & no_prior_match)
        return ball_ids, rows, ~ball_indices


def _assign_cells(vectors: pa.ListArray, forest: Forest, balls: _Balls) -> list:
    """Return each vector's ball id and cell ids. Only vectors outside every ball get forest cells."""
    ball_ids = np.zeros(len(vectors), np.int64)
    assignments = []
    for rows, matrix in _group_by_dimension(vectors):
        unit_vectors = _l2_normalize(matrix)
        ball_ids[rows], ball_rows, ball_cells = balls.place(unit_vectors)
        is_outside = ball_ids[rows] == 0
        assignments.append((rows[ball_rows], ball_cells))
        assignments += [
            (rows[is_outside][idx], cells)
            for idx, cells in forest.cells(forest.turns(unit_vectors[is_outside]))
        ]
    rows, cells = np.hstack(assignments)
    list_offsets = offsets(np.bincount(rows, minlength=len(vectors)))
    return [
        ball_ids,
        pa.ListArray.from_arrays(list_offsets, cells[np.argsort(rows, kind="stable")]),
    ]


def _tiles(placed: DataFrame, part_rows: int) -> DataFrame:
    """Split each cell into buckets of about ``part_rows`` rows, with one ``tile`` per bucket pair to compare.

    A ball's members occupy the last buckets of its cell and are never compared with each other.
    """
    assignments = placed.withColumn("cell", explode("cells")).drop("cells")
    is_ball = col("cell") < 0
    is_member = is_ball & (col("cell") == col("ball"))
    bucket_counts = assignments.groupBy("cell").agg(
        ceil(count_if(~is_member) / part_rows).alias("outer"),
        ceil(count_if(is_member) / part_rows).alias("inner"),
    )
    cells_to_split = materialize(bucket_counts.filter((col("outer") > 1) | is_ball))
    num_outer = coalesce("outer", lit(1))
    num_inner = zeroifnull("inner")
    is_near_ball = is_ball & ~is_member
    num_tiles = when(is_near_ball, num_inner).otherwise(num_outer)
    bucket = when(is_member, num_outer).otherwise(0) + hash_bucket(
        ["node"], when(is_member, num_inner).otherwise(num_outer)
    )
    replicated = (
        salted_join(assignments, cells_to_split, ["cell"], "left", spread_by=["node"])
        .filter(num_tiles > 0)
        .select("*", bucket.alias("part"), explode_buckets(num_tiles).alias("partner"))
    )
    tile = sort_array(
        array("part", when(is_near_ball, num_outer).otherwise(0) + col("partner"))
    )
    return replicated.select(
        "cell", tile.alias("tile"), "part", "node", "copies", "embedding"
    )


def _link_tile(tile: pa.Table, forest: Forest, min_cosine: float) -> pa.Table:
    cell = tile["cell"][0].as_py()
    buckets = tile["tile"][0].as_py()
    nodes, copies, row_buckets = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, matrix in _group_by_dimension(tile["embedding"].combine_chunks()):
        bucket_masks = [row_buckets[rows] == bucket for bucket in set(buckets)]
        for pairs in _generate_candidate_pairs(
            _l2_normalize(matrix),
            bucket_masks,
            forest,
            cell,
            min_cosine - _SCREEN_SLACK,
        ):
            if pairs.size:
                pairs = rows[_verify_pairs(matrix, pairs, min_cosine)]
                np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
                _union_groups(roots, pairs)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "leader": nodes[roots[has_links]],
        }
    )


def _generate_candidate_pairs(
    unit_vectors: np.ndarray,
    bucket_masks: list[np.ndarray],
    forest: Forest,
    cell: int,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield blocks of the candidate pairs assigned to this cell, either across two buckets or within one."""
    vectors_f32 = unit_vectors.astype(np.float32)

    def find_similar_pairs(members: np.ndarray) -> Iterator[np.ndarray]:
        left, right = (
            members[mask[members]] for mask in (bucket_masks[0], bucket_masks[-1])
        )
        for i, j in product(
            range(0, len(left), _BLOCK_ROWS), range(0, len(right), _BLOCK_ROWS)
        ):
            if len(bucket_masks) == 2 or i <= j:
                rows = left[i : i + _BLOCK_ROWS]
                cols = right[j : j + _BLOCK_ROWS]
                hits = np.divmod(
                    np.flatnonzero(
                        vectors_f32[rows] @ vectors_f32[cols].T >= threshold
                    ),
                    len(cols),
                )
                pairs = np.stack([rows[hits[0]], cols[hits[1]]])
                yield pairs if len(bucket_masks) == 2 else pairs[:, pairs[0] < pairs[1]]

    if cell < 0:
        yield from find_similar_pairs(np.arange(len(unit_vectors)))
    elif len(unit_vectors) > 1:
        branches = forest.turns(unit_vectors)
        for tree, leaf, members in forest.leaves(branches, cell):
            yield from (
                filter_first_collisions(branches, tree, leaf, pairs)
                for pairs in find_similar_pairs(members)
            )


def _verify_pairs(
    matrix: np.ndarray, pairs: np.ndarray, min_cosine: float
) -> np.ndarray:
    (left, left_inverse), (right, right_inverse) = (
        np.unique(side, return_inverse=True) for side in pairs
    )
    return pairs[
        :,
        _cosine_similarities(matrix[left], matrix[right])[left_inverse, right_inverse]
        >= min_cosine,
    ]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    )


def _union_groups(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union each pair's groups in place. On entry and exit, ``roots`` maps each row to its group's first row."""
    while (pairs := pairs[:, np.not_equal(*roots[pairs])]).size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of vectors for each distinct dimension.

    Each vector is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .reshape(len(rows), dim)
            .astype(np.float64)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

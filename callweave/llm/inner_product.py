"""Exact top-k search by inner product over integer vectors.

Candidates are scanned by descending L2 norm (the ``length`` column), and a query terminates early once
no remaining candidate can reach its k-th best score. All vectors are first rotated onto the candidates'
singular vectors, which concentrates most of each inner product in the leading coordinates; a partial sum
over those, plus the Cauchy-Schwarz bound on the rest, prunes most pairs (Li et al., "FEXIPRO", 2017).
The bounds are only used for pruning: every returned score is computed from the original integers.

The candidates are range-partitioned into bands by norm, and each cogroup pairs one band with one block
of queries. The highest-norm band is searched first to give each query a pruning threshold, so the query
is routed only to the bands that could still improve its results. Neither side is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from callweave.llm.arrays import offsets, positions_within_runs, concat_ranges
from callweave.llm.tasks import Batches, map_batches
from callweave.operators.joins import (
    hash_bucket,
    explode_buckets,
    look_up,
    get_shuffle_partitions,
)
from callweave.storage.scratch import Measured, materialize

BAND_ROWS = 16_384
# Approximate number of vector components per query block. Every candidate is replicated once per block.
QUERY_BLOCK_COMPONENTS = 1 << 23
# Only the leading components are rotated: up to twice the average dimension, capped at this value. The rest
# only contribute to the residual and the exact score, so one oversized vector cannot inflate the matrices.
MAX_ROTATED_WIDTH = 2_048
# The partial sums cover the singular vectors that account for this fraction of the squared norms.
HEAD_ENERGY = 0.8

_STEP_ROWS, _STEP_QUERIES = 256, 4_096
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)
_DEFAULT_THRESHOLD = {"bar_score": _LONG.min, "bar_id": _LONG.max}
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if any component is null or not finite."""
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(values, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = True,
    band_rows: int = BAND_ROWS,
    query_block_rows: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` highest scores as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by
    the smaller id. With ``exclude_self``, candidates with the query's own id are skipped. Rows with a null
    id, vector or component are dropped, and vectors of different dimensions are treated as zero-padded,
    however large the difference. Duplicate candidates can each be returned, while queries are deduplicated
    by id, keeping the lexicographically greatest vector. Scores saturate at the int64 limits. Block sizes
    do not affect the result; the default query block size is derived from the vector width.
    """
    dimension = size("vector")
    valid_candidates = Measured(
        _with_norm(_filter_valid_vectors(candidates)),
        width=least(F.max(dimension), ceil(2 * avg(dimension))),
    )
    valid_queries = Measured(
        _with_norm(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
    )
    if not valid_candidates.count or not valid_queries.count:
        return _select_top_k(queries.sparkSession.createDataFrame([], _HITS_SCHEMA), k)
    width = max(valid_candidates.measures["width"], 1)
    search = _InnerProductSearch(
        k,
        exclude_self,
        *_compute_singular_vectors(
            valid_candidates.rows, min(width, MAX_ROTATED_WIDTH)
        ),
    )
    query_block_rows = query_block_rows or max(QUERY_BLOCK_COMPONENTS // width, 1)
    partitioned_by_norm = valid_candidates.rows.repartitionByRange(
        -(-valid_candidates.count // band_rows), desc("length"), "vec_id"
    )
    banded = Measured(
        partitioned_by_norm.withColumn("band", spark_partition_id()), last=F.max("band")
    )
    num_blocks = -(-valid_queries.count // query_block_rows)
    last_band = banded.measures["last"]

    def search_bands(
        routed_queries: DataFrame, band_candidates: DataFrame, num_bands: int
    ) -> DataFrame:
        # Cogroups are compute-heavy but small in bytes, so AQE must not coalesce their partitions.
        num_partitions = min(
            num_bands * num_blocks, get_shuffle_partitions(band_candidates)
        )
        sides = (
            routed_queries.withColumn(
                "block", hash_bucket(["vec_id"], lit(num_blocks))
            ),
            band_candidates.withColumn("block", explode_buckets(lit(num_blocks))),
        )
        left, right = (
            side.repartition(num_partitions, "band", "block").groupBy("band", "block")
            for side in sides
        )
        return left.cogroup(right).applyInArrow(
            lambda query_block, band: search.scan(query_block, band), _HITS_SCHEMA
        )

    initial_queries = valid_queries.rows.withColumns(
        {name: lit(value) for name, value in {**_DEFAULT_THRESHOLD, "band": 0}.items()}
    )
    initial_hits = _select_top_k(
        search_bands(initial_queries, banded.rows.filter(col("band") == 0), 1), k
    )
    if not last_band:
        return initial_hits
    initial_hits = materialize(initial_hits)
    queries_with_thresholds = Measured(
        _with_pruning_thresholds(valid_queries.rows, initial_hits, k),
        shortest=F.min("shortest"),
    )
    remaining_candidates = banded.rows.filter(
        (col("band") > 0)
        & (col("length") >= queries_with_thresholds.measures["shortest"])
    )
    band_max_norms = materialize(
        remaining_candidates.groupBy("band").agg(F.max("length").alias("longest"))
    )
    query_band_pairs = queries_with_thresholds.rows.withColumn(
        "band", explode(sequence(lit(1), lit(last_band)))
    )
    routed_queries = look_up(
        query_band_pairs, "band", band_max_norms, spread_by="vec_id"
    ).filter("longest >= shortest")
    return _select_top_k(
        search_bands(routed_queries, remaining_candidates, last_band).unionByName(
            initial_hits.drop("rank")
        ),
        k,
    )


def _with_pruning_thresholds(
    queries: DataFrame, initial_hits: DataFrame, k: int
) -> DataFrame:
    """Add each query's k-th best hit so far, and ``shortest``, the minimum norm needed to match its score."""
    thresholds = (
        initial_hits.filter(col("rank") == k)
        .select("query_id", "score", "vec_id")
        .toDF("vec_id", *_DEFAULT_THRESHOLD)
    )
    joined = queries.join(thresholds, "vec_id", "left")
    min_norm = zeroifnull(
        try_divide("bar_score", col("length") * (1 + _ROUNDING_TOLERANCE))
    )
    filled_thresholds = {
        name: coalesce(name, lit(value)) for name, value in _DEFAULT_THRESHOLD.items()
    }
    return joined.withColumns({**filled_thresholds, "shortest": min_norm})


@dataclass(frozen=True)
class _Vectors:
    """Vectors from one side of a cogroup, with their leading rotated coordinates and residual norms.

    ``values`` holds the original components within the rotation width. ``surplus`` maps the row index of
    each wider vector to its remaining components.
    """

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    residuals: np.ndarray
    surplus: dict[int, np.ndarray]

    def whole(self, row: int) -> np.ndarray:
        """Return all components of one vector."""
        return (
            np.append(self.values[row], self.surplus[row])
            if row in self.surplus
            else self.values[row]
        )


@dataclass(frozen=True)
class _InnerProductSearch:
    k: int
    exclude_self: bool
    rotation: np.ndarray
    head_width: int

    def scan(self, query_block: pa.Table, band: pa.Table) -> pa.Table:
        """Return each query's top-k candidates in the band, among those that pass its pruning threshold."""
        candidates = self._load(
            band.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        starts = range(0, max(len(query_block), 1), _STEP_QUERIES)
        batches = (query_block.slice(start, _STEP_QUERIES) for start in starts)
        return pa.concat_tables(self._best(batch, candidates) for batch in batches)

    def _best(self, query_batch: pa.Table, candidates: _Vectors) -> pa.Table:
        queries = self._load(query_batch)
        threshold_scores, threshold_ids = (
            query_batch[name].to_numpy().copy() for name in ("bar_score", "bar_id")
        )
        top_hits = np.empty((3, 0), np.int64)
        for start in range(0, len(candidates.ids), _STEP_ROWS):
            active = np.flatnonzero(
                queries.lengths * candidates.lengths[start] * (1 + _ROUNDING_TOLERANCE)
                >= threshold_scores
            )
            if not len(active):
                break
            candidate_slice = slice(start, start + _STEP_ROWS)
            bounds = queries.heads[active] @ candidates.heads[candidate_slice].T
            bounds += np.outer(
                queries.residuals[active], candidates.residuals[candidate_slice]
            )
            bounds += (
                queries.lengths[active]
                * candidates.lengths[start]
                * _ROUNDING_TOLERANCE
            )[:, None]
            # A candidate that would lose the tie-break must score one higher, which prunes exact duplicates.
            bounds -= candidates.ids[candidate_slice] > threshold_ids[active, None]
            rows, columns = np.nonzero(
                np.maximum(bounds, _LONG.min) >= threshold_scores[active, None]
            )
            rows, columns = active[rows], start + columns
            scores = _exact_scores(queries, rows, candidates, columns)
            ids = candidates.ids[columns]
            qualifies = (scores > threshold_scores[rows]) | (
                (scores == threshold_scores[rows]) & (ids <= threshold_ids[rows])
            )
            if self.exclude_self:
                qualifies &= ids != queries.ids[rows]
            top_hits = np.hstack(
                [top_hits, np.stack([rows, ids, scores])[:, qualifies]]
            )
            top_hits = top_hits[:, np.lexsort((top_hits[1], ~top_hits[2], top_hits[0]))]
            ranks = positions_within_runs(top_hits[0])
            rows, ids, scores = top_hits[:, ranks == self.k - 1]
            threshold_scores[rows], threshold_ids[rows], top_hits = (
                scores,
                ids,
                top_hits[:, ranks < self.k],
            )
        return pa.table(
            {
                "query_id": queries.ids[top_hits[0]],
                "vec_id": top_hits[1].copy(),
                "score": top_hits[2].copy(),
            }
        )

    def _load(self, side: pa.Table) -> _Vectors:
        vectors = side["vector"].combine_chunks()
        width = len(self.rotation)
        values = _to_matrix(vectors, width)
        heads, tails = np.hsplit(values @ self.rotation, [self.head_width])
        oversized_rows = np.flatnonzero(
            pc.list_value_length(vectors).to_numpy() > width
        )
        surplus = {
            row: vectors[row].values.to_numpy()[width:]
            for row in oversized_rows.tolist()
        }
        residuals = np.linalg.norm(tails, axis=1)
        residuals[oversized_rows] = np.hypot(
            residuals[oversized_rows], list(map(np.linalg.norm, surplus.values()))
        )
        ids = side["vec_id"].to_numpy()
        norms = side["length"].to_numpy()
        return _Vectors(ids, values, norms, heads, residuals, surplus)


def _exact_scores(
    queries: _Vectors, rows: np.ndarray, candidates: _Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = max((1 << 20) // queries.values.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.values[rows[batch]], candidates.values[columns[batch]]
        )
    may_overflow = queries.lengths[rows] * candidates.lengths[columns] > 2.0**62
    both_oversized = np.isin(rows, list(queries.surplus)) & np.isin(
        columns, list(candidates.surplus)
    )
    for pair in np.flatnonzero(may_overflow | both_oversized):
        query = queries.whole(rows[pair])
        candidate = candidates.whole(columns[pair])
        dtype = object if may_overflow[pair] else np.int64
        raw_score = query[: len(candidate)].astype(dtype) @ candidate[
            : len(query)
        ].astype(dtype)
        scores[pair] = min(max(raw_score, _LONG.min), _LONG.max)
    return scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _with_norm(vectors: DataFrame) -> DataFrame:
    sum_of_squares = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.withColumn("length", sqrt(sum_of_squares))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating each to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), width), np.int64)
    flat_indices = concat_ranges(offsets(sizes)[:-1], sizes.clip(max=width))
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()[
        flat_indices
    ]
    return matrix


def _compute_singular_vectors(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, via the Gram matrix, and the number needed for ``HEAD_ENERGY``."""

    def compute_partial_gram(batches: Batches) -> Iterator[list[np.ndarray]]:
        gram = np.zeros((width, width))
        for batch in batches:
            values = _to_matrix(batch["vector"], width).astype(np.float64)
            gram += values.T @ values
        yield [np.arange(gram.size), gram.ravel()]

    partial_sums = map_batches(
        vectors.select("vector"), compute_partial_gram, "entry long, value double"
    )
    gram_entries = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    singular_vectors, energies, _ = np.linalg.svd(
        gram_entries["value"].to_numpy().reshape(width, width)
    )
    return (
        singular_vectors,
        int(np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())) + 1,
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

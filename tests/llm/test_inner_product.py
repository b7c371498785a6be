"""Tests for exact top-k inner product search, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from callweave.llm import inner_product
from callweave.llm.inner_product import quantize, top_inner_products
from callweave.llm.queries import nearest_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows

MAX_INT64 = 2**63 - 1


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        non_self_hits = (
            (score, vec_id) for score, vec_id in products if vec_id != query_id
        )
        clamped_hits = [
            (min(max(score, -MAX_INT64 - 1), MAX_INT64), vec_id)
            for score, vec_id in non_self_hits
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(clamped_hits, key=lambda hit: (-hit[0], hit[1]))[:k], start=1
        ):
            yield query_id, rank, vec_id, score


def skewed(count, seed=0):
    """Generate integer vectors with widely varying norms that lie near a low-dimensional subspace."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 3)) @ rng.normal(size=(3, 16)) + 0.2 * rng.normal(
        size=(count, 16)
    )
    return np.floor(vectors * rng.lognormal(3, 1, (count, 1))).astype(np.int64)


@pytest.mark.parametrize("kind", ["skewed", "tied"])
def test_results_are_exact_across_bands_and_blocks(spark, as_if_large, kind):
    vectors = (
        skewed(1_500)
        if kind == "skewed"
        else np.random.default_rng(1).integers(-1, 2, (1_500, 4))
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    size_options = {"band_rows": 600, "query_block_rows": 16}
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::37]),
        make_vectors_df(spark, rows),
        7,
        **size_options,
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(rows[::37], rows, 7)
    )


def test_high_dimensional_outliers_are_scored_exactly_without_widening_matrices(spark):
    rows = list(enumerate(skewed(3_000).tolist()))
    rows += [(-1, [0] * 49_999 + [2**20]), (-2, [1] * 50_000), (-3, [2**50] * 60_000)]
    queries = rows[:2] + rows[-3:]
    result_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 3
    )
    assert collect_sorted_rows(result_df) == list(brute_force_top_k(queries, rows, 3))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [3, -4]),
        (2, [0, 0, 0]),
        (3, []),
        (4, [-2]),
        (5, [2**62, 2**62]),
        (6, [-(2**62), 1]),
        (4, [-2]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark, [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9])]
        ),
        "length",
        "band",
        "score",
    )
    result_df = top_inner_products(vectors_df, vectors_df, 10, band_rows=2)
    assert collect_sorted_rows(result_df) == list(
        brute_force_top_k(valid_rows[:-1], valid_rows, 10)
    )


def test_most_pairs_are_pruned(monkeypatch):
    vectors, scored_counts = skewed(5_000), []
    original_exact_scores = inner_product._exact_scores
    monkeypatch.setattr(
        inner_product,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    band = pa.table(
        {
            "vec_id": range(5_000),
            "vector": vectors.tolist(),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    queries = (
        band[:100]
        .append_column("bar_score", [[-MAX_INT64] * 100])
        .append_column("bar_id", [[MAX_INT64] * 100])
    )
    inner_product._InnerProductSearch(
        10, True, np.linalg.svd(vectors.T @ vectors)[0], 3
    ).scan(queries, band)
    assert sum(scored_counts) < 100 * 5_000 / 15


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([float("nan")],),
        ([float("-inf"), 1.0],),
        ([None, 1.0],),
        (None,),
        ([],),
    ]
    quantized_df = spark.createDataFrame(rows, "x array<float>").select(
        quantize(col("x"), 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_empty_input_or_only_self_matches_returns_no_rows(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0] * 3


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        nearest_embeddings(spark, sample_dir),
        run_sql_definition(sample_dir, "highest_inner_products"),
    )

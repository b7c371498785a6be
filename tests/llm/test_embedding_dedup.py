"""Tests for the random projection forest and embedding deduplication, checked against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform, xxhash64

from callweave.llm import embedding_dedup
from callweave.llm.embedding_dedup import SearchConfig, embedding_groups, link_recall
from callweave.llm.projection_forest import Forest, BranchMasks, filter_first_collisions
from callweave.llm.queries import embedding_components, read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, centres, cosines):
    noise = rng.standard_normal(centres.shape)
    orthogonal = normalize_vectors(
        noise - (noise * centres).sum(axis=1, keepdims=True) * centres
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * centres + np.sqrt(1 - cosines**2) * orthogonal


def reference_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    labels = np.arange(len(vectors))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return [
        (row, adjacency[row].sum() - 1, labels[row], labels[row] == row)
        for row in range(len(vectors))
    ]


def test_spill_trees_emit_each_colliding_pair_exactly_once():
    forest = Forest(groves=2, trunk=2, crown=3, spill=0.3)
    masks = forest.turns(
        normalize_vectors(np.random.default_rng(0).standard_normal((120, 8)))
    )
    collisions = Counter()
    first_collisions = Counter()
    for rows, cells in forest.cells(masks):
        assert len(rows) > len(set(rows)) == 120
        for cell in np.unique(cells):
            cell_rows = rows[cells == cell]
            cell_masks = BranchMasks(
                masks.left[:, cell_rows], masks.right[:, cell_rows]
            )
            for tree, leaf, members in forest.leaves(cell_masks, cell):
                pairs = np.array(list(combinations(members, 2))).T
                collisions.update(zip(*cell_rows[pairs]))
                first_collisions.update(
                    zip(
                        *cell_rows[
                            filter_first_collisions(cell_masks, tree, leaf, pairs)
                        ]
                    )
                )
    assert max(collisions.values()) > 16 and first_collisions == Counter(
        collisions.keys()
    )


@pytest.mark.parametrize("recall", [0.95, 0.99])
def test_meets_target_recall_at_threshold_without_false_positives(spark, recall):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.standard_normal((3_000, 64)))
    neighbours = generate_vectors_at_cosine(
        rng, centres, np.repeat([0.900_000_1, 0.899_999_9], [2_500, 500])
    )
    input_df = embeddings(spark, np.vstack([centres, neighbours]))
    config = SearchConfig(recall=recall, leaf_rows=32, cell_rows=500)
    links = np.array(
        collect_sorted_rows(
            embedding_groups(input_df, search=config), "vec_id", "n_links"
        )
    )
    assert recall - 0.01 < links[:2_500, 1].mean() <= 1 == links[:, 1].max()
    assert not links[2_500:3_000, 1].any()


@pytest.mark.parametrize("sample_rows", [0, 4_096])
def test_dense_clusters_and_chains_are_exact_with_bounded_tiles(
    spark, as_if_large, monkeypatch, sample_rows
):
    rng = np.random.default_rng(2)
    centre = normalize_vectors(rng.standard_normal((1, 24)))
    nearby_centre = generate_vectors_at_cosine(rng, centre, 0.88)
    angles = 0.4 * np.arange(12)
    vectors = np.vstack(
        [
            generate_vectors_at_cosine(
                rng, centre.repeat(400, axis=0), rng.uniform(0.98, 1, 400)
            ),
            generate_vectors_at_cosine(
                rng, centre.repeat(150, axis=0), rng.uniform(0.8, 0.98, 150)
            ),
            generate_vectors_at_cosine(
                rng, nearby_centre.repeat(150, axis=0), rng.uniform(0.99, 1, 150)
            ),
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)]
            ),
            rng.standard_normal((300, 24)),
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::7], 4 * vectors[::50]]))
    tile_dfs = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(assignments_df, part_rows):
        tile_dfs.append(original_tiles(assignments_df, part_rows))
        return tile_dfs[0]

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    config = SearchConfig(
        recall=1 - 1e-7, leaf_rows=16, cell_rows=64, sample_rows=sample_rows
    )
    assert collect_sorted_rows(
        embedding_groups(embeddings(spark, vectors), search=config)
    ) == reference_groups(vectors)
    max_tile_rows, min_cell = (
        tile_dfs[0]
        .groupBy("cell", "tile")
        .count()
        .agg(F.max("count"), F.min("cell"))
        .first()
    )
    assert max_tile_rows < 5 * config.cell_rows and (min_cell < 0) == bool(sample_rows)


def test_large_dense_cluster_is_linked_without_pairwise_comparison(spark):
    noise = transform(
        sequence(lit(1), lit(8)), lambda dim: 1 + xxhash64("id", dim) / 2.0**67
    )
    cluster_df = spark.range(150_000).select(
        col("id").alias("vec_id"), noise.alias("embedding")
    )
    counts_df = (
        embedding_groups(cluster_df).groupBy("n_links", "component_id", "kept").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (149_999, 0, False, 149_999),
        (149_999, 0, True, 1),
    ]


def test_clusters_too_small_for_uniform_sampling_are_assigned_to_balls(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    sizes = [1_200, 70, 60, 50]
    centres = normalize_vectors(rng.standard_normal((len(sizes), 48))).repeat(
        sizes, axis=0
    )
    vectors = rng.permutation(
        np.vstack(
            [
                generate_vectors_at_cosine(rng, centres, 0.998),
                rng.standard_normal((2_500, 48)),
            ]
        )
    )
    ball_sizes = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(assignments_df, part_rows):
        ball_sizes.extend(
            collect_sorted_rows(
                assignments_df.filter("ball < 0").groupBy("ball").count(), "count"
            )
        )
        return original_tiles(assignments_df, part_rows)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    groups_df = embedding_groups(
        embeddings(spark, vectors), search=SearchConfig(leaf_rows=16, sample_rows=96)
    )
    assert collect_sorted_rows(groups_df) == reference_groups(vectors)
    assert ball_sizes == [(size,) for size in sorted(sizes)]


def test_recall_is_measured_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = normalize_vectors(rng.standard_normal((1_600, 64)))
    input_df = embeddings(
        spark, np.vstack([centres, generate_vectors_at_cosine(rng, centres, 0.901)])
    )
    groups_df = embedding_groups(input_df, search=SearchConfig(recall=0.5))
    total_links = sum(
        n_links for (n_links,) in collect_sorted_rows(groups_df, "n_links")
    )
    assert 1_600 < total_links < 3_000
    assert collect_sorted_rows(link_recall(input_df, groups_df, probes=4_000)) == [
        (3_200, 3_200, total_links, total_links / 3_200)
    ]
    estimate = link_recall(input_df, groups_df, probes=500).first()
    assert estimate.probes == 500 and estimate.recall == pytest.approx(
        total_links / 3_200, abs=0.06
    )


def test_recall_handles_edge_case_rows_and_empty_input(spark):
    vectors = [
        [3.0, 1.0],
        [3.0, 1.0],
        [6.0, 2.0],
        [3.0, 1.1],
        None,
        [NAN, 1.0],
        [1.0],
        [1.0] * 50_000,
    ]
    input_df = with_conflicting_columns(
        embeddings(spark, vectors, [1, 1, 2, None, 3, 4, 5, 6]),
        "close",
        "links",
        "count",
    )
    assert collect_sorted_rows(link_recall(input_df, embedding_groups(input_df))) == [
        (2, 3, 3, 1.0)
    ]
    empty_df = embeddings(spark, [])
    assert collect_sorted_rows(link_recall(empty_df, embedding_groups(empty_df))) == [
        (0, 0, 0, None)
    ]


def test_handles_edge_case_rows(spark):
    high_dim_vector = [1.0] * 50_000
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [INFINITY, 1.0],
        [INFINITY, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [3.0, 1.0, 0.0]),
            (10, [3.0, 1.0, 0.0]),
            (11, [3.0, 0.0, 1.0]),
            (12, [3.0, 1.0, 0.0, 0.0]),
        ],
        *[
            (20, [1e300, 1e300]),
            (21, [1e-300, 1e-300]),
            (None, [2.0, 2.0]),
            (22, [-1.0, -1.0]),
        ],
        *[(30, high_dim_vector), (31, [2.0, *high_dim_vector[1:]])],
    ]
    ids, vectors = zip(*rows)
    input_df = with_conflicting_columns(
        embeddings(spark, vectors, ids), "node", "digest", "kept", "cell"
    )
    assert collect_sorted_rows(embedding_groups(input_df)) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(10, 2, 10, True), (10, 2, 10, True), (11, 2, 10, False), (12, 0, 12, True)],
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 0, 22, True)],
        *[(30, 1, 30, True), (31, 1, 30, False)],
    ]


def test_accepts_empty_input_and_rejects_out_of_range_threshold(spark):
    assert embedding_groups(embeddings(spark, [])).count() == 0
    with pytest.raises(ValueError, match="cosine"):
        embedding_groups(embeddings(spark, []), 1.5)


def test_query_matches_sql_definition(spark, sample_dir, tmp_path):
    input_df = read_table(spark, sample_dir, "embeddings").select("vec_id", "embedding")
    # The sample data has no near-duplicates, so add synthetic ones.
    perturbed = transform("embedding", lambda x: (x + 0.01).cast("float"))
    near_duplicates_df = input_df.filter("vec_id % 9 = 0").select(
        -1 - col("vec_id"), perturbed
    )
    input_df.union(near_duplicates_df).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_same_rows(
        embedding_components(spark, str(tmp_path)),
        run_sql_definition(str(tmp_path), "cosine_components"),
    )

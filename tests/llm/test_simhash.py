"""Tests for SimHash and the Gray-order index, checked against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from xxhash import xxh64_intdigest

from callweave.llm.gray_index import GrayIndex, gray_rank
from callweave.llm.queries import read_table, simhash_components
from callweave.llm.simhash import (
    _assign_cells,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.sum(hashes >> np.uint64(bit) & np.uint64(1)) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    """Label each fingerprint with the smallest index in its connected component."""
    fingerprints, labels = np.array(fingerprints, np.uint64), np.arange(
        len(fingerprints)
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_random_walk_fingerprints(seed, count):
    """Generate chains and clusters of fingerprints, with many pairs just above and below the Hamming threshold."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            rng.choice(fingerprints[-20:]) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return fingerprints


def test_gray_rank_inverts_the_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize("max_distance", [0, 4, 6])
def test_index_finds_connected_components_per_cell(max_distance):
    cells = np.repeat([1, 2, 3], [700, 1, 299])
    index = GrayIndex(
        cells,
        np.array(generate_random_walk_fingerprints(max_distance, 1_000), np.uint64),
    )
    expected = [
        start + root
        for start, end in ((0, 700), (700, 701), (701, 1_000))
        for root in reference_connected_components(
            index.fingerprints[start:end], max_distance
        )
    ]
    assert index.components(max_distance).tolist() == expected


@pytest.mark.parametrize("varying_bits", [64, 16])
def test_index_visits_far_fewer_nodes_than_total_pairs(varying_bits):
    fingerprints = np.random.default_rng(1).integers(
        0, 2**varying_bits, 20_000, np.uint64
    )
    index = GrayIndex(np.zeros(len(fingerprints), int), fingerprints)
    index.components(4)
    assert index.nodes_visited < len(fingerprints) ** 2 / 2 / 4


@pytest.mark.parametrize("cell_size", [50_000, 7])
def test_groups_are_exact_with_skewed_keys(spark, as_if_large, cell_size):
    fingerprints = generate_random_walk_fingerprints(3, 400) + [
        random.Random(seed).getrandbits(24) for seed in range(200)
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(signed_fingerprints)
    )
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, 4, cell_size), "doc_id", "component_id"
    )
    assert actual == list(enumerate(reference_connected_components(fingerprints)))


@pytest.mark.parametrize("max_distance", [1, 4])
def test_repeated_cell_splits_preserve_connectivity(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [*range(20), *range(58, 64)] if max_distance > 1 else range(50, 64)
    fingerprints = [
        sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(2_000)
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(signed_fingerprints)
    )
    expected = reference_connected_components(fingerprints, max_distance)
    assert 100 < len(set(expected)) < 1_900
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, max_distance, 12), "doc_id", "component_id"
    )
    assert actual == list(enumerate(expected))


def test_hot_key_is_split_with_bounded_row_replication(spark):
    fingerprints_df = spark.range(30_000).select(
        shiftrightunsigned(xxhash64("id"), 22).alias("fingerprint")
    )
    cell_sizes_df = _assign_cells(fingerprints_df, 4, 300).groupBy("cell").count()
    total_rows, max_cell_size = cell_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows <= 20 * 30_000 and max_cell_size <= 300


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    texts = [
        None,
        "",
        " \x0b\n",
        "One",
        "one  TWO\tthree",
        "ÄÖ x\xa0y z w",
        "a b c d " * 50,
        long_text,
        f"{long_text} x",
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "ONE"), (None, "no id")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(
            rows, fingerprints, reference_connected_components(fingerprints)
        )
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "identity", "row"
    )
    actual = [
        (doc_id, signed_fingerprint % 2**64, component_id)
        for doc_id, signed_fingerprint, component_id in collect_sorted_rows(
            near_duplicate_groups(docs_df)
        )
    ]
    assert sort_rows(actual) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (doc_id, "extra") for doc_id in (None, 0, 3, 4, 5, 6, 7)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = [
        rows[root][0] for root in reference_connected_components(fingerprints)
    ]
    expected = [
        (row[0], f"{fingerprint:016x}", component_id)
        for row, fingerprint, component_id in zip(rows, fingerprints, component_ids)
    ]
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == expected

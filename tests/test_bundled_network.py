"""Message passing over bundled edges matches the unbundled result while shuffling far fewer rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callweave.learning.embeddings import embed_nodes
from callweave.operators.connectivity import symmetrize_edges
from callweave.operators.propagation import BundledNetwork, Network
from tests.support import collect_sorted_rows, collect_plan_metrics


@pytest.fixture
def edges(spark):
    """Return edges for five companies, each with twenty calls attended by the same twenty people."""
    endpoint_exprs = "-1 - id DIV 20 AS src", "id DIV 400 * 20 + id % 20 AS dst"
    return spark.range(2_000).selectExpr(
        *endpoint_exprs, "if(id % 7 = 0, NULL, id DIV 400) AS bundle"
    )


@pytest.mark.parametrize("arcs_per_slice", [10, 10_000])
def test_values_are_shuffled_per_bundle(
    edges, as_if_large, configure, monkeypatch, arcs_per_slice
):
    configure({"spark.sql.shuffle.partitions": "16"})
    monkeypatch.setattr("callweave.operators.propagation._MIN_ARCS_PER_TASK", 1)
    results, shuffled_row_counts = [], []
    for network_cls in (Network, BundledNetwork):
        network = network_cls(symmetrize_edges(edges, "bundle"), arcs_per_slice)
        messages_df = network.send(network.nodes.withColumnRenamed("key", "value"))
        sums_df = messages_df.groupBy("node", "degree").agg(
            F.sum("value").alias("value")
        )
        shuffled_row_counts.append(collect_plan_metrics(sums_df)["shuffled"])
        results.append(collect_sorted_rows(network.finish(sums_df)))
    assert results[0] == results[1] and len(results[0]) == 200
    assert shuffled_row_counts[1] < shuffled_row_counts[0] / 2


def test_embeddings_match_reference_regardless_of_bundling(spark, edges):
    edges, nodes = edges.filter("xxhash64(src, dst) % 5 = 0"), spark.range(-100, 101)
    sign_exprs = (f"sign(xxhash64(id, 'x{axis}')) / 2 AS x{axis}" for axis in range(4))
    expected = np.array(collect_sorted_rows(nodes.selectExpr("id", *sign_exprs)))[:, 1:]
    adjacency = np.zeros((201, 201))
    for src, dst in collect_sorted_rows(edges, "src", "dst"):
        adjacency[src + 100, dst + 100] = adjacency[dst + 100, src + 100] = 1

    def l2_normalize(vectors):
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    for _ in range(2):
        expected = l2_normalize(
            expected
            + adjacency @ expected / np.sqrt(adjacency.sum(axis=1, keepdims=True) + 1)
        )
    vectors = np.array(
        [vector for _, vector in collect_sorted_rows(embed_nodes(nodes, edges, 4, 2))]
    )
    assert vectors == pytest.approx(
        l2_normalize(expected - expected.sum(axis=0) / 202), abs=1e-6
    )

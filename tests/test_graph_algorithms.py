"""Tests comparing graph algorithms with pure Python reference implementations on adversarial graphs."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from callweave.operators.connectivity import (
    bipartite_core,
    group_by_shared_tags,
    hop_distances,
)
from callweave.operators.propagation import Network, pagerank
from callweave.operators.triangles import count_triangles
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def edges():
    """Return edges forming a hub, a random subgraph around it, an attached path and a disconnected pair."""
    random_edges = random.Random(3).sample(list(combinations(range(1, 50), 2)), 90)
    return [
        *((0, spoke) for spoke in range(1, 40)),
        *random_edges,
        *pairwise(range(49, 53)),
        (-5, -4),
    ]


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def compute_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_span_long_chains(spark, edges):
    chain = random.Random(4).sample(range(100, 10**15), 1_000)
    all_edges = [*edges, *pairwise(chain)]
    node_tags = [(node, tag) for tag, edge in enumerate(all_edges) for node in edge]
    node_tags += [(70, -1), *((node, -2) for node in range(80, 90))]
    adjacency = build_adjacency_list(
        [*all_edges, *pairwise(range(80, 90)), (70, 70), (71, 71)]
    )
    expected = {}
    for node in sorted(adjacency):
        if node not in expected:
            component = compute_distances(node, adjacency)
            expected.update(dict.fromkeys(component, (node, len(component))))
    nodes_df = make_df(spark, "id bigint", [(node,) for node in adjacency])
    components_df = group_by_shared_tags(
        nodes_df, make_df(spark, "id bigint, tag int", node_tags)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, *component) for node, component in expected.items()
    )


def test_nodes_without_shared_tags_form_singleton_components(spark):
    node_tags_df = make_df(spark, "id bigint, tag int", [(1, 1), (2, 2)])
    assert collect_sorted_rows(
        group_by_shared_tags(node_tags_df.select("id"), node_tags_df)
    ) == [(1, 1, 1), (2, 2, 1)]


def test_hop_distances(spark, edges, monkeypatch):
    monkeypatch.setattr("callweave.operators.connectivity._LEVELS_PER_UNION", 3)
    distances_df = hop_distances(
        make_df(spark, SCHEMA, edges), make_df(spark, "id bigint", [(52,)])
    )
    assert collect_sorted_rows(distances_df) == sorted(
        compute_distances(52, build_adjacency_list(edges)).items()
    )


def test_bipartite_core_prunes_until_convergence(spark):
    core_edges = [(left, right) for left in (0, 1) for right in (0, 1)]
    path_edges = [
        edge
        for step in range(1, 7)
        for edge in ((step, step + 1), (step + 1, step + 1))
    ]
    edges_df = make_df(spark, SCHEMA, core_edges + path_edges)
    assert (
        collect_sorted_rows(bipartite_core(edges_df, {"src": 2, "dst": 2}))
        == core_edges
    )
    assert collect_sorted_rows(bipartite_core(edges_df, {"src": 3, "dst": 2})) == []


def test_count_triangles(spark, edges):
    adjacency = build_adjacency_list(edges)
    expected = [
        (
            node,
            len(neighbours),
            sum(b in adjacency[a] for a, b in combinations(neighbours, 2)),
        )
        for node, neighbours in adjacency.items()
    ]
    assert collect_sorted_rows(
        count_triangles(make_df(spark, SCHEMA, edges))
    ) == sorted(expected)


def test_pagerank_with_hub_split_across_slices(spark, edges):
    adjacency = build_adjacency_list(edges)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(11):
        scores = {
            node: 0.2 / len(scores)
            + 0.8
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    network = Network.of_edges(make_df(spark, SCHEMA, edges), arcs_per_slice=4)
    assert dict(collect_sorted_rows(pagerank(network, 11, 0.8))) == pytest.approx(
        scores, rel=1e-12
    )

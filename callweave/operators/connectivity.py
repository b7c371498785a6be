"""Graph algorithms that iterate to convergence: connected components, hop distances and bipartite cores.

Each iteration is checkpointed, so query plans stay short and losing an executor costs at most one
iteration. None of the loops has an iteration limit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from callweave.operators.joins import SMALL_SALT_BUCKETS, look_up, salted_join
from callweave.storage.scratch import Measured, materialize

# Breadth-first search materializes its completed levels at this interval to keep the union plan small.
_LEVELS_PER_UNION = 64


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected ``(src, dst)`` edge into two arcs in a single scan, keeping ``extra_cols``."""
    forward = struct("src", "dst")
    reverse = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(forward, reverse)), *extra_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative of its ``component``.

    Each iteration contracts every node into a neighbour chosen by a freshly seeded hash, so the
    graph is expected to shrink by a constant factor regardless of its shape. The number of
    iterations is logarithmic in the length of a chain.
    """
    state = Measured(_simplify_edges(edges))
    leader_mappings = []
    while state.count:
        leaders = materialize(_choose_leaders(state.rows, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        with_src_leader = look_up(
            state.rows, "src", leaders.toDF("node", "src_leader"), spread_by="dst"
        )
        with_leaders = look_up(
            with_src_leader, "dst", leaders.toDF("node", "dst_leader"), spread_by="src"
        )
        state = state.advance(
            _simplify_edges(with_leaders.select("src_leader", "dst_leader"))
        )

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = look_up(
            earlier, "leader", later.toDF("leader", "final"), "left", spread_by="node"
        )
        return joined.select("node", coalesce("final", "leader").alias("leader"))

    return reduce(compose_mappings, reversed(leader_mappings or [state.rows])).toDF(
        "node", "component"
    )


def group_by_shared_tags(nodes: DataFrame, node_tags: DataFrame) -> DataFrame:
    """Group nodes that are transitively connected by shared tags.

    ``nodes`` has one column of distinct ids. ``node_tags`` has a node in its first column, a tag in
    the others, and no duplicate rows. Returns each ``node`` with ``group_id``, the lowest node in
    its group, and ``group_size``. Nodes sharing a tag are linked to the lowest one, not pairwise.
    """
    tag_cols = node_tags.columns[1:]
    node_tags = node_tags.toDF("node", *tag_cols)
    hubs = node_tags.groupBy(*tag_cols).agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    edges = salted_join(
        node_tags,
        hubs.filter(col("nodes") > 1),
        tag_cols,
        spread_by=["node"],
        salts=SMALL_SALT_BUCKETS,
    )
    components = materialize(connected_components(edges.select("node", "hub")))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = look_up(components, "component", groups, spread_by="node")
    return (
        nodes.toDF("node")
        .join(members, "node", "left")
        .select(
            "node",
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` over undirected edges, with its distance in ``hops``.

    In a breadth-first search, the frontier's neighbours are in the previous, current or next level,
    so each iteration anti-joins against two levels instead of all visited nodes.
    """
    arcs = materialize(symmetrize_edges(edges))
    frontier = Measured(sources.toDF("node").distinct())
    recent_nodes, hops = frontier.rows, 0
    levels = [frontier.rows.withColumn("hops", lit(hops))]
    while frontier.count:
        outgoing_arcs = look_up(
            arcs, "src", frontier.rows, "left_semi", spread_by="dst"
        )
        neighbours = outgoing_arcs.select(col("dst").alias("node")).distinct()
        next_frontier = Measured(neighbours.join(recent_nodes, "node", "left_anti"))
        recent_nodes = frontier.rows.union(next_frontier.rows)
        frontier = next_frontier
        hops = hops + 1
        levels.append(frontier.rows.withColumn("hops", lit(hops)))
        if len(levels) == _LEVELS_PER_UNION:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the edges of the largest subgraph in which every node meets its side's minimum degree.

    ``edges`` has two columns and no duplicate rows, and ``min_degrees`` has an entry for each column.
    Removing one node can push others below their minimum, so pruning repeats until convergence.
    """
    state = Measured(edges)
    while True:
        remaining_edges = state.rows
        for side, other_side in zip(edges.columns, reversed(edges.columns)):
            low_degree_nodes = (
                remaining_edges.groupBy(side)
                .count()
                .filter(col("count") < min_degrees[side])
            )
            remaining_edges = salted_join(
                remaining_edges,
                low_degree_nodes.select(side),
                [side],
                "left_anti",
                spread_by=[other_side],
            )
        previous_count = state.count
        state = state.advance(remaining_edges.select(edges.columns))
        if state.count in (previous_count, 0):
            return state.rows


def _simplify_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(col, edges.columns)
    endpoints = least(src, dst).alias("src"), greatest(src, dst).alias("dst")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or to that neighbour's own choice, whichever hashes lower.

    Looking two hops ahead merges nodes that choose each other and contracts a star in one iteration.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_neighbours = (
        symmetrize_edges(edges).groupBy("src").agg(min_by("dst", hash_node("dst")))
    )
    first_hop = min_neighbours.toDF("node", "first")
    second_hop = min_neighbours.toDF("first", "second")
    two_hop_paths = look_up(first_hop, "first", second_hop, spread_by="node")
    leader = when(hash_node("first") < hash_node("second"), col("first")).otherwise(
        col("second")
    )
    return two_hop_paths.select("node", leader.alias("leader"))

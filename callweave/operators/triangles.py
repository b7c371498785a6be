"""Triangle counting without enumerating each node's neighbour pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    count,
    explode,
    greatest,
    least,
    struct,
)

from callweave.operators.joins import look_up
from callweave.storage.scratch import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a simple undirected graph with its ``degree`` and ``triangles``.

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * edge count) and keeps it especially low for hubs, so the adjacency lists fit in memory.
    Each triangle is found exactly once by intersecting the adjacency lists of an edge's endpoints.
    """
    edges = materialize(edges.toDF("a", "b"))
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    degrees = materialize(endpoints.groupBy("node").agg(count("*").alias("degree")))
    ranks = degrees.select("node", struct("degree", "node"))
    ranked_edges = look_up(edges, "a", ranks.toDF("a", "rank_a"), spread_by="b")
    ranked_edges = look_up(ranked_edges, "b", ranks.toDF("b", "rank_b"), spread_by="a")
    low, high = (func("rank_a", "rank_b")["node"] for func in (least, greatest))
    adjacency = materialize(
        ranked_edges.groupBy(low.alias("low")).agg(collect_list(high).alias("of_low"))
    )
    directed_edges = adjacency.withColumn("high", explode("of_low"))
    triangles = look_up(
        directed_edges, "high", adjacency.toDF("high", "of_high"), spread_by="low"
    ).select(
        "low", "high", explode(array_intersect("of_low", "of_high")).alias("third")
    )
    triangle_nodes = triangles.select(
        explode(array("low", "high", "third")).alias("node")
    )
    triangle_counts = triangle_nodes.groupBy("node").agg(count("*").alias("triangles"))
    return degrees.join(triangle_counts, "node", "left").fillna({"triangles": 0})

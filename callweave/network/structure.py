"""Graph structure metrics: degree distribution, centrality and hop distance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from callweave.archive import open_archive
from callweave.operators.connectivity import hop_distances
from callweave.operators.joins import salted_join
from callweave.operators.propagation import Network, pagerank
from callweave.operators.stacking import union_with_label
from callweave.plans.graph import EDGES, Graph, get_endpoint_labels, node_keys
from callweave.sources.schemas import OPERATOR


def attendance(graph: Graph) -> DataFrame:
    """Return the edges from participants (``src``) to calls (``dst``), excluding operators.

    An operator hosts nearly every call and would be a supernode connecting the whole graph.
    """
    operators = node_keys(
        graph["Participant"].filter(col("description") == OPERATOR), "src"
    )
    return salted_join(
        graph["PARTICIPATED_IN"], operators, ["src"], "left_anti", spread_by=["dst"]
    )


def call_network(graph: Graph) -> DataFrame:
    """Return the edges from companies and speakers to calls, with ``(label, node_id)`` endpoints."""

    def label_endpoints(kind: str, edges: DataFrame) -> DataFrame:
        return edges.select(
            *(
                _node_struct(label, side).alias(side)
                for side, label in get_endpoint_labels(kind).items()
            )
        )

    return label_endpoints("ARRANGED", graph["ARRANGED"]).union(
        label_endpoints("PARTICIPATED_IN", attendance(graph))
    )


def network_nodes(graph: Graph) -> DataFrame:
    """Return every company, call and speaker as a ``(label, node_id)`` struct in the ``node`` column."""
    keys = {
        label: node_keys(graph[label], "node_id")
        for label in ("Company", "ECC", "Participant")
    }
    return union_with_label(keys, "label").select(
        struct("label", "node_id").alias("node")
    )


def graph_degree_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nodes by degree, for each endpoint of each edge type.

    This reveals isolated nodes and the hubs that slow down a graph database.
    """
    graph = open_archive(spark, source_dir).graph

    def compute_degrees(kind: str, side: str, label: str) -> DataFrame:
        nodes = node_keys(graph[label], side).withColumn("edges", lit(0))
        endpoints = nodes.union(graph[kind].select(side, lit(1)))
        return (
            endpoints.groupBy(side).agg(F.sum("edges").alias("degree")).select("degree")
        )

    degrees_by_kind = {
        kind: union_with_label(
            {
                side: compute_degrees(kind, side, label)
                for side, label in get_endpoint_labels(kind).items()
            },
            "side",
        )
        for kind in EDGES
    }
    return (
        union_with_label(degrees_by_kind)
        .groupBy("kind", "side", "degree")
        .agg(count("*").alias("nodes"))
    )


def graph_pagerank(
    spark: SparkSession, source_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank companies, calls and speakers by centrality, using undirected PageRank."""
    network = Network.of_edges(call_network(open_archive(spark, source_dir).graph))
    return pagerank(network, iterations, damping).select("key.*", "score")


def company_hop_distance(
    spark: SparkSession, source_dir: str, *, companyid: int | None = None
) -> DataFrame:
    """Return the hop distance to every node reachable from a company through calls and speakers.

    Without a ``companyid``, the search starts at the company that has arranged the most calls.
    """
    graph = open_archive(spark, source_dir).graph
    arranged = graph["ARRANGED"]
    if companyid is not None:
        arranged = arranged.filter(col("src") == companyid)
    top_company = arranged.groupBy("src").count().orderBy(desc("count"), "src").limit(1)
    start_node = top_company.select(_node_struct("Company", "src"))
    return hop_distances(call_network(graph), start_node).select("node.*", "hops")


def _node_struct(label: str, key: str) -> Column:
    return struct(lit(label).alias("label"), col(key).alias("node_id"))

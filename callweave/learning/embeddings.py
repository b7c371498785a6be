"""Node embeddings computed by iterative random projection (Chen et al., 2019).

Each node is initialized with a random vector and repeatedly aggregates its neighbours' vectors, so
nodes with overlapping neighbourhoods get similar embeddings. Unlike random-walk methods, this
never holds all nodes on a single machine: each iteration is one join and one aggregation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, sqrt, when, xxhash64

from callweave.archive import open_archive
from callweave.network.structure import call_network, network_nodes
from callweave.operators.connectivity import symmetrize_edges
from callweave.operators.joins import look_up
from callweave.operators.propagation import BundledNetwork, repeat
from callweave.plans.graph import Graph
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse


def graph_node_embeddings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    dimensions: int = 32,
    iterations: int = 4,
) -> DataFrame:
    """Compute and store an embedding for every company, call and speaker.

    Embeddings are L2-normalized, so the dot product is the cosine similarity; a high score between a
    speaker and a call predicts a link. Call operators and isolated nodes have no close neighbours.
    """
    graph = open_archive(spark, source_dir).graph
    embeddings = embed_nodes(
        network_nodes(graph), _bundle_edges_by_company(graph), dimensions, iterations
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.publish(
        "research/node_embeddings", embeddings.select("key.*", "embedding")
    )


def embed_nodes(
    nodes: DataFrame, edges: DataFrame, dimensions: int, iterations: int
) -> DataFrame:
    """Return a unit-length ``embedding`` per ``key``, given single-column ``nodes`` and undirected ``edges``.

    Edges with many nodes in common can share a ``bundle``, which reduces shuffling without affecting the result.
    """
    if "bundle" not in edges.columns:
        edges = edges.withColumn("bundle", xxhash64("dst"))
    directed_edges = symmetrize_edges(edges, "bundle").withColumn("is_loop", lit(False))
    self_loops = nodes.toDF("src").select(
        "src", col("src").alias("dst"), lit(True).alias("is_loop")
    )
    network = BundledNetwork(
        materialize(directed_edges.unionByName(self_loops, allowMissingColumns=True))
    )
    vector_columns = [f"x{axis}" for axis in range(dimensions)]

    def l2_normalize(df: DataFrame) -> DataFrame:
        norm_expr = (
            f"greatest(sqrt({' + '.join(f'{x} * {x}' for x in vector_columns)}), 1e-12)"
        )
        with_norm = df.withColumn("length", expr(norm_expr))
        return with_norm.selectExpr(
            *df.drop(*vector_columns).columns,
            *(f"{x} / length AS {x}" for x in vector_columns),
        )

    def propagate(state: DataFrame) -> DataFrame:
        # With this scaling, uncorrelated neighbours together weigh as much as the node itself; correlated ones more.
        edge_weight = when(col("is_loop"), 1.0).otherwise(1 / sqrt("degree"))
        messages_by_node = (
            network.send(state).withColumn("pull", edge_weight).groupBy("node")
        )
        weighted_sums = (expr(f"sum({x} * pull) AS {x}") for x in vector_columns)
        return l2_normalize(
            messages_by_node.agg(F.max("degree").alias("degree"), *weighted_sums)
        )

    initial_state = network.nodes.selectExpr(
        "node",
        "degree",
        *(
            f"sign(xxhash64(key, '{x}')) / sqrt({dimensions}) AS {x}"
            for x in vector_columns
        ),
    )
    smoothed = network.finish(repeat(propagate, initial_state, iterations))
    # High-degree nodes bias all vectors in one direction; mean-centring removes that shared component.
    mean = smoothed.selectExpr(
        *(f"coalesce(sum({x}), 0) / (count(*) + 1) AS {x}" for x in vector_columns)
    ).first()
    centred = smoothed.withColumns({x: col(x) - mean[x] for x in vector_columns})
    embedding = array(*vector_columns).cast("array<float>").alias("embedding")
    return l2_normalize(centred).select("key", embedding)


def _bundle_edges_by_company(graph: Graph) -> DataFrame:
    """Return the call network with one ``bundle`` per company, since its calls share most speakers."""
    call_bundles = graph["ARRANGED"].groupBy("dst").agg(F.min("src").alias("bundle"))
    edges = call_network(graph).withColumn("call", col("dst.node_id"))
    return look_up(edges, "call", call_bundles, "left", spread_by="src").drop("call")

"""Extract the subgraph required for a study."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from callweave.loaders.graph import ensure_master_graph
from callweave.loaders.run import Run
from callweave.loaders.transcripts import ensure_transcript_graph
from callweave.operators.joins import look_up
from callweave.plans.graph import (
    EDGES,
    KINDS,
    NODES,
    Graph,
    get_endpoint_labels,
    flatten,
    get_key_columns,
)
from callweave.session import map_concurrently
from callweave.storage.scratch import materialize


def extract_study_graph(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    country: str | None = None,
    first_year: int = 2020,
    last_year: int = 2022,
    study: str = "latest",
) -> DataFrame:
    """Extract a self-contained subgraph for the calls of one country's companies within a year range.

    ``country`` defaults to the country with the most companies. The graph is loaded first if missing from
    the warehouse, and is otherwise left unchanged. The subgraph is written to ``studies/<study>``. Returns
    its nodes and edges as read back from storage, each node with ``cut_edges``, its excluded edge count.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    ensure_master_graph(run)
    ensure_transcript_graph(run)
    graph = run.warehouse.graph()

    def publish_tables(tables: Graph) -> Graph:
        published = map_concurrently(
            spark,
            lambda kind: run.warehouse.publish(f"studies/{study}/{kind}", tables[kind]),
            tables,
        )
        return dict(zip(tables, published))

    calls = materialize(_select_study_calls(graph, country, first_year, last_year))
    edges = publish_tables(
        {
            kind: _filter_edges_by_destination(graph[kind], calls)
            for kind in EDGES
            if EDGES[kind].dst == "ECC"
        }
    )
    companies = edges["ARRANGED"].select("src").distinct()
    edges |= publish_tables(
        {
            kind: graph[kind].join(companies, "src", "left_semi")
            for kind in EDGES
            if kind not in edges
        }
    )
    subgraph = edges | publish_tables(
        {label: _get_incident_nodes(graph, edges, label) for label in NODES}
    )
    flattened = flatten({kind: subgraph[kind] for kind in KINDS}, "string")
    return flattened.select(*flattened.drop("cut_edges").columns, "cut_edges")


def _select_study_calls(
    graph: Graph, country: str | None, first_year: int, last_year: int
) -> DataFrame:
    country_edges = graph["IN_COUNTRY"]
    candidate_edges = (
        country_edges
        if country is None
        else country_edges.filter(col("dst") == country)
    )
    selected_country = (
        candidate_edges.groupBy("dst")
        .count()
        .orderBy(desc("count"), "dst")
        .limit(1)
        .select("dst")
    )
    companies = _filter_edges_by_destination(country_edges, selected_country).select(
        "src"
    )
    arranged_edges = look_up(
        graph["ARRANGED"], "src", companies, "left_semi", spread_by="dst"
    )
    calls_in_period = (
        graph["ECC"]
        .filter(col("year").between(first_year, last_year))
        .select("keydevid")
    )
    return calls_in_period.toDF("dst").join(arranged_edges, "dst", "left_semi")


def _filter_edges_by_destination(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return look_up(edges, "dst", nodes, "left_semi", spread_by="src").select(
        "src", "dst"
    )


def _get_incident_nodes(graph: Graph, subgraph_edges: Graph, label: str) -> DataFrame:
    """Return the ``label`` nodes incident to a subgraph edge, each with its excluded edge count."""
    (key,) = get_key_columns(label)

    def compute_degrees(edges: Graph, output_column: str) -> DataFrame:
        endpoints = (
            edges[kind].select(column)
            for kind in EDGES
            for column, endpoint_label in get_endpoint_labels(kind).items()
            if endpoint_label == label
        )
        return (
            reduce(DataFrame.union, endpoints)
            .toDF(key)
            .groupBy(key)
            .agg(count("*").alias(output_column))
        )

    degrees = compute_degrees(subgraph_edges, "kept").join(
        compute_degrees(graph, "stored"), key
    )
    return graph[label].join(
        degrees.select(key, (col("stored") - col("kept")).alias("cut_edges")), key
    )

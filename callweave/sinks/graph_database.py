"""Publish the graph to a Cypher database.

Spark serializes the graph into an *outbox* of size-limited batches, which the executors send. Every
write is a ``MERGE`` on a unique key, so publishing is idempotent across both task retries and
full reruns.
"""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
)

from callweave.operators.joins import hash_bucket
from callweave.operators.stacking import row_counts, union_with_label
from callweave.plans.graph import (
    EDGES,
    KINDS,
    NODES,
    Graph,
    get_endpoint_labels,
    get_key_columns,
)

BatchSender = Callable[[str, list[dict]], None]
"""Runs one Cypher query in one transaction, with the given list as ``$batch``."""

ConnectionFactory = Callable[[], AbstractContextManager[BatchSender]]
"""Opens a connection. It is called on the executors, so it must be picklable."""

_BATCHES_PER_BUCKET = 8
# Column-to-property mapping for properties that are keywords and so would be awkward column names.
_PROPERTY_NAMES = {"statement_order": "`order`"}


def build_constraint_query(label: str) -> str:
    """Return the Cypher query that creates a uniqueness constraint, and so an index, on a label's key."""
    return (
        f"CREATE CONSTRAINT unique_{label.lower()} IF NOT EXISTS "
        f"FOR (node:{label}) REQUIRE node.{NODES[label].key} IS UNIQUE"
    )


def build_merge_query(kind: str) -> str:
    """Return the Cypher query that upserts one batch of nodes or edges."""
    clauses = ["UNWIND $batch AS item"]
    if kind in NODES:
        key, _, properties = NODES[kind]
        clauses.append(f"MERGE (node:{kind} {{{key}: item.{key}}})")
        for name, data_type in properties.items():
            value = (
                f"datetime(item.{name})" if data_type == "timestamp" else f"item.{name}"
            )
            clauses.append(f"SET node.{_PROPERTY_NAMES.get(name, name)} = {value}")
    else:
        for endpoint, label in get_endpoint_labels(kind).items():
            clauses.append(
                f"MATCH ({endpoint}:{label} {{{NODES[label].key}: item.{endpoint}}})"
            )
        clauses.append(f"MERGE (src)-[:{kind}]->(dst)")
    return " ".join(clauses)


def build_outbox(graph: Graph, batch_size: int) -> DataFrame:
    """Return one row per batch: its ``kind``, number of ``records`` and JSON ``payload``.

    Keys are hashed into buckets (``lane``) of a few batches each, so that each sort is limited to
    one bucket and batching is deterministic.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    counts_by_kind = dict(row_counts(graph, "rows").collect())
    items_by_kind = {}
    for kind, df in graph.items():
        num_buckets = max(
            1, math.ceil(counts_by_kind[kind] / (batch_size * _BATCHES_PER_BUCKET))
        )
        item_json = to_json(
            struct(*df.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        items_by_kind[kind] = df.select(
            hash_bucket(get_key_columns(kind), lit(num_buckets)).alias("lane"),
            item_json.alias("item"),
        )
    row_index = (
        row_number().over(Window.partitionBy("kind", "lane").orderBy("item")) - 1
    )
    joined_items = array_join(sort_array(collect_list("item")), ",")
    return (
        union_with_label(items_by_kind)
        .withColumn("batch_no", floor(row_index / batch_size).cast("int"))
        .groupBy("kind", "lane", "batch_no")
        .agg(
            count("*").alias("records"),
            concat(lit("["), joined_items, lit("]")).alias("payload"),
        )
    )


def send_outbox(
    outbox: DataFrame, connect: ConnectionFactory, max_connections: int
) -> None:
    """Send the constraints, then all nodes, then all edges, with at most ``max_connections`` open at once."""
    with connect() as send:
        for label in NODES:
            send(build_constraint_query(label), [])
    merge_queries = {kind: build_merge_query(kind) for kind in KINDS}

    def send_batches(batches: Iterator[Row]) -> None:
        with connect() as send:
            for batch in batches:
                send(merge_queries[batch.kind], json.loads(batch.payload))

    for kinds in (NODES, EDGES):
        pending_batches = outbox.filter(col("kind").isin(*kinds)).select(
            "kind", "payload"
        )
        pending_batches.repartition(max_connections).foreachPartition(send_batches)


def make_bolt_connection_factory(
    uri: str, user: str, password: str
) -> ConnectionFactory:
    """Return a Neo4j connection factory. It requires the ``neo4j`` package on every executor."""

    @contextmanager
    def connect() -> Iterator[BatchSender]:
        try:
            from neo4j import GraphDatabase
        except ImportError as exc:
            raise RuntimeError("publishing to Neo4j needs the neo4j package") from exc
        with GraphDatabase.driver(uri, auth=(user, password)) as client:
            # execute_query retries on deadlocks, which concurrent writes to the same hub node can cause.
            yield lambda query, batch: client.execute_query(query, batch=batch)

    return connect

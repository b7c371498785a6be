"""Write nodes and edges to the stored graph.

*Merge* operations are idempotent: nodes are upserted (last write wins), edges are deduplicated, and
nothing is deleted. *Create* operations are append-only and intended for the initial load.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from callweave.errors import ConstraintError
from callweave.functions.conditions import total
from callweave.loaders.masters import (
    get_or_build_call_master,
    get_or_build_company_master,
)
from callweave.loaders.run import Run
from callweave.operators.bitmaps import can_use_bitmaps, bitmap_semi_join
from callweave.operators.joins import look_up, repartition_if_needed
from callweave.operators.keys import find_duplicate_keys, require_unique
from callweave.operators.stacking import union_with_label
from callweave.plans.graph import (
    LINKS,
    MASTER_KINDS,
    NODES,
    Graph,
    get_endpoint_labels,
    get_key_columns,
    master_edges,
    master_nodes,
    node_keys,
)
from callweave.session import map_concurrently, run_concurrently
from callweave.storage import files
from callweave.storage.scratch import Measured, materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse


def merge_nodes(warehouse: Warehouse, nodes: Graph, buckets: int | None = None) -> None:
    """Upsert nodes, which must be unique by key. All properties are overwritten, so a null clears the old value.

    Only new or changed nodes are written, so rerunning a load adds no merge-on-read overhead.
    ``buckets`` optionally sets the bucket count of a new Statement table.
    """

    def merge(label: str) -> None:
        table = warehouse.graph_table(label, buckets)
        table.upsert(find_changed_nodes(table, nodes[label]))

    map_concurrently(warehouse.spark, merge, nodes)


def find_changed_nodes(table: Table, nodes: DataFrame) -> DataFrame:
    """Return the ``nodes`` that are missing from the table or whose properties have changed."""
    if not table.exists():
        return nodes
    return diff_nodes(nodes, table.candidates(nodes.select(table.key)), table.key)


def diff_nodes(nodes: DataFrame, existing: DataFrame, key: list[str]) -> DataFrame:
    """Return the ``nodes`` that are new or changed compared to ``existing``."""
    node_struct = struct(*existing.columns)
    joined = nodes.join(existing.select(*key, node_struct.alias("stored")), key, "left")
    return joined.filter(~node_struct.eqNullSafe(col("stored"))).drop("stored")


def merge_edges(
    warehouse: Warehouse, edges: Graph, num_partitions: int | None = None
) -> None:
    """Insert new edges whose endpoints both exist. ``num_partitions`` sets the deduplication parallelism."""

    def merge(kind: str) -> None:
        table = warehouse.graph_table(kind)
        # After the initial load, new edges are read several times to look up their endpoints, so materialize them.
        new_edges = (
            materialize(table.absent(edges[kind])) if table.exists() else edges[kind]
        )
        new_edges = between_stored_nodes(warehouse, kind, new_edges)
        table.append(
            repartition_if_needed(new_edges, num_partitions, *table.key).distinct()
        )

    map_concurrently(warehouse.spark, merge, edges)


def create_nodes(warehouse: Warehouse, label: str, nodes: DataFrame) -> None:
    """Append nodes, or raise without writing if that would create a duplicate key."""
    table = warehouse.graph_table(label)
    keys = nodes.select(table.key)
    require_unique(
        table.lookup(keys).select(table.key).union(keys), table.key, f"{label} nodes"
    )
    table.append(nodes)


def create_edges(warehouse: Warehouse, edges: Graph) -> None:
    """Append the edges whose endpoints both exist, even if that creates parallel edges."""

    def create(kind: str) -> None:
        warehouse.graph_table(kind).append(
            between_stored_nodes(warehouse, kind, edges[kind])
        )

    map_concurrently(warehouse.spark, create, edges)


def get_incident_edges(edges: Table, kind: str, nodes: Graph) -> DataFrame:
    """Return the distinct ``edges`` of one type that are incident to ``nodes``, given as keys per label."""

    def match_endpoint(side: str, keys: DataFrame) -> DataFrame:
        other_side = "dst" if side == "src" else "src"
        return look_up(
            edges.candidates(keys.toDF(side)),
            side,
            keys,
            "left_semi",
            spread_by=other_side,
        )

    matches = (
        match_endpoint(side, nodes[label])
        for side, label in get_endpoint_labels(kind).items()
        if label in nodes
    )
    return reduce(DataFrame.unionByName, matches).select("src", "dst").distinct()


def remove_nodes(warehouse: Warehouse, nodes: Graph) -> None:
    """Delete ``nodes`` (keys per label) after deleting their optional links. They must have no other edges."""

    def delete_links(kind: str) -> None:
        table = warehouse.graph_table(kind)
        if table.exists() and nodes.keys() & set(LINKS[kind]):
            table.delete(get_incident_edges(table, kind, nodes))

    def delete_nodes(label: str) -> None:
        warehouse.graph_table(label).delete(nodes[label].toDF(*get_key_columns(label)))

    map_concurrently(warehouse.spark, delete_links, LINKS)
    map_concurrently(warehouse.spark, delete_nodes, nodes)


def merge_or_defer_edges(warehouse: Warehouse, edges: DataFrame) -> None:
    """Link statements to their calls, deferring edges whose call node does not exist yet."""

    def defer_unmatched() -> None:
        calls = warehouse.graph_table("ECC").candidates(
            edges.select("dst").toDF("keydevid")
        )
        unmatched = look_up(
            edges, "dst", node_keys(calls, "dst"), "left_anti", spread_by="src"
        )
        warehouse.waiting_edges.insert_absent(unmatched.dropna().distinct())

    run_concurrently(
        warehouse.spark,
        lambda: merge_edges(warehouse, {"WAS_GIVEN_AT": edges}),
        defer_unmatched,
    )


def merge_deferred_edges(warehouse: Warehouse) -> None:
    """Insert deferred edges whose call now exists. They are dequeued only after the insert, so none are lost."""
    deferred = warehouse.waiting_edges
    if deferred.exists():
        ready = Measured(
            between_stored_nodes(warehouse, "WAS_GIVEN_AT", deferred.read())
        )
        if ready.count:
            warehouse.graph_table("WAS_GIVEN_AT").insert_absent(ready.rows)
            deferred.delete(ready.rows)


def store_master_graph(run: Run) -> None:
    """Merge the master tables into the graph: nodes first, then edges, then any deferred edges."""
    companies = get_or_build_company_master(run)
    calls = get_or_build_call_master(run)
    merge_nodes(run.warehouse, master_nodes(companies, calls))
    merge_edges(run.warehouse, master_edges(companies, calls))
    merge_deferred_edges(run.warehouse)


def extend_master_graph(
    warehouse: Warehouse, companies: DataFrame, calls: DataFrame
) -> None:
    """Incrementally merge master rows into a graph that already contains all other master rows."""
    nodes = master_nodes(companies, calls)
    nodes["ECC"] = master_nodes(warehouse.company.read(), calls)["ECC"]
    merge_nodes(warehouse, nodes)
    merge_edges(warehouse, master_edges(companies, calls))
    merge_deferred_edges(warehouse)


def ensure_master_graph(run: Run) -> None:
    """Load the master data into the graph if any of its graph tables is missing."""
    if not run.warehouse.has_graph(MASTER_KINDS):
        store_master_graph(run)


def ensure_call_nodes(run: Run) -> None:
    """Load the call nodes that transcripts link to if their table is missing."""
    if not run.warehouse.has_graph(["ECC"]):
        nodes = master_nodes(
            get_or_build_company_master(run), get_or_build_call_master(run)
        )
        merge_nodes(run.warehouse, {"ECC": nodes["ECC"]})


def count_graph_violations(graph: Graph) -> DataFrame:
    """Count duplicate node keys and dangling edges per ``rule``."""
    violations = {}
    for kind, df in graph.items():
        if kind in NODES:
            violations[f"{kind} is unique"] = find_duplicate_keys(
                df, get_key_columns(kind)
            ).withColumn("count", lit(1))
            continue
        for side, label in get_endpoint_labels(kind).items():
            missing = (
                df.groupBy(side)
                .count()
                .join(node_keys(graph[label], side), side, "left_anti")
            )
            violations[f"{kind} {side} has a node"] = missing
    counts = {
        rule: df.agg(total("count").alias("violations"))
        for rule, df in violations.items()
    }
    return union_with_label(counts, "rule")


def verify_graph(graph: Graph) -> None:
    """Raise ``ConstraintError`` if the graph has duplicate node keys or dangling edges."""
    violations = count_graph_violations(graph).filter(col("violations") > 0).collect()
    if violations:
        raise ConstraintError(f"the graph breaks these rules: {dict(violations)}")


def between_stored_nodes(
    warehouse: Warehouse, kind: str, edges: DataFrame
) -> DataFrame:
    """Keep the edges whose endpoints both exist. The shuffle is limited to roughly the keys they reference.

    Statements make up the vast majority of nodes, so their ids are checked against bitmaps where possible.
    The initial load of an edge type references nearly all nodes, so it is checked against all keys.
    """
    is_initial_load = not warehouse.has_graph([kind])

    def get_endpoint_keys(side: str) -> tuple[str, DataFrame, bool]:
        label = get_endpoint_labels(kind)[side]
        table = warehouse.graph_table(label)
        keys = node_keys(
            table.keys(
                None if is_initial_load else edges.select(side).toDF(*table.key)
            ),
            side,
        )
        is_large = label == "Statement" and not files.fits_broadcast_threshold(
            warehouse.spark, table.folders()
        )
        return (
            side,
            keys,
            is_large
            and (is_initial_load or can_use_bitmaps(edges, side))
            and can_use_bitmaps(keys, side),
        )

    valid_edges = edges
    for side, keys, use_bitmaps in map_concurrently(
        warehouse.spark, get_endpoint_keys, ["src", "dst"]
    ):
        valid_edges = (
            bitmap_semi_join(valid_edges, keys, side)
            if use_bitmaps
            else valid_edges.join(keys, side, "left_semi")
        )
    return valid_edges.select("src", "dst")

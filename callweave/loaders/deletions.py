"""Cascade deletes from the master tables to the graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from callweave.loaders.graph import get_incident_edges, remove_nodes
from callweave.operators.joins import look_up
from callweave.plans.graph import EDGES, get_endpoint_labels
from callweave.session import map_concurrently
from callweave.storage.scratch import materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse


def removed_edges(warehouse: Warehouse, kind: str) -> Table:
    """Return the table that logs all edges of one type removed by cascading deletes."""
    edges = warehouse.graph_table(kind)
    return warehouse.table(f"control/removed_edges/{kind}", edges.schema, edges.key)


def propagate_deletions(warehouse: Warehouse) -> None:
    """Delete companies and calls no longer in the master tables, their edges, and any nodes this orphans.

    Optional links are deleted with their nodes and do not prevent a node from being orphaned. Edges are
    logged before deletion, and company and call nodes are deleted last. After an interrupted run, the
    next one can therefore detect the same deletions and resume from the log.
    """
    spark = warehouse.spark
    masters = {"Company": warehouse.company, "ECC": warehouse.ecc}

    def find_deleted_keys(label: str) -> DataFrame:
        master = masters[label]
        nodes = warehouse.graph_table(label).read()
        return materialize(
            nodes.select(master.key).join(master.read(), master.key, "left_anti")
        )

    def delete_edges(kind: str) -> dict[str, DataFrame]:
        table = warehouse.graph_table(kind)
        deletion_log = removed_edges(warehouse, kind)
        deletion_log.insert_absent(get_incident_edges(table, kind, deleted_keys))
        removed = materialize(get_incident_edges(deletion_log, kind, deleted_keys))
        table.delete(removed)
        # Each of the other labels appears in only one edge type.
        other_endpoints = {
            side: label
            for side, label in get_endpoint_labels(kind).items()
            if label not in deleted_keys
        }
        return {
            label: _find_orphaned_nodes(removed.select(side), table)
            for side, label in other_endpoints.items()
        }

    deleted_keys = dict(
        zip(masters, map_concurrently(spark, find_deleted_keys, masters))
    )
    orphans = {
        label: keys
        for result in map_concurrently(spark, delete_edges, EDGES)
        for label, keys in result.items()
    }
    remove_nodes(warehouse, orphans)
    _invalidate_versions(warehouse.loaded_versions, deleted_keys["ECC"])
    remove_nodes(warehouse, deleted_keys)


def _find_orphaned_nodes(endpoints: DataFrame, edges: Table) -> DataFrame:
    referenced_keys = edges.candidates(endpoints).select(endpoints.columns).distinct()
    return materialize(
        endpoints.distinct().join(referenced_keys, endpoints.columns, "left_anti")
    )


def _invalidate_versions(loaded_versions: Table, calls: DataFrame) -> None:
    """Reset the digests of these calls so that the daily load reprocesses them if they reappear."""
    if loaded_versions.exists():
        versions = look_up(
            loaded_versions.candidates(calls),
            "keydevid",
            calls,
            "left_semi",
            spread_by="transcriptid",
        )
        loaded_versions.upsert(
            versions.dropna(subset="digest").withColumn("digest", lit(0))
        )

"""Jobs that cascade company deletes through the warehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from callweave.loaders.daily import run_incremental_load
from callweave.loaders.deletions import propagate_deletions, removed_edges
from callweave.loaders.graph import ensure_master_graph
from callweave.loaders.masters import delete_companies
from callweave.loaders.run import Run
from callweave.loaders.transcripts import ensure_transcript_graph
from callweave.plans.companies import closed_companies, companies_from_ids
from callweave.plans.graph import EDGES, NODES, Graph, get_endpoint_labels, flatten
from callweave.session import map_concurrently
from callweave.storage.warehouse import Warehouse


def propagate_company_deletes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    companies: Sequence[int] | None = None,
    for_good: bool = False,
) -> DataFrame:
    """Delete companies from the master tables and the graph, cascading to their calls and orphaned nodes.

    ``companies`` defaults to those no longer operating. A joint call is deleted only if its owner is. A
    country, industry, speaker or statement is deleted if it loses its last edge, but kept if it never had
    one. The graph is loaded first if it does not exist. Rerunning completes a deletion that was interrupted
    or applied only to the master tables, and is otherwise a no-op. The next load reinserts any company still
    in the sources, unless ``for_good`` is set to exclude it permanently.

    Returns the stored graph, with each node's number of removed edges in ``lost_edges``.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    _delete_companies(run, companies, for_good)
    graph_df = flatten(_restore_missing_edges(run.warehouse), "string")
    return graph_df.select(*graph_df.drop("lost_edges").columns, "lost_edges")


def load_after_company_delete(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    companies: Sequence[int] | None = None,
) -> DataFrame:
    """Permanently delete companies (closed ones by default), then run the daily incremental load.

    Deleted companies are not reloaded even though they are still in the sources. A joint call deleted with
    its owner is reloaded under the lowest remaining company id that lists it, with the remaining companies'
    statements. Returns each call in the graph with its owner, its deleted owner if any (``former_companyid``,
    the highest id if there are several), and its number of ``statements``.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    _delete_companies(run, companies, for_good=True)
    run_incremental_load(Run.open(spark, source_dir, run.warehouse.root))
    graph = run.warehouse.graph(["ARRANGED", "WAS_GIVEN_AT"])
    deletion_log = removed_edges(run.warehouse, "ARRANGED")
    former_owners = (
        deletion_log.read()
        .subtract(graph["ARRANGED"])
        .groupBy("dst")
        .agg(F.max("src").alias("former"))
    )
    calls = graph["ARRANGED"].join(former_owners, "dst", "left")
    calls_with_counts = calls.join(
        graph["WAS_GIVEN_AT"].groupBy("dst").count(), "dst", "left"
    ).fillna({"count": 0})
    return calls_with_counts.toDF(
        "keydevid", "companyid", "former_companyid", "statements"
    )


def _delete_companies(
    run: Run, companies: Sequence[int] | None, for_good: bool
) -> None:
    ensure_master_graph(run)
    ensure_transcript_graph(run)
    to_delete = (
        closed_companies(run.sources)
        if companies is None
        else companies_from_ids(run.spark, companies)
    )
    # Write the exclusions first so that any later deletion completes this one if it is interrupted.
    exclusion_table = run.warehouse.excluded_companies
    if for_good:
        exclusion_table.insert_absent(to_delete)
    delete_companies(run.warehouse, to_delete.union(exclusion_table.read()))
    propagate_deletions(run.warehouse)


def _restore_missing_edges(warehouse: Warehouse) -> Graph:
    def find_missing_edges(kind: str) -> DataFrame:
        """Return the edges logged as removed, excluding any that a later load reinserted."""
        return warehouse.graph_table(kind).absent(
            removed_edges(warehouse, kind).read().distinct()
        )

    graph = dict(warehouse.graph())
    missing_edges = dict(
        zip(EDGES, map_concurrently(warehouse.spark, find_missing_edges, EDGES))
    )
    for label, (key, *_) in NODES.items():
        endpoints = (
            (kind, column)
            for kind in EDGES
            for column, endpoint_label in get_endpoint_labels(kind).items()
            if endpoint_label == label
        )
        endpoint_ids = (
            missing_edges[kind].select(column) for kind, column in endpoints
        )
        counts = (
            reduce(DataFrame.union, endpoint_ids)
            .toDF(key)
            .groupBy(key)
            .agg(count("*").alias("lost_edges"))
        )
        graph[label] = graph[label].join(counts, key, "left").fillna({"lost_edges": 0})
    return graph

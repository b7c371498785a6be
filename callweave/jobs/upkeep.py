"""Graph maintenance jobs: incremental loads, integrity checks and pruning."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from callweave.archive import StoredArchive
from callweave.loaders.daily import run_incremental_load
from callweave.loaders.graph import count_graph_violations, remove_nodes
from callweave.loaders.run import Run
from callweave.loaders.transcripts import master_listings
from callweave.operators.stacking import row_counts
from callweave.plans.companies import DEFAULT_SINCE, companies_from_ids
from callweave.plans.graph import TRANSCRIPT_KINDS, node_keys
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    POSITION_COLUMN,
    get_latest_passages,
)
from callweave.storage.scratch import Measured, materialize
from callweave.storage.warehouse import Warehouse


def load_new_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
    readmit: Sequence[int] = (),
) -> DataFrame:
    """Incrementally update the master tables and graph, reprocessing only calls whose versions changed.

    Intended to run daily; the first run is a full load. Produces the same nodes and edges as repeated
    full loads, even with late-arriving passages or speaker rows, but does not refresh the staged files.
    A source file manifest avoids reading text from files with no new data; if nothing has changed, no
    source file is opened and nothing is written. Permanently deleted companies are reloaded only if
    listed in ``readmit``. Returns the stored row count per transcript node label and edge type.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    if readmit:
        run.warehouse.excluded_companies.delete(companies_from_ids(spark, readmit))
    run_incremental_load(run)
    return row_counts(run.warehouse.graph(TRANSCRIPT_KINDS), "row_count")


def graph_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the ``violations`` of each graph constraint in the warehouse at ``source_dir``.

    File storage enforces no constraints, so this checks node key uniqueness and referential integrity
    for all edges, including speaker and next-statement links. Counts duplicate keys and dangling edges.
    """
    warehouse = Warehouse(spark, source_dir)
    return count_graph_violations(
        {**StoredArchive(warehouse).graph, **warehouse.links()}
    )


def prune_superseded_statements(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Delete the statement-to-call edges superseded by a newer transcript version.

    Loads never delete, so a revised call accumulates multiple versions of its statements. An edge is
    deleted only once its replacement is stored for the same call; feed-only statements are always kept.
    A statement with no remaining calls is deleted along with its speaker and next-statement links. Returns
    the stored log of removed edges: each ``statement_id``, its call, and ``replaced_by``.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    warehouse = run.warehouse
    edge_keys = [COMPONENT_ID_COLUMN, "keydevid"]
    node_table, edge_table = (
        warehouse.graph_table(kind) for kind in ("Statement", "WAS_GIVEN_AT")
    )
    schema = "statement_id bigint, keydevid bigint, replaced_by bigint"
    removal_log = warehouse.table("control/superseded_statements", schema)

    latest_passages = materialize(
        get_latest_passages(run.sources, master_listings(run))
    )
    stored_edges = edge_table.read().toDF(*edge_keys).distinct()
    positions = run.sources["transcript_component"].select(
        "transcriptcomponentid", "componentorder"
    )
    stale_edges = stored_edges.join(latest_passages, edge_keys, "left_anti").join(
        positions.toDF(COMPONENT_ID_COLUMN, POSITION_COLUMN), COMPONENT_ID_COLUMN
    )
    replacements = latest_passages.join(stored_edges, edge_keys, "left_semi")
    # Wrap the position in a struct to make the join null-safe.
    position_keys = ["keydevid", struct(POSITION_COLUMN).alias("position")]
    superseded = Measured(
        stale_edges.select(
            col(COMPONENT_ID_COLUMN).alias("statement_id"), *position_keys
        ).join(
            replacements.groupBy(*position_keys).agg(
                F.max(COMPONENT_ID_COLUMN).alias("replaced_by")
            ),
            ["keydevid", "position"],
        )
    )

    # Write the log first and delete edges before nodes, so an interrupted run is safe to retry.
    removal_log.insert_absent(superseded.rows)
    if superseded.count:
        edge_table.delete(
            superseded.rows.select("statement_id", "keydevid").toDF("src", "dst")
        )
    referenced_ids = (
        edge_table.read()
        .select("src")
        .union(latest_passages.select(COMPONENT_ID_COLUMN))
        .toDF(COMPONENT_ID_COLUMN)
    )
    logged_ids = removal_log.read().select(
        col("statement_id").alias(COMPONENT_ID_COLUMN)
    )
    unreferenced_ids = logged_ids.join(referenced_ids, COMPONENT_ID_COLUMN, "left_anti")
    orphaned_nodes = Measured(
        node_keys(node_table.read(), COMPONENT_ID_COLUMN).join(
            unreferenced_ids, COMPONENT_ID_COLUMN, "left_semi"
        )
    )
    if orphaned_nodes.count:
        remove_nodes(warehouse, {"Statement": orphaned_nodes.rows})
    return removal_log.read()

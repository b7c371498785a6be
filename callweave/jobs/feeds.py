"""Jobs that ingest file feeds: call extracts and JSON Lines statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, struct, when

from callweave.functions.conditions import first_matching_condition
from callweave.loaders.feeds import (
    quarantine_invalid_calls,
    quarantine_invalid_statements,
    exclude_deleted_calls,
)
from callweave.loaders.graph import merge_or_defer_edges, store_master_graph
from callweave.loaders.masters import (
    get_or_build_call_master,
    get_or_build_company_master,
    highest_id,
    insert_new,
)
from callweave.loaders.run import Run
from callweave.loaders.transcripts import ensure_transcript_graph
from callweave.operators.keys import require_empty
from callweave.operators.ranking import keep_first
from callweave.operators.stacking import counts_by
from callweave.plans.feeds import parse_statements, validate_calls, parse_calls
from callweave.plans.graph import NODES, as_statement_nodes
from callweave.plans.statements import COMPONENT_ID_COLUMN
from callweave.session import run_concurrently
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize


def parse_call_feed(
    spark: SparkSession, source_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse a loosely typed call feed into ids, UTC timestamps, years and quarters.

    All rows are kept, with each row's first validation error in ``problem``. If ``strict``, any
    invalid row fails the job.
    """
    parsed = parse_calls(Sources.at(spark, source_dir)["call_feed"])
    if strict:
        require_empty(
            parsed.filter(col("problem").isNotNull()), "rows in the call feed"
        )
    return parsed.drop("delivered")


def append_call_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new calls from the feed to the call master, keeping the first valid row per call.

    Invalid rows and rows with an unknown company are quarantined. Returns the stored table, with
    ``feed_row_no`` set for the calls inserted from this feed.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    companies = get_or_build_company_master(run)
    call_master = run.warehouse.ecc
    validated = validate_calls(run.sources["call_feed"], companies)
    valid_calls, _ = run_concurrently(
        spark,
        lambda: quarantine_invalid_calls(run.warehouse, materialize(validated)),
        lambda: get_or_build_call_master(run),
    )
    deduplicated = keep_first(valid_calls, ["keydevid"], ["row_no"])
    previous_max_id = highest_id(call_master)
    insert_new(call_master, deduplicated)
    row_numbers = deduplicated.select("keydevid", "row_no")
    feed_row_no = when(col("id") > previous_max_id, col("row_no")).alias("feed_row_no")
    return (
        call_master.read()
        .join(row_numbers, "keydevid", "left")
        .select(*call_master.schema.names, feed_row_no)
    )


def read_statement_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse a JSON Lines statement feed into typed rows, one per line.

    Ids may be numbers or strings. Lines that are malformed or have no component id are marked as
    not ``valid`` and quarantined with their raw text.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    parsed = materialize(parse_statements(run.sources["statement_feed"]))
    quarantine_invalid_statements(run.warehouse, parsed)
    return parsed.drop("rejected_line")


def upload_statement_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert a feed of new and corrected statements into the graph.

    The last line for a statement sets all its properties, and any line can link it to a call. Only new or
    changed nodes are written. Edges to unknown calls are deferred until the call is loaded, and lines for
    permanently deleted calls are excluded. Returns every Statement node with its number of ``calls`` and
    its ``outcome``: created, updated, unchanged, or untouched by the feed.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    outcomes = _merge_statements(run, _load_valid_statements(run))
    nodes, edges = run.warehouse.graph(["Statement", "WAS_GIVEN_AT"]).values()
    call_counts = edges.groupBy(col("src").alias(COMPONENT_ID_COLUMN)).agg(
        count("*").alias("calls")
    )
    return (
        nodes.join(outcomes, COMPONENT_ID_COLUMN, "left")
        .join(call_counts, COMPONENT_ID_COLUMN, "left")
        .fillna({"outcome": "untouched", "calls": 0})
    )


def upload_deliveries(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the statement and call feeds into the graph without losing statements for late-arriving calls.

    Statements are upserted as in ``upload_statement_feed``. Calls are appended as in ``append_call_feed``
    and their nodes are created. Edges deferred for those calls, in this run or an earlier one, are then
    inserted. Returns each call referenced by the statement feed, with its number of ``statements``, how
    many of those were deferred (``waited``), and how many are now ``linked`` in the stored graph.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    warehouse = run.warehouse
    statements = _load_valid_statements(run)
    # This writes calls to the call master only. Statements cannot link to them until their nodes exist.
    feed_edges, *_ = run_concurrently(
        spark,
        lambda: materialize(_build_statement_edges(statements).dropna().distinct()),
        lambda: _merge_statements(run, statements),
        lambda: append_call_feed(spark, source_dir, warehouse.root),
    )
    deferred_edges = warehouse.waiting_edges.lookup(feed_edges)
    store_master_graph(run)
    linked_edges = warehouse.graph_table("WAS_GIVEN_AT").lookup(feed_edges).distinct()
    counts = counts_by(
        "dst",
        {"statements": feed_edges, "waited": deferred_edges, "linked": linked_edges},
    )
    return counts.withColumnRenamed("dst", "keydevid")


def _load_valid_statements(run: Run) -> DataFrame:
    """Ensure the graph exists and return the valid feed statements, excluding those for deleted calls."""
    spark, warehouse = run.spark, run.warehouse
    parsed = parse_statements(run.sources["statement_feed"])
    valid_statements, _ = run_concurrently(
        spark,
        lambda: quarantine_invalid_statements(warehouse, materialize(parsed)),
        lambda: ensure_transcript_graph(run),
    )
    return exclude_deleted_calls(warehouse, valid_statements)


def _merge_statements(run: Run, statements: DataFrame) -> DataFrame:
    """Upsert the feed statements and their edges, and return the merge outcome of each statement."""
    node_table = run.warehouse.graph_table("Statement")
    incoming = as_statement_nodes(
        keep_first(statements, [COMPONENT_ID_COLUMN], [desc("line_no")])
    )
    classified = materialize(
        _with_merge_outcome(incoming, node_table.lookup(statements))
    )
    node_table.upsert(classified.filter(col("outcome") != "unchanged"))
    merge_or_defer_edges(run.warehouse, _build_statement_edges(statements))
    return classified.select(COMPONENT_ID_COLUMN, "outcome")


def _build_statement_edges(statements: DataFrame) -> DataFrame:
    return statements.select(COMPONENT_ID_COLUMN, "keydevid").toDF("src", "dst")


def _with_merge_outcome(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    properties = struct(*NODES["Statement"].properties)
    outcome = first_matching_condition(
        created=col("stored").isNull(),
        unchanged=properties.eqNullSafe(col("stored")),
        updated=lit(True),
    )
    joined = incoming.join(
        existing.select(COMPONENT_ID_COLUMN, properties.alias("stored")),
        COMPONENT_ID_COLUMN,
        "left",
    )
    return joined.withColumn("outcome", outcome).drop("stored")

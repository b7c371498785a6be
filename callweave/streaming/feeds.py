"""Streaming jobs for the call and statement feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from callweave.loaders.feeds import (
    quarantine_invalid_calls,
    quarantine_invalid_statements,
)
from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.operators.ranking import keep_first
from callweave.plans.feeds import parse_statements, validate_calls
from callweave.plans.graph import as_statement_nodes
from callweave.plans.statements import COMPONENT_ID_COLUMN
from callweave.sources.streams import read_stream
from callweave.storage.warehouse import CALL_SCHEMA, Warehouse
from callweave.streaming.runner import run_stream, upsert_top_ranked


def stream_call_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert calls from incoming extracts, keeping the row with the lowest ``row_no`` per call.

    Invalid rows and rows with an unknown company are quarantined. Returns the stored table.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    warehouse = run.warehouse
    companies_df = get_or_build_company_master(run)
    calls = warehouse.table(
        "streams/calls", f"{CALL_SCHEMA}, row_no bigint", ["keydevid"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        deduped_df = keep_first(
            quarantine_invalid_calls(warehouse, batch_df), calls.key, ["row_no"]
        )
        upsert_top_ranked(calls, deduped_df, ["row_no"], ranked_by=["row_no"])

    stream_df = validate_calls(
        read_stream(spark, source_dir, "call_feed"), companies_df
    )
    run_stream(stream_df, warehouse, "calls", process_batch, every)
    return calls.read()


def stream_statement_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert Statement nodes from incoming JSON Lines, keeping the highest ``line_no`` per statement.

    Malformed lines are quarantined and do not stop the stream. Returns the stored nodes.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    schema = f"{COMPONENT_ID_COLUMN} bigint, text string, name string, statement_order int, line_no bigint"
    nodes = warehouse.table("streams/statements", schema, [COMPONENT_ID_COLUMN])
    order_by = [desc("line_no")]

    def process_batch(batch_df: DataFrame) -> None:
        deduped_df = keep_first(
            quarantine_invalid_statements(warehouse, batch_df), nodes.key, order_by
        )
        upsert_top_ranked(
            nodes,
            as_statement_nodes(deduped_df, "line_no"),
            order_by,
            ranked_by=["line_no"],
        )

    stream_df = parse_statements(read_stream(spark, source_dir, "statement_feed"))
    run_stream(stream_df, warehouse, "statements", process_batch, every)
    return nodes.read()

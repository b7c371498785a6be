"""Point lookups of calls in the stored graph, with cost proportional to the calls requested."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from callweave.loaders.graph import get_incident_edges
from callweave.loaders.run import Run
from callweave.loaders.transcripts import ensure_transcript_graph
from callweave.operators.joins import look_up
from callweave.operators.ranking import keep_first
from callweave.plans.statements import COMPONENT_ID_COLUMN
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse


def look_up_calls(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    calls: Sequence[int] | None = None,
) -> DataFrame:
    """Return the stored statements for the given ``calls``, defaulting to each company's latest call.

    The latest call is chosen by timestamp, then id, excluding null timestamps. Unknown and duplicate ids are
    ignored, and calls without statements produce no rows. The sources are read only if the warehouse has no
    graph yet. Returns each statement, including feed corrections, with its call and that call's owner.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    ensure_transcript_graph(run)
    call_master = run.warehouse.ecc
    if calls is None:
        timestamped_calls = call_master.read().dropna(subset="datetime_utc")
        selected_calls = keep_first(
            timestamped_calls, ["companyid"], [desc("datetime_utc"), desc("keydevid")]
        )
    else:
        selected_calls = call_master.lookup(
            spark.createDataFrame([(call_id,) for call_id in calls], "keydevid bigint")
        )
    return look_up_statements(
        run.warehouse,
        materialize(selected_calls.select("keydevid", "companyid", "datetime_utc")),
    )


def look_up_statements(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Join Statement nodes to ``calls``, which must have one row per call and ``keydevid`` as its first column.

    The edge and node scans are each filtered by the previous step's keys, and statement text is not shuffled.
    """
    edge_table, node_table = (
        warehouse.graph_table(kind) for kind in ("WAS_GIVEN_AT", "Statement")
    )
    call_edges = get_incident_edges(
        edge_table, "WAS_GIVEN_AT", {"ECC": calls.select("keydevid")}
    ).toDF(COMPONENT_ID_COLUMN, "keydevid")
    enriched_edges = materialize(
        look_up(call_edges, "keydevid", calls, spread_by=COMPONENT_ID_COLUMN)
    )
    statements = node_table.candidates(enriched_edges.select(COMPONENT_ID_COLUMN)).join(
        enriched_edges, COMPONENT_ID_COLUMN
    )
    return statements.select(*calls.columns, *node_table.schema.names)

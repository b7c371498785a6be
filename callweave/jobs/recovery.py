"""Recovery jobs for loads that failed for some companies or were interrupted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when, zeroifnull

from callweave.functions.conditions import first_matching_condition
from callweave.loaders.graph import ensure_master_graph, merge_nodes
from callweave.loaders.legs import begin_load_batch, is_pending
from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.loaders.transcripts import fetch_transcripts, load_transcripts
from callweave.operators.joins import salted_join
from callweave.operators.ranking import keep_first
from callweave.operators.sequence import number_rows
from callweave.operators.stacking import row_counts
from callweave.plans.aliases import canonicalize_speakers
from callweave.plans.graph import (
    TRANSCRIPT_KINDS,
    as_participant_nodes,
    transcript_nodes,
)
from callweave.plans.statements import PERSON_ID_COLUMN, add_company_status
from callweave.session import run_concurrently
from callweave.sources.failure_lists import read_failure_list, read_failure_log
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse


def retry_and_resume(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    checkpoint: int | None = None,
    attempt: int = 2,
    failure_list: str | None = None,
    retry_ledger: bool = False,
) -> DataFrame:
    """Load the companies that failed in the previous attempt and all companies after the checkpoint.

    Failures are read from the source's failure log, or from the text file ``failure_list`` if given;
    a missing list is treated as empty. ``retry_ledger`` also includes the warehouse's failure ledger.
    The checkpoint defaults to the stored one. Returns each selected company with its selection
    ``reason`` (``retry``, ``resume`` or ``both``), status and loaded row counts.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    warehouse = run.warehouse
    retries = _read_attempt_failures(
        attempt - 1, warehouse, source_dir, failure_list, retry_ledger
    )
    needs_retry = col("listed").isNotNull()
    needs_resume = is_pending(warehouse, checkpoint)
    reason = first_matching_condition(
        both=needs_retry & needs_resume, retry=needs_retry, resume=needs_resume
    )
    selected_companies = materialize(
        get_or_build_company_master(run)
        .join(retries.withColumn("listed", lit(True)), "companyid", "left")
        .select("companyid", reason.alias("reason"))
        .dropna()
    )
    transcripts, _ = run_concurrently(
        spark,
        lambda: fetch_transcripts(run, selected_companies, selective=True),
        lambda: ensure_master_graph(run),
    )
    load_transcripts(warehouse, transcripts, attempt)

    report = add_company_status(selected_companies, transcripts)
    calls = warehouse.graph_table("ECC").read()
    edges = {
        "statement_edges": transcripts.passages,
        "participation_edges": transcripts.participations,
    }
    for name, df in edges.items():
        edges_by_company = df.join(calls, "keydevid", "left_semi").groupBy("companyid")
        report = report.join(
            edges_by_company.agg(count("*").alias(name)), "companyid", "left"
        )
    is_loaded = col("status") == "loaded"
    counts = (
        zeroifnull(when(is_loaded, col(name))).alias(name)
        for name in ("statements", *edges)
    )
    return report.select("companyid", "reason", "status", *counts)


def retry_participant_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    attempt: int = 2,
) -> DataFrame:
    """Replay the Participant upserts for the previous attempt's logged failures, in log order.

    A speaker's name can differ between companies and upserts are last-write-wins, so a retry can
    overwrite previously loaded nodes. Returns every node with the last company to write it during
    the replay (``written_by``) and a ``changed`` flag.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    fetched = fetch_transcripts(run, get_or_build_company_master(run))
    loaded = fetched.without(materialize(fetched.failed_companies()))
    transcripts = canonicalize_speakers(loaded, run.warehouse.aliases())
    participant_table = run.warehouse.graph_table("Participant")
    if not participant_table.exists():
        participant_table.upsert(transcript_nodes(transcripts)["Participant"])
    properties = struct("name", "description")
    previous_nodes = participant_table.read().select(
        PERSON_ID_COLUMN, properties.alias("before")
    )

    failures = read_failure_log(spark, source_dir).filter(col("attempt") == attempt - 1)
    last_failures = failures.groupBy("companyid").agg(F.max("line_no").alias("line_no"))
    writes = salted_join(
        transcripts.participants,
        last_failures,
        ["companyid"],
        spread_by=[PERSON_ID_COLUMN],
    )
    last_writes = materialize(keep_first(writes, [PERSON_ID_COLUMN], [desc("line_no")]))
    merge_nodes(run.warehouse, {"Participant": as_participant_nodes(last_writes)})
    return (
        participant_table.read()
        .join(previous_nodes, PERSON_ID_COLUMN, "left")
        .join(
            last_writes.select(PERSON_ID_COLUMN, col("companyid").alias("written_by")),
            PERSON_ID_COLUMN,
            "left",
        )
        .withColumn("changed", ~properties.eqNullSafe(col("before")))
        .drop("before")
    )


def resume_transcript_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    through: int | None = None,
) -> DataFrame:
    """Load transcripts for the companies after the stored checkpoint, then advance the checkpoint.

    ``through`` sets the last company id of the batch, so a large load can be split across runs.
    Returns the stored row count per node label and edge type.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    begin_load_batch(run, through).finish()
    return row_counts(run.warehouse.graph(TRANSCRIPT_KINDS), "row_count")


def restart_interrupted_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    checkpoint: int,
) -> DataFrame:
    """Simulate recovery from a worst-case failure: between a batch's node and edge writes.

    The first batch loads up to ``checkpoint``. The second is interrupted, and a new run completes
    it using only persisted state. Returns the stored row count per kind after each of the three steps.
    """
    run = Run.open(spark, source_dir, warehouse_dir)

    def count_stored_rows(count_column: str) -> DataFrame:
        return row_counts(run.warehouse.graph(TRANSCRIPT_KINDS), count_column)

    begin_load_batch(run, through=checkpoint).finish()
    first_batch_counts = count_stored_rows("after_first_leg")
    begin_load_batch(run)
    interrupted_counts = count_stored_rows("at_stop")
    begin_load_batch(Run.open(spark, source_dir, run.warehouse.root)).finish()
    return first_batch_counts.join(interrupted_counts, "kind").join(
        count_stored_rows("after_restart"), "kind"
    )


def company_work_queue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    checkpoint: int | None = None,
) -> DataFrame:
    """List the companies after a checkpoint (the stored one by default), numbered in load order."""
    run = Run.open(spark, source_dir, warehouse_dir)
    columns = ["companyid", "companyname", "country", "industry"]
    pending = (
        get_or_build_company_master(run)
        .filter(is_pending(run.warehouse, checkpoint))
        .select(columns)
    )
    return number_rows(pending, [], ["companyid"], "queue_position").select(
        "queue_position", *columns
    )


def failure_ledger_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the failure log by company id to identify repeated failures and unknown ids.

    ``companyname`` is null for ids that are not in the company master.
    """
    companies = get_or_build_company_master(Run.open(spark, source_dir, warehouse_dir))
    return (
        read_failure_log(spark, source_dir)
        .groupBy("companyid")
        .agg(
            count("*").alias("failures"),
            F.min("attempt").alias("first_attempt"),
            F.max("attempt").alias("last_attempt"),
            F.max("line_no").alias("last_line_no"),
        )
        .join(companies.select("companyid", "companyname"), "companyid", "left")
    )


def _read_attempt_failures(
    attempt: int,
    warehouse: Warehouse,
    source_dir: str,
    failure_list: str | None,
    retry_ledger: bool,
) -> DataFrame:
    matches_attempt = col("attempt") == attempt
    if failure_list is None:
        failures = (
            read_failure_log(warehouse.spark, source_dir)
            .filter(matches_attempt)
            .select("companyid")
        )
    else:
        failures = read_failure_list(warehouse.spark, failure_list)
    if retry_ledger:
        failures = failures.union(
            warehouse.failure_ledger.read().filter(matches_attempt).select("companyid")
        )
    return failures.distinct()

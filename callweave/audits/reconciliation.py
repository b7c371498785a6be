"""Reconciliation of source passages against the stored graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
)

from callweave.functions.conditions import first_matching_condition
from callweave.loaders.masters import (
    get_or_build_call_master,
    get_or_build_company_master,
)
from callweave.loaders.run import Run
from callweave.loaders.transcripts import load_transcripts, prepare_load
from callweave.operators.joins import look_up, salted_join
from callweave.operators.keys import require_empty
from callweave.plans.calls import flag_known_companies
from callweave.plans.companies import DEFAULT_SINCE
from callweave.plans.graph import TRANSCRIPT_KINDS
from callweave.plans.statements import COMPONENT_ID_COLUMN, Transcripts

_PASSAGE_ID_COLUMN = "transcriptcomponentid"


def reconcile_passages(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
    strict: bool = False,
) -> DataFrame:
    """Reconcile every source passage with the graph, giving a reason for any not linked to a call.

    The expected ``outcome`` is derived from the sources and master tables as the first match of ``unlisted``,
    ``out_of_period``, ``unknown_company``, ``unpublished``, ``no_speaker``, ``superseded``,
    ``company_failed``, ``no_call`` and ``linked``. ``has_node`` and ``calls`` come from the
    stored graph, which is loaded first if missing and is otherwise not modified. No passage text is read.

    ``no_call`` requires a node, and ``linked`` a node and an edge. ``reports/passage_reconciliation``
    counts mismatches with the graph per outcome; if ``strict`` is set, any mismatch fails the job.
    After repeated loads, superseded statements count as mismatches until they are pruned.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    warehouse = run.warehouse
    transcripts = prepare_load(run, get_or_build_company_master(run))
    if not warehouse.has_graph(TRANSCRIPT_KINDS):
        load_transcripts(warehouse, transcripts)
    nodes, edges = warehouse.graph(["Statement", "WAS_GIVEN_AT"]).values()
    node_flags = nodes.select(
        col(COMPONENT_ID_COLUMN).alias(_PASSAGE_ID_COLUMN), lit(True).alias("has_node")
    ).distinct()
    call_counts = edges.groupBy(col("src").alias(_PASSAGE_ID_COLUMN)).agg(
        count("*").alias("calls")
    )
    joined = (
        _classify_passage_outcomes(run, transcripts)
        .join(node_flags, _PASSAGE_ID_COLUMN, "left")
        .join(call_counts, _PASSAGE_ID_COLUMN, "left")
    )
    outcomes = warehouse.publish(
        "reports/passage_outcomes", joined.fillna({"has_node": False, "calls": 0})
    )

    is_node_mismatch = col("has_node") != col("outcome").isin("no_call", "linked")
    is_mismatch = is_node_mismatch | (
        (col("calls") > 0) != (col("outcome") == "linked")
    )
    aggregations = count("*").alias("passages"), count_if(is_mismatch).alias(
        "disagreements"
    )
    warehouse.report(
        "passage_reconciliation", outcomes.groupBy("outcome").agg(*aggregations)
    )
    if strict:
        require_empty(outcomes.filter(is_mismatch), "nodes or edges for passages")
    return outcomes


def _classify_passage_outcomes(run: Run, transcripts: Transcripts) -> DataFrame:
    """Classify each passage by its expected load outcome. Lookups are first reduced to one row per join key."""
    sources = run.sources
    published_flags = (
        sources["transcript"]
        .select("transcriptid", lit(True).alias("published"))
        .distinct()
    )
    speaker_flags = (
        sources["component_person"]
        .select(_PASSAGE_ID_COLUMN, lit(True).alias("spoken"))
        .distinct()
    )
    version_flags = _get_version_listing_flags(run).join(
        published_flags, "transcriptid", "left"
    )
    passages = sources["transcript_component"].select(
        _PASSAGE_ID_COLUMN, "transcriptid"
    )
    flagged_passages = (
        look_up(
            passages,
            "transcriptid",
            version_flags,
            "left",
            spread_by=_PASSAGE_ID_COLUMN,
        )
        .join(speaker_flags, _PASSAGE_ID_COLUMN, "left")
        .join(_get_passage_load_flags(run, transcripts), _PASSAGE_ID_COLUMN, "left")
    )
    outcome = first_matching_condition(
        unlisted=isnull("in_period"),
        out_of_period=~col("in_period"),
        unknown_company=~col("known"),
        unpublished=isnull("published"),
        no_speaker=isnull("spoken"),
        superseded=isnull("loaded"),
        company_failed=~col("loaded"),
        no_call=~col("linked"),
        linked=lit(True),
    )
    return flagged_passages.select(
        _PASSAGE_ID_COLUMN, "transcriptid", outcome.alias("outcome")
    )


def _get_version_listing_flags(run: Run) -> DataFrame:
    """Flag whether each listed version has an ``in_period`` listing, and whether one of those has a ``known`` company."""
    in_period = coalesce(col("mostimportantdateutc") >= lit(run.since), lit(False))
    listings = flag_known_companies(
        run.sources["transcript_detail"],
        get_or_build_company_master(run),
        "transcriptid",
    )
    return listings.groupBy("transcriptid").agg(
        bool_or(in_period).alias("in_period"),
        bool_or(in_period & col("known")).alias("known"),
    )


def _get_passage_load_flags(run: Run, transcripts: Transcripts) -> DataFrame:
    """Flag whether each statement is ``loaded`` for any company, and ``linked`` to a call for such a company."""
    failed_companies = transcripts.failed_companies().withColumn("failed", lit(True))
    calls = get_or_build_call_master(run).select(
        "keydevid", lit(True).alias("has_call")
    )
    passages = salted_join(
        transcripts.passages,
        failed_companies,
        ["companyid"],
        "left",
        spread_by=[COMPONENT_ID_COLUMN],
    )
    flagged_passages = look_up(
        passages, "keydevid", calls, "left", spread_by=COMPONENT_ID_COLUMN
    )
    return flagged_passages.groupBy(
        col(COMPONENT_ID_COLUMN).alias(_PASSAGE_ID_COLUMN)
    ).agg(
        bool_or(isnull("failed")).alias("loaded"),
        bool_or(isnull("failed") & isnotnull("has_call")).alias("linked"),
    )

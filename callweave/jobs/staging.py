"""Jobs that stage and export statements and speakers as files, independently of graph loads."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    posexplode,
    size,
    sort_array,
    struct,
)

from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.loaders.transcripts import (
    fetch_transcripts,
    master_listings,
    store_statements,
)
from callweave.operators.sequence import number_rows
from callweave.plans.calls import get_listings_between
from callweave.plans.companies import DEFAULT_SINCE
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    STATEMENT_ORDER,
    build_transcripts,
    prefilter_sources,
    get_latest_passages,
    build_participants,
    build_participations,
)
from callweave.session import run_concurrently
from callweave.storage.formats import JSON_LINES, TEXT_PARQUET
from callweave.storage.warehouse import STAGED_SCHEMAS

log = logging.getLogger(__name__)


def stage_statements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Stage the latest version of each passage, with its speaker, as JSON Lines for all companies.

    Writes the number of dropped duplicates to a report. Returns the rows read back from the staged files.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    store_statements(
        run.warehouse, fetch_transcripts(run, get_or_build_company_master(run))
    )
    return run.warehouse.staged("statements").read()


def stage_participations(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Stage each company's speaker-call pairs as JSON Lines, without reading passage text.

    Speakers missing an id, name or type are excluded. Returns the rows read back from the staged files.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    staging_table = run.warehouse.staged("participations")
    staging_table.replace(
        build_participations(get_latest_passages(run.sources, master_listings(run)))
    )
    return staging_table.read()


def stage_participants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Stage each company's distinct speakers as JSON Lines, keeping the first occurrence of each.

    Returns the rows read back from the staged files.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    staging_table = run.warehouse.staged("participants")
    staging_table.replace(
        build_participants(get_latest_passages(run.sources, master_listings(run)))
    )
    return staging_table.read()


def export_one_company(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    companyid: int,
    since: date = DEFAULT_SINCE,
) -> DataFrame:
    """Export one company's statements and speakers on demand, even if it is not in the master table.

    Reading the statement files in filename order yields rows sorted by ``line_no``. Returns the
    exported statements; a company with no statements produces empty files rather than an error.
    """
    run = Run.open(spark, source_dir, warehouse_dir, since)
    listings = get_listings_between(run.sources, since).filter(
        col("companyid") == companyid
    )
    transcripts = build_transcripts(prefilter_sources(run.sources, listings), listings)
    if transcripts.passages.isEmpty():
        log.warning("no data for company %d", companyid)

    def export_table(name: str, df: DataFrame, schema_prefix: str = "") -> DataFrame:
        schema = schema_prefix + STAGED_SCHEMAS[name]
        table = run.warehouse.table(
            f"exports/company_{companyid}/{name}", schema, file_format=JSON_LINES
        )
        table.replace(df)
        return table.read()

    def export_statements() -> DataFrame:
        numbered = number_rows(transcripts.passages, [], STATEMENT_ORDER, "line_no")
        sorted_statements = transcripts.statements(numbered).orderBy("line_no")
        return export_table("statements", sorted_statements, "line_no bigint,")

    statements, _, _ = run_concurrently(
        spark,
        export_statements,
        lambda: export_table("participations", transcripts.participations),
        lambda: export_table("participants", transcripts.participants),
    )
    return statements.drop("companyid", "c_transcriptid", "rn")


def statement_upload_batches(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_size: int = 2_000,
) -> DataFrame:
    """Group each company's statements, in order, into batches of at most ``batch_size``.

    Each batch is one record, so a downstream system can ingest it in one transaction. Returns the
    stored batches exploded to one row per statement, with its ``batch_no`` and position (``slot``).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    run = Run.open(spark, source_dir, warehouse_dir)
    transcripts = fetch_transcripts(run, get_or_build_company_master(run))
    numbered = number_rows(
        transcripts.passages, ["companyid"], STATEMENT_ORDER, "place", start=0
    )
    statement_struct = struct("place", *run.warehouse.staged("statements").schema.names)
    batches = (
        transcripts.statements(numbered)
        .groupBy(
            "companyid", floor(col("place") / batch_size).cast("int").alias("batch_no")
        )
        .agg(sort_array(collect_list(statement_struct)).alias("statements"))
    )
    exploded = run.warehouse.publish(
        "exports/statement_batches", batches, file_format=TEXT_PARQUET
    ).select(
        "companyid",
        "batch_no",
        size("statements").alias("batch_size"),
        posexplode("statements").alias("slot", "statement"),
    )
    fields = (
        f"statement.{name}"
        for name in (COMPONENT_ID_COLUMN, "keydevid", "componenttext")
    )
    return exploded.select("companyid", "batch_no", "slot", "batch_size", *fields)

"""Stage transcripts as JSON Lines and load them into the graph."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit, when

from callweave.functions.conditions import total
from callweave.loaders.graph import ensure_call_nodes, merge_edges, merge_nodes
from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.operators.joins import get_shuffle_partitions, estimate_sort_partitions
from callweave.plans.aliases import canonicalize_speakers
from callweave.plans.graph import TRANSCRIPT_KINDS, transcript_edges, transcript_nodes
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    Transcripts,
    build_transcripts,
    company_listings,
    prefilter_sources,
)
from callweave.session import run_concurrently
from callweave.storage.keyed import get_bucket_count
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse

# Staged files are plain text up to this many statements (about 50 MB), and gzipped above that.
MAX_PLAIN_STATEMENTS = 100_000


def master_listings(run: Run) -> DataFrame:
    """Return the listings whose transcripts belong in the graph."""
    return company_listings(run.sources, get_or_build_company_master(run), run.since)


def fetch_transcripts(
    run: Run, companies: DataFrame, *, selective: bool = False
) -> Transcripts:
    """Build the statements and speakers of ``companies`` from the sources.

    Use ``selective`` for a subset of companies: it prefilters the sources so only their rows are shuffled.
    """
    sources = run.sources
    listings = company_listings(run.sources, companies, run.since)
    return build_transcripts(
        prefilter_sources(sources, listings) if selective else sources, listings
    )


def prepare_load(
    run: Run, companies: DataFrame, *, selective: bool = False
) -> Transcripts:
    """Fetch the transcripts of ``companies`` while concurrently ensuring that the call nodes exist."""
    transcripts, _ = run_concurrently(
        run.spark,
        lambda: fetch_transcripts(run, companies, selective=selective),
        lambda: ensure_call_nodes(run),
    )
    return transcripts


def store_statements(warehouse: Warehouse, transcripts: Transcripts) -> None:
    """Overwrite the staged statements, and report how many duplicate components were dropped."""
    observation = Observation()
    duplicate_count = total(col("copies") - 1).alias("duplicates")
    # Keep the bad ids of both the old and the new statements recorded during the overwrite.
    bad_ids_table = warehouse.staged_bad_ids
    new_bad_ids = transcripts.bad_ids
    if new_bad_ids is not None:
        bad_ids_table.append(new_bad_ids)
    staged = warehouse.staged("statements", gzip=_is_large(transcripts))
    staged.replace(transcripts.statements().observe(observation, duplicate_count))
    if bad_ids_table.exists():
        bad_ids_table.replace(
            bad_ids_table.read().limit(0) if new_bad_ids is None else new_bad_ids
        )
    metrics = warehouse.spark.sql(
        "SELECT bigint(:duplicates) AS duplicates", observation.get
    )
    warehouse.report("duplicate_components", metrics)


def store_staged(warehouse: Warehouse, transcripts: Transcripts) -> None:
    """Overwrite all three staged datasets."""
    gzip = _is_large(transcripts)
    run_concurrently(
        warehouse.spark,
        lambda: store_statements(warehouse, transcripts),
        lambda: warehouse.staged("participations", gzip=gzip).replace(
            transcripts.participations
        ),
        lambda: warehouse.staged("participants", gzip=gzip).replace(
            transcripts.participants
        ),
    )


def parse_staged(warehouse: Warehouse) -> Transcripts:
    """Read the staged datasets for a load, caching the statements as Parquet for later readers."""
    if not warehouse.parsed_statements.exists():
        warehouse.parsed_statements.replace(warehouse.staged("statements").read())
    return read_staged(warehouse)


def read_staged(warehouse: Warehouse) -> Transcripts:
    """Read the three staged datasets without modifying the warehouse; statements are parsed at most once."""
    parsed = warehouse.parsed_statements
    statements = (
        parsed.read()
        if parsed.exists()
        else materialize(warehouse.staged("statements").read())
    )
    return Transcripts(
        passages=statements.drop("c_transcriptid", "rn"),
        participations=warehouse.staged("participations").read(),
        participants=warehouse.staged("participants").read(),
        texts=statements.select("companyid", COMPONENT_ID_COLUMN, "componenttext"),
        bad_ids=(
            warehouse.staged_bad_ids.read()
            if warehouse.staged_bad_ids.exists()
            else None
        ),
    )


def prepare_transcripts_for_write(
    warehouse: Warehouse, transcripts: Transcripts, attempt: int = 1
) -> Transcripts:
    """Return the transcripts with failed companies removed and speakers canonicalized, ready to write.

    Failed companies are recorded in the failure ledger and as open failures, and the bad ids that caused
    the failures are quarantined.
    """
    if transcripts.bad_ids is not None:
        # Record a bad listing once, regardless of how many statements come from it.
        component_id = when(
            col("table_name") == "transcript_component", col(COMPONENT_ID_COLUMN)
        )
        bad_ids = transcripts.bad_ids.withColumns(
            {COMPONENT_ID_COLUMN: component_id, "attempt": lit(attempt)}
        )
        warehouse.bad_ids.insert_absent(bad_ids.distinct())
    failed = materialize(transcripts.failed_companies())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.failure_ledger.insert_absent(
            failed.withColumn("attempt", lit(attempt))
        ),
        lambda: warehouse.open_failures.insert_absent(
            failed.withColumn("retries", lit(0))
        ),
    )
    return canonicalize_speakers(transcripts.without(failed), warehouse.aliases())


def load_transcripts(
    warehouse: Warehouse, transcripts: Transcripts, attempt: int = 1
) -> Transcripts:
    """Merge the accepted transcripts into the graph, nodes first, and return them.

    Open failures of their companies are cleared once all writes have finished.
    """
    had_failures = warehouse.open_failures.exists()
    accepted = prepare_transcripts_for_write(warehouse, transcripts, attempt)
    num_buckets = _statement_buckets(warehouse, transcripts.passages)
    merge_nodes(
        warehouse,
        transcript_nodes(replace(accepted, partitions=num_buckets)),
        num_buckets,
    )
    merge_edges(warehouse, transcript_edges(accepted), num_buckets)
    if had_failures:
        warehouse.open_failures.delete(accepted.passages.select("companyid").distinct())
    return accepted


def ensure_transcript_graph(run: Run) -> None:
    """Load the transcripts of all companies, unless the graph's transcript tables already exist."""
    if not run.warehouse.has_graph(TRANSCRIPT_KINDS):
        load_transcripts(
            run.warehouse, prepare_load(run, get_or_build_company_master(run))
        )


def _statement_buckets(warehouse: Warehouse, passages: DataFrame) -> int | None:
    """Return the Statement table's existing or estimated bucket count; None if shuffle partitions suffice."""
    if not (folders := warehouse.graph_table("Statement").folders()):
        return estimate_sort_partitions(passages, passages.count())
    num_buckets = get_bucket_count(warehouse.spark, folders[0])
    return num_buckets if num_buckets > get_shuffle_partitions(passages) else None


def _is_large(transcripts: Transcripts) -> bool:
    return transcripts.passages.count() > MAX_PLAIN_STATEMENTS

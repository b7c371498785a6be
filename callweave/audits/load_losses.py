"""Reports on records that loads silently drop, skip or mix across transcript versions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    when,
)

from callweave.archive import open_archive
from callweave.operators.joins import salted_join
from callweave.operators.stacking import union_with_label
from callweave.plans.companies import DEFAULT_SINCE, build_companies, company_facts
from callweave.plans.graph import node_keys, transcript_edges
from callweave.plans.statements import (
    POSITION_COLUMN,
    company_listings,
    get_latest_passages,
    published_versions,
)
from callweave.sources.schemas import UPSTREAM_SOURCES
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize


def company_drop_reasons(
    spark: SparkSession, source_dir: str, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Report why companies with transcripts are excluded from the master table, and how many calls are lost."""
    sources = Sources.at(spark, source_dir)
    facts = company_facts(sources, since).select(
        "companyid", "reason", lit(True).alias("known")
    )
    recent_call_id = when(col("mostimportantdateutc") >= lit(since), col("keydevid"))
    # A company that appears only in listings before the cutoff has no row in company_facts.
    reason = when(col("known"), col("reason")).otherwise("no_recent_call")
    return (
        sources["transcript_detail"]
        .groupBy("companyid")
        .agg(count_distinct(recent_call_id).alias("calls_lost"))
        .join(facts, "companyid", "left")
        .select("companyid", reason.alias("reason"), "calls_lost")
        .dropna()
    )


def duplicate_component_counts(
    spark: SparkSession, source_dir: str, *, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Report per-company row counts at each stage of statement deduplication.

    ``joined_rows`` is the row count of the raw join of listings, passages and speakers, computed by
    multiplying counts. ``newest_rows`` remain after dropping superseded and repeated rows; of
    these, ``duplicates`` come from a version listed under multiple calls, and the rest are ``kept``.
    """
    sources = Sources.at(spark, source_dir).check(*UPSTREAM_SOURCES)
    listings = company_listings(
        sources, materialize(build_companies(sources, since)), since
    )
    speaker_counts = (
        sources["component_person"].groupBy("transcriptcomponentid").count()
    )
    passages_with_counts = sources["transcript_component"].join(
        speaker_counts, "transcriptcomponentid"
    )
    joined_counts = (
        published_versions(sources, listings)
        .join(
            passages_with_counts.groupBy("transcriptid").agg(
                F.sum("count").alias("count")
            ),
            "transcriptid",
        )
        .groupBy("companyid")
        .agg(F.sum(col("listings") * col("count")).alias("joined_rows"))
    )
    latest_counts = (
        get_latest_passages(sources, listings)
        .groupBy("companyid")
        .agg(
            F.sum("copies").alias("newest_rows"),
            F.sum(col("copies") - 1).alias("duplicates"),
            count("*").alias("kept"),
        )
    )
    return joined_counts.join(latest_counts, "companyid")


def mixed_version_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the calls whose statements come from more than one transcript version.

    Older passages fill positions missing from the latest version, and ``tail_statements`` counts those
    beyond its last position. These calls may contain duplicate or contradictory statements.
    """
    call_keys = ["companyid", "keydevid"]
    passages = open_archive(spark, source_dir).transcripts.passages.filter(
        col("keydevid").isNotNull()
    )
    versions = passages.groupBy(*call_keys, "transcriptid").agg(
        F.max(POSITION_COLUMN).alias("end")
    )
    calls = versions.groupBy(*call_keys).agg(
        count("*").alias("versions"),
        F.max("transcriptid").alias("newest_transcriptid"),
        max_by("end", "transcriptid").alias("end"),
    )
    is_older_version = col("transcriptid") < col("newest_transcriptid")
    return (
        salted_join(
            passages,
            calls.filter(col("versions") > 1),
            call_keys,
            spread_by=[POSITION_COLUMN],
        )
        .groupBy(*call_keys, "versions", "newest_transcriptid")
        .agg(
            count("*").alias("statements"),
            count_if(is_older_version).alias("older_statements"),
            count_if(is_older_version & (col(POSITION_COLUMN) > col("end"))).alias(
                "tail_statements"
            ),
        )
    )


def skipped_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dangling edges that the graph load skips because their call node is missing.

    ``src_isolated`` flags speakers and statements that are left with no edges as a result.
    """
    archive = open_archive(spark, source_dir)
    call_ids = node_keys(archive.calls_and_transcripts()[0], "dst")
    candidate_edges = union_with_label(transcript_edges(archive.loaded_transcripts))
    dangling_edges = materialize(
        candidate_edges.join(call_ids, "dst", "left_anti").distinct()
    )
    src_keys = ["kind", "src"]
    connected_nodes = (
        candidate_edges.join(call_ids, "dst", "left_semi").select(src_keys).distinct()
    )
    isolated_nodes = (
        dangling_edges.select(src_keys)
        .distinct()
        .join(connected_nodes, src_keys, "left_anti")
    )
    flags = isolated_nodes.withColumn("src_isolated", lit(True))
    return salted_join(
        dangling_edges, flags, src_keys, "left", spread_by=["dst"]
    ).fillna({"src_isolated": False})

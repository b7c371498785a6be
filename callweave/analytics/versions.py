"""Transcript revision history and point-in-time version lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from callweave.archive import DerivedArchive
from callweave.functions.text import digest
from callweave.operators.joins import SMALL_SALT_BUCKETS, salted_join
from callweave.operators.ranking import keep_first
from callweave.operators.sequence import with_previous
from callweave.plans.speakers import version_calls
from callweave.session import run_concurrently
from callweave.sources.schemas import MASTER_SOURCES
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize


def version_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff each transcript version against the previous one by passage position.

    Counts the positions that were ``added``, ``removed``, ``reworded`` or left ``unchanged``.
    Passages are compared by hash to avoid shuffling their text.
    """
    sources = Sources.at(spark, source_dir).check(
        "transcript_detail", "transcript_component"
    )
    passages = sources["transcript_component"].filter(col("componentorder").isNotNull())
    position_keys = ["transcriptid", "componentorder"]
    hashed_passages = passages.withColumn("wording", digest(col("componenttext")))
    first_per_position = keep_first(
        hashed_passages, position_keys, ["transcriptcomponentid"]
    )
    text_hashes, lagged_versions = run_concurrently(
        spark,
        lambda: materialize(first_per_position.select(*position_keys, "wording")),
        lambda: with_previous(
            version_calls(sources["transcript_detail"]), ["keydevid"], ["transcriptid"]
        ),
    )
    version_pairs = lagged_versions.select(
        "keydevid",
        "transcriptid",
        col("previous.transcriptid").alias("previous_transcriptid"),
    ).dropna()

    previous_hashes = text_hashes.toDF(
        "previous_transcriptid", "componentorder", "earlier_wording"
    )
    in_both = col("in_both").isNotNull()
    hashes_match = col("wording").eqNullSafe(col("earlier_wording"))
    diff_counts = (
        version_pairs.join(text_hashes, "transcriptid", "left")
        .join(
            previous_hashes.withColumn("in_both", lit(True)),
            ["previous_transcriptid", "componentorder"],
            "left",
        )
        .groupBy(*version_pairs.columns)
        .agg(
            (count("componentorder") - count("in_both")).alias("added"),
            count_if(in_both & ~hashes_match).alias("reworded"),
            count_if(in_both & hashes_match).alias("unchanged"),
        )
    )
    previous_counts = previous_hashes.groupBy("previous_transcriptid").count()
    removed_count = zeroifnull("count") - col("reworded") - col("unchanged")
    return diff_counts.join(previous_counts, "previous_transcriptid", "left").select(
        *version_pairs.columns,
        "added",
        removed_count.alias("removed"),
        "reworded",
        "unchanged",
    )


def call_versions_as_known(
    spark: SparkSession, source_dir: str, *, hours: int = 24
) -> DataFrame:
    """Find the latest transcript version available as of ``hours`` hours after each call.

    Using the final version in a study introduces look-ahead bias. Also returns the final version's
    ID, the first version's publication lag, and the as-of version's passage count.
    """
    sources = Sources.at(spark, source_dir).check(
        *MASTER_SOURCES, "transcript", "transcript_component"
    )
    calls = DerivedArchive(sources).calls.select("keydevid", "datetime_utc").dropna()
    publications = sources.publications().dropna()
    versions = version_calls(sources["transcript_detail"]).join(
        publications, "transcriptid"
    )
    created_time = col("created_utc")
    call_time = col("datetime_utc")
    within_cutoff = (
        unix_micros(created_time) - unix_micros(call_time) <= hours * 3_600_000_000
    )
    as_of_versions = (
        salted_join(
            versions,
            calls,
            ["keydevid"],
            spread_by=["transcriptid"],
            salts=SMALL_SALT_BUCKETS,
        )
        .groupBy("keydevid")
        .agg(
            F.max(when(within_cutoff, col("transcriptid"))).alias("known_transcriptid"),
            F.max("transcriptid").alias("final_transcriptid"),
            F.min(unix_seconds(created_time) - unix_seconds(call_time)).alias(
                "first_lag_seconds"
            ),
        )
    )
    passages_by_version = sources["transcript_component"].groupBy(
        col("transcriptid").alias("known_transcriptid")
    )
    all_calls = calls.join(as_of_versions, "keydevid", "left")
    calls_with_counts = salted_join(
        all_calls,
        passages_by_version.count(),
        ["known_transcriptid"],
        "left",
        spread_by=["keydevid"],
        salts=SMALL_SALT_BUCKETS,
    )
    return calls_with_counts.select(
        *as_of_versions.columns, zeroifnull("count").alias("known_passages")
    )

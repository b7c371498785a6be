"""Speaker-to-company relationships derived from all transcript versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from callweave.functions.text import clean_name
from callweave.operators.connectivity import group_by_shared_tags
from callweave.operators.joins import has_clustered_ids, join_by_id_run
from callweave.sources.schemas import ANALYSTS
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize

SPEAKER_SOURCES = ("transcript_detail", "transcript_component", "component_person")


def passages_by_speaker_type(sources: Sources, speaker_type: str) -> DataFrame:
    """Return the passages with at least one speaker row of the given type, without duplicating them."""
    sources.check(*SPEAKER_SOURCES)
    matching_speakers = sources["component_person"].filter(
        col("speakertypename") == speaker_type
    )
    component_ids = matching_speakers.select("transcriptcomponentid").distinct()
    return sources["transcript_component"].join(
        component_ids, "transcriptcomponentid", "left_semi"
    )


def version_speakers(sources: Sources, speaker_type: str) -> DataFrame:
    """Return the distinct ``(transcriptid, person_id)`` pairs for the given speaker type."""
    passages = passages_by_speaker_type(sources, speaker_type)
    speakers = passages.select(
        "transcriptid", col("transcriptpersonid").alias("person_id")
    )
    return speakers.filter(col("person_id").isNotNull()).distinct()


def version_companies(sources: Sources) -> DataFrame:
    """Return the distinct ``(transcriptid, companyid)`` pairs in the listings."""
    listings = sources["transcript_detail"].filter(col("companyid").isNotNull())
    return listings.select("transcriptid", "companyid").distinct()


def version_calls(listings: DataFrame) -> DataFrame:
    """Return the distinct ``(transcriptid, keydevid)`` pairs in the listings."""
    return (
        listings.filter(col("keydevid").isNotNull())
        .select("transcriptid", "keydevid")
        .distinct()
    )


def version_dates(listings: DataFrame) -> DataFrame:
    """Return each transcript version's earliest listing date as ``call_date``, omitting undated versions."""
    dated_listings = listings.filter(col("mostimportantdateutc").isNotNull())
    return dated_listings.groupBy("transcriptid").agg(
        F.min("mostimportantdateutc").alias("call_date")
    )


def build_coverage(sources: Sources) -> DataFrame:
    """Return the distinct call count and the first and last call dates per analyst and company."""
    listings = (
        sources["transcript_detail"]
        .filter(col("companyid").isNotNull() & col("keydevid").isNotNull())
        .groupBy("transcriptid", "companyid", "keydevid")
        .agg(
            F.min("mostimportantdateutc").alias("first_date"),
            F.max("mostimportantdateutc").alias("last_date"),
        )
    )
    return (
        version_speakers(sources, ANALYSTS)
        .join(listings, "transcriptid")
        .groupBy(col("person_id").alias("analyst_id"), "companyid")
        .agg(
            count_distinct("keydevid").alias("calls"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def analysts_by_company(sources: Sources) -> DataFrame:
    """Return analyst coverage as ``(companyid, analyst_id)`` pairs."""
    return build_coverage(sources).select("companyid", "analyst_id")


def identity_groups(sources: Sources) -> DataFrame:
    """Transitively group speaker ids that share a cleaned name and company; each group's lowest id is canonical."""
    sources.check(*SPEAKER_SOURCES)
    person_id = col("transcriptpersonid")
    name = col("transcriptpersonname")
    join_key = "transcriptcomponentid"
    passages = sources["transcript_component"].filter(person_id.isNotNull())
    speaker_names = sources["component_person"].select(join_key, name).dropna()
    if has_clustered_ids(speaker_names, join_key):
        passages_with_names = join_by_id_run(passages, speaker_names, join_key)
    else:
        passages_with_names = passages.join(speaker_names.distinct(), join_key)
    cleaned_names = (
        passages_with_names.select("transcriptid", person_id, name)
        .distinct()
        .join(version_companies(sources), "transcriptid")
        .select(person_id, "companyid", clean_name(name).alias("name"))
    )
    match_keys = materialize(cleaned_names.distinct()).filter(col("name") != "")
    groups = group_by_shared_tags(match_keys.select(person_id).distinct(), match_keys)
    return groups.toDF("person_id", "canonical_id", "group_size")

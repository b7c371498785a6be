"""Relationships between call speakers, and between companies that share speakers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, try_divide, zeroifnull

from callweave.archive import open_archive
from callweave.network.structure import attendance
from callweave.operators.connectivity import group_by_shared_tags
from callweave.operators.joins import salted_join
from callweave.operators.similarity import multi_member_overlaps
from callweave.operators.triangles import count_triangles
from callweave.plans.speakers import (
    SPEAKER_SOURCES,
    identity_groups,
    version_companies,
    version_speakers,
)
from callweave.sources.schemas import EXECUTIVES
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize


def co_participation_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the pairs of people who have been on two or more calls together.

    ``shared_companies`` distinguishes colleagues, who share calls at one company, from people who do at many.
    """
    graph = open_archive(spark, source_dir).graph
    call_owners = graph["ARRANGED"].toDF("companyid", "member")
    shared_calls = salted_join(
        multi_member_overlaps(attendance(graph)),
        call_owners,
        ["member"],
        spread_by=["a", "b"],
    )
    pairs = shared_calls.groupBy(
        col("a").alias("person_a"), col("b").alias("person_b")
    ).agg(
        count("*").alias("shared_calls"),
        count_distinct("companyid").alias("shared_companies"),
    )
    return pairs.filter(col("shared_calls") > 1)


def participant_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute local clustering coefficients, which separate members of tight groups from bridges.

    Two people are linked if they have been on two or more calls together. ``clustering`` is the
    fraction of pairs of a person's neighbours that are linked to each other.
    """
    shared_calls = multi_member_overlaps(
        attendance(open_archive(spark, source_dir).graph)
    )
    edges = (
        shared_calls.groupBy("a", "b").count().filter(col("count") > 1).select("a", "b")
    )
    triangle_counts = count_triangles(edges).toDF(
        "person_id", "neighbours", "triangles"
    )
    max_triangles = col("neighbours") / 2 * (col("neighbours") - 1)
    return triangle_counts.withColumn(
        "clustering", zeroifnull(try_divide("triangles", max_triangles))
    )


def executive_linked_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group companies into connected components linked by shared executive speakers."""
    sources = Sources.at(spark, source_dir).check(*SPEAKER_SOURCES)
    company_versions = version_companies(sources)
    appearances = version_speakers(sources, EXECUTIVES).join(
        company_versions, "transcriptid"
    )
    executives = materialize(appearances.select("companyid", "person_id").distinct())
    groups = group_by_shared_tags(
        company_versions.select("companyid").distinct(), executives
    )
    return groups.withColumnRenamed("node", "companyid")


def participant_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find speaker ids that probably belong to one person, so that their nodes can be merged.

    Ids match if they appear under the same name, ignoring case and whitespace, at the same company.
    Matching is transitive, and the lowest id is the group's canonical id.
    """
    return identity_groups(Sources.at(spark, source_dir))

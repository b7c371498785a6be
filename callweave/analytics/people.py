"""Analytics on analyst coverage and executive moves between companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    when,
    zeroifnull,
)

from callweave.archive import open_archive
from callweave.operators.joins import SMALL_SALT_BUCKETS, salted_join
from callweave.operators.ranking import top_k
from callweave.operators.sequence import with_previous
from callweave.plans.calls import CALL_ORDER
from callweave.plans.speakers import SPEAKER_SOURCES, build_coverage, version_speakers
from callweave.sources.schemas import ANALYSTS, EXECUTIVES
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize


def analyst_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the companies each analyst covers, with call counts and coverage periods."""
    return build_coverage(Sources.at(spark, source_dir))


def coverage_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the analysts that a company has ``kept``, ``gained`` and ``lost`` since its previous call."""
    turns = (
        open_archive(spark, source_dir).turns().filter(col("datetime_utc").isNotNull())
    )
    analyst_id = when(col("speaker_type") == ANALYSTS, col("person_id")).alias(
        "analyst"
    )
    attendance = materialize(
        turns.select("companyid", *CALL_ORDER, analyst_id).distinct()
    )
    analyst_counts = attendance.groupBy("companyid", *CALL_ORDER).agg(
        count("analyst").alias("analysts")
    )
    call_pairs = (
        with_previous(analyst_counts, ["companyid"], CALL_ORDER, ["analysts"])
        .filter(col("previous").isNotNull())
        .withColumn("previous_keydevid", col("previous.keydevid"))
    )
    call_analysts = attendance.select("keydevid", "analyst").dropna()
    retained_per_call = (
        call_analysts.join(call_pairs, "keydevid")
        .join(
            call_analysts.toDF("previous_keydevid", "analyst"),
            ["previous_keydevid", "analyst"],
            "left_semi",
        )
        .groupBy("keydevid")
        .count()
    )
    retained_count = zeroifnull("count")
    return call_pairs.join(retained_per_call, "keydevid", "left").select(
        "keydevid",
        "companyid",
        "previous_keydevid",
        retained_count.alias("kept"),
        (col("analysts") - retained_count).alias("gained"),
        (col("previous.analysts") - retained_count).alias("lost"),
    )


def executive_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect executive moves between companies based on the calls they speak on.

    Joint calls are excluded because the executive's company is ambiguous. ``gap_days`` is
    negative when the two tenures overlap.
    """
    sources = Sources.at(spark, source_dir).check(*SPEAKER_SOURCES)
    versions = (
        sources["transcript_detail"]
        .filter(col("companyid").isNotNull())
        .groupBy("transcriptid")
        .agg(
            when(F.min("companyid") == F.max("companyid"), F.min("companyid")).alias(
                "companyid"
            ),
            F.min("mostimportantdateutc").alias("first_date"),
            F.max("mostimportantdateutc").alias("last_date"),
        )
        .dropna()
    )
    executives = version_speakers(sources, EXECUTIVES)
    tenures = (
        salted_join(
            executives,
            versions,
            ["transcriptid"],
            spread_by=["person_id"],
            salts=SMALL_SALT_BUCKETS,
        )
        .groupBy("person_id", "companyid")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    moves = with_previous(
        tenures, ["person_id"], ["first_date", "companyid"], ["last_date"]
    )
    return moves.filter(col("previous").isNotNull()).select(
        "person_id",
        col("previous.companyid").alias("from_companyid"),
        col("companyid").alias("to_companyid"),
        col("previous.last_date").alias("left_on"),
        col("first_date").alias("joined_on"),
        datediff("first_date", "previous.last_date").alias("gap_days"),
    )


def top_analysts_by_industry(
    spark: SparkSession, source_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank each industry's most active analysts by call count, then by question count."""
    turns = open_archive(spark, source_dir).turns("industry")
    questions = turns.filter(
        (col("speaker_type") == ANALYSTS) & col("person_id").isNotNull()
    )
    # Each call has one owner, so per-company call counts can be summed without double counting.
    company_activity = questions.groupBy("industry", "person_id", "companyid").agg(
        count_distinct("keydevid").alias("calls"), count("*").alias("questions")
    )
    industry_activity = company_activity.groupBy("industry", "person_id").agg(
        F.sum("calls").alias("calls"),
        count("*").alias("companies"),
        F.sum("questions").alias("questions"),
    )
    order_by = [desc("calls"), desc("questions"), "person_id"]
    ranked = top_k(industry_activity, ["industry"], order_by, top, "analyst_rank")
    return ranked.select(
        "industry", "analyst_rank", "person_id", "calls", "companies", "questions"
    )

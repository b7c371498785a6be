"""Approximate aggregations using fixed-size sketches, which each task builds before the shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    size,
    year,
)

from callweave.functions.text import terms
from callweave.operators.joins import SMALL_SALT_BUCKETS, salted_join
from callweave.plans.companies import profiles_with_country
from callweave.plans.speakers import passages_by_speaker_type, version_dates
from callweave.sources.schemas import ANALYSTS
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch has a maximum error of 3.5 / counters times the total count. This many
# counters per potentially frequent phrase keep the error below a fifth of the threshold.
_COUNTERS_PER_FREQUENT_PHRASE = 20


def approx_distinct_speakers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct speakers per country, by year and across ``all`` years.

    The yearly sketches are persisted. Unlike distinct counts they are mergeable, so any other year
    range or group of countries can be queried later without rescanning the passages.
    """
    sources = Sources.at(spark, source_dir)
    sources.check(
        "transcript_detail", "transcript_component", "company_profile", "country_geo"
    )
    countries = profiles_with_country(sources).select("companyid", "country").dropna()
    listings = sources["transcript_detail"].withColumn(
        "year", year("mostimportantdateutc")
    )
    listings_with_country = salted_join(
        listings, countries, ["companyid"], spread_by=["transcriptid"]
    )
    versions = (
        listings_with_country.select("transcriptid", "country", "year")
        .dropna()
        .distinct()
    )
    speakers = (
        sources["transcript_component"]
        .select("transcriptid", "transcriptpersonid")
        .dropna()
    )
    sketch = hll_sketch_agg("transcriptpersonid", _HLL_PRECISION).alias("sketch")
    sketches = (
        speakers.distinct()
        .join(versions, "transcriptid")
        .groupBy("country", "year")
        .agg(sketch)
    )
    yearly_sketches = Warehouse(spark, warehouse_dir).publish(
        "research/speaker_sketches", sketches
    )
    periods = explode(array(col("year").cast("string"), lit("all")))
    return (
        yearly_sketches.withColumn("period", periods)
        .groupBy("country", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("speakers"))
    )


def approx_passage_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate passage length quantiles per speaker type, for sizing upload batches."""
    sources = Sources.at(spark, source_dir).check(
        "transcript_component", "component_person"
    )
    speaker_types = sources["component_person"].select(
        "transcriptcomponentid", "speakertypename"
    )
    lengths = (
        sources["transcript_component"]
        .filter(col("componenttext").isNotNull())
        .select("transcriptcomponentid", length("componenttext").alias("length"))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "length", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        lengths.join(speaker_types.dropna().distinct(), "transcriptcomponentid")
        .groupBy("speakertypename")
        .agg(
            count("*").alias("passages"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("length").alias("max_length"),
        )
    )


def approx_frequent_question_phrases(
    spark: SparkSession, source_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Estimate the most frequent bigrams in analyst questions per year.

    Returns every bigram that makes up at least ``min_share`` of the year's total, and none below
    half that share. The full bigram table is never materialized or shuffled.
    """
    sources = Sources.at(spark, source_dir)
    questions = passages_by_speaker_type(sources, ANALYSTS)
    dates = version_dates(sources["transcript_detail"])
    passage_key = "transcriptcomponentid"
    dated_questions = salted_join(
        questions,
        dates,
        ["transcriptid"],
        spread_by=[passage_key],
        salts=SMALL_SALT_BUCKETS,
    )
    question_years = materialize(
        dated_questions.select(passage_key, year("call_date").alias("year"))
    )
    bigrams = arrays_zip("terms", F.slice("terms", 2, size("terms")))
    phrases = (
        sources["transcript_component"]
        .filter(col("componenttext").isNotNull())
        .join(question_years, passage_key)
        .select("year", terms(col("componenttext")).alias("terms"))
        .select("year", inline(bigrams).alias("first", "second"))
        .filter(col("second").isNotNull())
        .select("year", concat_ws(" ", "first", "second").alias("phrase"))
    )
    num_candidates = math.ceil(2 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_FREQUENT_PHRASE / min_share)
    top_phrases = phrases.groupBy("year").agg(
        count("*").alias("total"),
        expr(f"approx_top_k(phrase, {num_candidates}, {num_counters})").alias(
            "frequent"
        ),
    )
    return (
        top_phrases.select(
            "year", "total", inline("frequent").alias("phrase", "occurrences")
        )
        .filter(col("occurrences") >= 0.75 * min_share * col("total"))
        .drop("total")
    )

"""Deduplicate listings to one row per call and assign each call to a known company."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from callweave.functions.conditions import first_matching_condition
from callweave.functions.times import (
    calendar_period,
    make_utc_timestamp,
    is_time_of_day,
)
from callweave.operators.joins import salted_join
from callweave.operators.ranking import keep_first
from callweave.sources.tables import Sources

CALL_COLUMNS = ["keydevid", "companyid", "title", "quarter", "year", "datetime_utc"]

# Sort keys for ordering a company's calls chronologically.
CALL_ORDER = ["datetime_utc", "keydevid"]

# Skip reasons that indicate a data quality problem rather than intentional filtering.
DEFECT_REASONS = ("null_call_id", "null_title", "bad_time")


def get_listings_between(
    sources: Sources, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return the listings for calls held from ``start_date`` to ``end_date``, inclusive."""
    call_date = col("mostimportantdateutc")
    listings = sources["transcript_detail"].filter(call_date >= lit(start_date))
    return listings if end_date is None else listings.filter(call_date <= lit(end_date))


def flag_known_companies(
    df: DataFrame, companies: DataFrame, spread_by: str
) -> DataFrame:
    """Add a boolean ``known`` column indicating whether ``companyid`` exists in ``companies``."""
    known_companies = companies.select("companyid", lit(True).alias("known"))
    flagged = salted_join(
        df, known_companies, ["companyid"], "left", spread_by=[spread_by]
    )
    return flagged.fillna({"known": False})


def call_candidates(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the latest listing per company and call, with a rejection ``reason``.

    The reason is null for valid candidates. An invalid listing never falls back to an older one,
    because the older values have been superseded.
    """
    latest_listings = keep_first(
        listings.drop("companyname"),
        ["companyid", "keydevid"],
        [
            desc("transcriptid"),
            "headline",
            "mostimportantdateutc",
            "mostimportanttimeutc",
        ],
    )
    reason = first_matching_condition(
        unknown_company=~col("known"),
        null_call_id=col("keydevid").isNull(),
        null_title=col("headline").isNull(),
        bad_time=~is_time_of_day(col("mostimportanttimeutc")),
    )
    return (
        flag_known_companies(latest_listings, companies, "keydevid")
        .withColumn("reason", reason)
        .drop("known")
    )


def assign_call_owners(candidates: DataFrame) -> DataFrame:
    """Return one row per call, assigning joint calls to the lowest ``companyid`` with a valid listing."""
    owners = keep_first(
        candidates.filter(col("reason").isNull()), ["keydevid"], ["companyid"]
    )
    call_timestamp = make_utc_timestamp(
        col("mostimportantdateutc"), col("mostimportanttimeutc")
    )
    return (
        owners.withColumns({"title": col("headline"), "datetime_utc": call_timestamp})
        .withColumns(calendar_period(col("datetime_utc")))
        .select(CALL_COLUMNS)
    )


def skipped_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidates excluded by ``assign_call_owners``, each with its ``reason``."""
    valid_candidates = candidates.filter(col("reason").isNull())
    owners = valid_candidates.groupBy("keydevid").agg(
        F.min("companyid").alias("companyid")
    )
    non_owners = valid_candidates.join(owners, ["keydevid", "companyid"], "left_anti")
    return (
        candidates.filter(col("reason").isNotNull())
        .unionByName(non_owners.withColumn("reason", lit("other_owner")))
        .select("companyid", "keydevid", "transcriptid", "headline", "reason")
    )


def with_owner(calls: DataFrame, companies: DataFrame, *columns: str) -> DataFrame:
    """Enrich each call with the given columns from its owning company."""
    owners = companies.select("companyid", *columns)
    joined = salted_join(calls, owners, ["companyid"], spread_by=["keydevid"])
    return joined.select(*calls.columns, *columns)

"""Build the company master: one complete row per company with its name, ticker, country and industry."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from callweave.functions.conditions import first_matching_condition
from callweave.operators.keys import add_missing_columns
from callweave.operators.stacking import union_with_label
from callweave.sources.schemas import MASTER_SOURCES
from callweave.sources.tables import Sources

DEFAULT_SINCE = date(2014, 1, 1)

COMPANY_COLUMNS = ["companyid", "companyname", "symbol", "country", "industry"]

# The companystatustypeid of a company that is still in business.
OPERATING_STATUS = 1

# Default values for company master columns that are absent from an extract's schema.
PLACEHOLDERS = {"country": "Unknown country", "industry": "Unknown industry"}


def build_companies(sources: Sources, since: date = DEFAULT_SINCE) -> DataFrame:
    """Return the companies that held a call after ``since`` and have all required attributes."""
    return (
        company_facts(sources, since)
        .filter(col("reason").isNull())
        .select(COMPANY_COLUMNS)
    )


def company_facts(sources: Sources, since: date) -> DataFrame:
    """Return each company's attributes, with a rejection ``reason`` if they are incomplete.

    The name comes from the latest listing dated strictly after ``since``. City and status are
    required but not included in the output. The sources are unioned and aggregated once rather
    than joined, which avoids fan-out between a company's listings and symbols.
    """
    sources.check(*MASTER_SOURCES)
    recent_listings = sources["transcript_detail"].filter(
        col("mostimportantdateutc") > lit(since)
    )
    attribute_dfs = {
        "listing": recent_listings.select("companyid", "transcriptid", "companyname"),
        "symbol": active_symbols(sources),
        "profile": profiles_with_country(sources),
        "industry": industry_tags(sources),
    }
    listing_sort_key = struct(
        bitwise_not("transcriptid"), isnull("companyname"), "companyname"
    )
    companies = (
        union_with_label(attribute_dfs, "fact")
        .groupBy("companyid")
        .agg(
            F.min(when(col("fact") == "listing", listing_sort_key)).alias("listing"),
            shortest_symbol().alias("symbol"),
            bool_or(col("fact") == "profile").alias("profiled"),
            *(
                F.max(name).alias(name)
                for name in ("country", "city", "companystatustypeid")
            ),
            primary_industry()["industry"].alias("industry"),
        )
        .withColumn("companyname", col("listing.companyname"))
    )
    reason = first_matching_condition(
        no_recent_call=isnull("listing"),
        no_symbol=isnull("symbol"),
        no_profile=~col("profiled"),
        no_country=isnull("country"),
        no_industry=isnull("industry"),
        null_city=isnull("city"),
        null_status=isnull("companystatustypeid"),
        null_name=isnull("companyname"),
    )
    return companies.select(*COMPANY_COLUMNS, reason.alias("reason"))


def closed_companies(sources: Sources) -> DataFrame:
    """Return the ``companyid`` of each company with a known, non-operating status."""
    return (
        sources["company_profile"]
        .filter(col("companystatustypeid") != OPERATING_STATUS)
        .select("companyid")
    )


def companies_from_ids(spark: SparkSession, company_ids: Sequence[int]) -> DataFrame:
    """Create a DataFrame of the distinct ids in a single ``companyid`` column."""
    return spark.createDataFrame(
        [(companyid,) for companyid in set(company_ids)], "companyid bigint"
    )


def active_symbols(sources: Sources) -> DataFrame:
    """Return ``companyid`` and ``symbol`` for every active symbol, including duplicates."""
    active = sources["company_symbol"].filter(col("activeflag") == 1)
    return (
        active.select("relatedcompanyid", "symbolvalue")
        .toDF("companyid", "symbol")
        .dropna()
    )


def shortest_symbol() -> Column:
    """Aggregate to the shortest ``symbol``, breaking ties alphabetically; long ones are mostly bonds and codes."""
    return F.min(when(isnotnull("symbol"), struct(length("symbol"), "symbol")))[
        "symbol"
    ]


def profiles_with_country(sources: Sources) -> DataFrame:
    """Return the company profiles with their ``country``, which is null if unknown."""
    return sources["company_profile"].join(sources["country_geo"], "countryid", "left")


def industry_tags(sources: Sources) -> DataFrame:
    """Return each company's industry tags that have both a ``siccode`` and an ``industry`` description."""
    sic_lookup = (
        sources["industry_sic"].dropna().withColumnRenamed("sicdescription", "industry")
    )
    return sources["company_industry"].join(sic_lookup, "subtypeid").drop("subtypeid")


def primary_industry() -> Column:
    """Aggregate industry tags to the ``(siccode, industry)`` struct with the lowest SIC code."""
    return F.min(when(isnotnull("siccode"), struct("siccode", "industry")))


def add_missing_company_columns(extract: DataFrame) -> DataFrame:
    """Add placeholder country and industry columns to a company extract if they are missing."""
    return add_missing_columns(extract, PLACEHOLDERS)

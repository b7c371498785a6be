"""Analytics on call timing, fiscal periods and company name history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping_id,
    lag,
    lead,
    regexp_extract,
    when,
)

from callweave.archive import open_archive
from callweave.functions.times import quarter_number, utc_date
from callweave.operators.ranking import keep_first
from callweave.operators.sequence import with_previous
from callweave.plans.calls import CALL_ORDER, with_owner
from callweave.sources.tables import Sources

_FISCAL_PERIOD_PATTERN = "Q([1-4]) ([0-9]{4}) Earnings Call"


def call_volume_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count calls and distinct companies by country, industry, year and quarter, with subtotals.

    ``depth`` is the number of grouping columns; it distinguishes subtotals from calls with a null timestamp.
    """
    archive = open_archive(spark, source_dir)
    rollup_columns = ["country", "industry", "year", "quarter"]
    return (
        with_owner(archive.calls, archive.companies, "country", "industry")
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("calls"),
            count_distinct("companyid").alias("companies"),
        )
        .select("depth", *rollup_columns, "calls", "companies")
    )


def company_call_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the days elapsed and quarters skipped between each company's consecutive calls."""
    timestamped_calls = open_archive(spark, source_dir).calls.filter(
        col("datetime_utc").isNotNull()
    )
    calls = timestamped_calls.select(
        "companyid", *CALL_ORDER, _calendar_quarter().alias("period")
    )
    gap_days = datediff(
        utc_date(col("datetime_utc")), utc_date(col("previous.datetime_utc"))
    )
    gap_quarters = col("period") - col("previous.period")
    return with_previous(calls, ["companyid"], CALL_ORDER, ["period"]).select(
        "keydevid",
        "companyid",
        col("previous.keydevid").alias("previous_keydevid"),
        gap_days.alias("days_since"),
        when(gap_quarters == 0, 0)
        .otherwise(gap_quarters - 1)
        .alias("quarters_skipped"),
    )


def fiscal_period_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the fiscal quarter from each call's title and compute its offset from the calendar quarter.

    The master table records the quarter a call was held in, which is rarely the one it reports on.
    """
    fiscal_quarter, fiscal_year = (
        regexp_extract("title", _FISCAL_PERIOD_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return open_archive(spark, source_dir).calls.select(
        "keydevid",
        "companyid",
        fiscal_year.alias("fiscal_year"),
        fiscal_quarter.alias("fiscal_quarter"),
        (_calendar_quarter() - quarter_number(fiscal_year, fiscal_quarter)).alias(
            "lag_quarters"
        ),
    )


def company_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of company names; the master table keeps only one name per company."""
    listings = Sources.at(spark, source_dir)["transcript_detail"]
    dated_names = listings.select(
        "companyid",
        col("mostimportantdateutc").alias("valid_from"),
        "companyname",
        "transcriptid",
    ).dropna()
    daily_names = keep_first(
        dated_names, ["companyid", "valid_from"], [desc("transcriptid"), "companyname"]
    )
    # Deduplicating to one row per day bounds the window partition size, even for the largest company.
    company_window = Window.partitionBy("companyid").orderBy("valid_from")
    name_changed = ~col("companyname").eqNullSafe(
        lag("companyname").over(company_window)
    )
    name_changes = daily_names.withColumn("renamed", name_changed).filter("renamed")
    valid_to = lead("valid_from").over(company_window).alias("valid_to")
    return name_changes.select("companyid", "valid_from", valid_to, "companyname")


def _calendar_quarter() -> Column:
    return quarter_number(col("year"), col("quarter"))

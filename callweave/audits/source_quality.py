"""Data quality checks to run on the source tables before a load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from callweave.functions.conditions import total
from callweave.functions.text import is_blank
from callweave.operators.joins import salted_join
from callweave.operators.keys import find_duplicate_keys
from callweave.operators.stacking import union_with_label
from callweave.plans.companies import active_symbols, shortest_symbol
from callweave.plans.speakers import SPEAKER_SOURCES
from callweave.sources.schemas import UPSTREAM_SOURCES
from callweave.sources.tables import Sources

# Each entry is (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("transcript_detail", "transcriptid", "transcript", "transcriptid"),
    ("transcript_detail", "companyid", "company_profile", "companyid"),
    ("transcript_component", "transcriptid", "transcript_detail", "transcriptid"),
    (
        "transcript_component",
        "transcriptcomponentid",
        "component_person",
        "transcriptcomponentid",
    ),
    (
        "component_person",
        "transcriptcomponentid",
        "transcript_component",
        "transcriptcomponentid",
    ),
    ("company_symbol", "relatedcompanyid", "company_profile", "companyid"),
    ("company_profile", "countryid", "country_geo", "countryid"),
    ("company_industry", "companyid", "company_profile", "companyid"),
    ("company_industry", "subtypeid", "industry_sic", "subtypeid"),
)


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the schemas of the nine source tables and profile every column.

    Returns the row, null, blank and exact distinct counts and the maximum string length per column.
    """
    sources = Sources.at(spark, source_dir).check(*UPSTREAM_SOURCES)
    return union_with_label(
        {table: profile_columns(sources[table]) for table in UPSTREAM_SOURCES},
        "table_name",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile all columns of a DataFrame in a single pass, returning one row per column."""
    profiles = []
    for name, data_type in df.dtypes:
        column = col(name)
        string_column = column if data_type == "string" else lit(None).cast("string")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(column.isNull()).alias("null_count"),
                count_if(is_blank(string_column)).alias("blank_count"),
                count_distinct(column).alias("distinct_count"),
                F.max(length(string_column)).alias("max_length"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def source_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity by counting the rows with a null or dangling value for each foreign key."""
    sources = Sources.at(spark, source_dir).check(*UPSTREAM_SOURCES)
    return reduce(
        DataFrame.union,
        (_audit_foreign_key(sources, *foreign_key) for foreign_key in FOREIGN_KEYS),
    )


def unique_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate source keys, whose rows a load has to deduplicate.

    The uniqueness rules are: one ``listing`` per transcript version and company, one ``call_owner`` per call,
    one ``company_name`` per company, one passage per ``passage_position`` and one ``passage_speaker`` per passage.
    """
    sources = Sources.at(spark, source_dir).check(*SPEAKER_SOURCES)
    listings = sources["transcript_detail"]
    rules = {
        "listing": (listings, ["transcriptid", "companyid"]),
        "call_owner": (
            listings.select("keydevid", "companyid").dropna().distinct(),
            ["keydevid"],
        ),
        "company_name": (
            listings.select("companyid", "companyname").dropna().distinct(),
            ["companyid"],
        ),
        "passage_position": (
            sources["transcript_component"],
            ["transcriptid", "componentorder"],
        ),
        "passage_speaker": (sources["component_person"], ["transcriptcomponentid"]),
    }
    violations = {
        rule: find_duplicate_keys(df, key_columns).select(
            concat_ws("/", *key_columns).alias("key_value"), "copies"
        )
        for rule, (df, key_columns) in rules.items()
    }
    return union_with_label(violations, "rule")


def symbol_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the ticker symbol selected for each company.

    The company master uses the shortest active symbol. This reports it alongside the alphabetically first
    four-character symbol (the usual ticker length) and counts the other companies with the same selected symbol.
    """
    sources = Sources.at(spark, source_dir).check("company_profile", "company_symbol")
    symbol_summary = (
        active_symbols(sources)
        .groupBy("companyid")
        .agg(
            count_distinct("symbol").alias("active_symbols"),
            shortest_symbol().alias("symbol"),
            F.min(when(length("symbol") == 4, col("symbol"))).alias("four_char_symbol"),
        )
    )
    companies = (
        sources["company_profile"]
        .select("companyid")
        .join(symbol_summary, "companyid", "left")
    )
    symbol_counts = companies.groupBy("symbol").agg((count("*") - 1).alias("sharers"))
    shared_symbols = symbol_counts.filter(col("sharers") > 0)
    audited = salted_join(
        companies, shared_symbols, ["symbol"], "left", spread_by=["companyid"]
    )
    return audited.select(*companies.columns, "sharers").fillna(
        0, ["active_symbols", "sharers"]
    )


def speaker_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find speaker ids with conflicting names or types, whose node properties depend on load order.

    Returns each such speaker's most frequent name and type by passage count.
    """
    sources = Sources.at(spark, source_dir).check(
        "transcript_component", "component_person"
    )
    # Unpivot each passage into its distinct names and types, plus a marker row used to count passages.
    attributes = (
        sources["component_person"]
        .toDF("transcriptcomponentid", "name", "type")
        .withColumn("passage", lit(""))
        .unpivot("transcriptcomponentid", None, "fact", "value")
        .filter(col("value").isNotNull())
        .distinct()
    )
    speakers = sources["transcript_component"].filter(
        col("transcriptpersonid").isNotNull()
    )
    grouped = attributes.join(speakers, "transcriptcomponentid").groupBy(
        "transcriptpersonid", "fact", "value"
    )
    is_name, is_type, is_passage = (
        col("fact") == attribute for attribute in ("name", "type", "passage")
    )
    most_frequent_first = struct(-col("count"), "value")
    return (
        grouped.count()
        .groupBy("transcriptpersonid")
        .agg(
            count_if(is_name).alias("names"),
            count_if(is_type).alias("types"),
            F.sum(when(is_passage, col("count"))).alias("passages"),
            F.min(when(is_name, most_frequent_first))["value"].alias("usual_name"),
            F.min(when(is_type, most_frequent_first))["value"].alias("usual_type"),
        )
        .filter((col("names") > 1) | (col("types") > 1))
    )


def _audit_foreign_key(
    sources: Sources,
    child_table: str,
    child_column: str,
    parent_table: str,
    parent_column: str,
) -> DataFrame:
    child_key_counts = (
        sources[child_table].groupBy(col(child_column).alias("value")).count()
    )
    parent_keys = (
        sources[parent_table].select(col(parent_column).alias("value")).distinct()
    )
    joined = child_key_counts.join(
        parent_keys.withColumn("known", lit(True)), "value", "left"
    )
    is_dangling = col("value").isNotNull() & col("known").isNull()
    return joined.agg(
        lit(child_table).alias("child_table"),
        lit(parent_table).alias("parent_table"),
        total("count").alias("child_rows"),
        total(when(col("value").isNull(), col("count"))).alias("null_rows"),
        total(when(is_dangling, col("count"))).alias("dangling_rows"),
        count_if(is_dangling).alias("dangling_values"),
    )

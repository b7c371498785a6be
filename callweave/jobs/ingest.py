"""Ingestion of the upstream tables into a landing directory of typed source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from callweave.functions.conditions import first_matching_condition, total
from callweave.operators.keys import require_empty
from callweave.operators.stacking import union_with_label
from callweave.session import map_concurrently
from callweave.sources.jdbc import DEFAULT_CONNECTIONS
from callweave.sources.schemas import (
    UPSTREAM_SOURCES,
    conform_to_schema,
    build_id_casts,
)
from callweave.sources.tables import Sources, quarantine_path, read_raw, table_path
from callweave.storage.scratch import materialize, scratch_path


def ingest_upstream_sources(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    *,
    table_names: Mapping[str, str] | None = None,
    connections: int = DEFAULT_CONNECTIONS,
    strict: bool = False,
) -> DataFrame:
    """Copy the nine upstream tables to a new landing directory, cast to the schemas downstream jobs expect.

    ``table_names`` maps tables to their upstream names, and ``connections`` sets the number of JDBC
    connections per table. Ids may be strings, decimals or doubles. Rows with an id that is not an exact
    64-bit integer are written to ``quarantine/<table>`` with a ``reason``; if ``strict``, they fail the job
    before anything is landed. Downstream loads also read the quarantine and skip the affected companies.

    Returns control totals per landed column for reconciliation with upstream: the table's landed and
    rejected row counts, the null count, and the exact sum of the integer values or string lengths.
    """
    landing_path = landing_dir or scratch_path(spark)

    def read_upstream(table: str) -> DataFrame:
        df = read_raw(
            spark, source_dir, table, table_names=table_names, connections=connections
        )
        declared_columns = _cast_to_schema(df, table).columns
        df = df.select(declared_columns)
        # Read JDBC tables only once so that landed and rejected rows come from the same snapshot.
        return materialize(df) if source_dir.startswith("jdbc:") else df

    def get_rejected_rows(table: str) -> DataFrame:
        return (
            upstream[table]
            .withColumn("reason", _rejection_reason(upstream[table], table))
            .dropna(subset=["reason"])
        )

    def validate_table(table: str) -> int:
        rejected_count = get_rejected_rows(table).count()
        if strict and rejected_count:
            require_empty(get_rejected_rows(table), f"rows in {table}")
        return rejected_count

    def write_table(table: str) -> DataFrame:
        df = upstream[table]
        _cast_to_schema(
            df.filter(_rejection_reason(df, table).isNull()), table
        ).write.parquet(table_path(landing_path, table))
        if rejected_counts[table]:
            get_rejected_rows(table).write.parquet(
                table_path(quarantine_path(landing_path), table)
            )
        return _control_totals(
            Sources.at(spark, landing_path)[table], rejected_counts[table]
        )

    upstream = dict(
        zip(UPSTREAM_SOURCES, map_concurrently(spark, read_upstream, UPSTREAM_SOURCES))
    )
    rejected_counts = dict(
        zip(upstream, map_concurrently(spark, validate_table, upstream))
    )
    return union_with_label(
        dict(zip(upstream, map_concurrently(spark, write_table, upstream))),
        "table_name",
    )


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return conform_to_schema(df.withColumns(build_id_casts(df, table)), table)


def _rejection_reason(df: DataFrame, table: str) -> Column:
    cast_failures = {
        f"bad_{name}": isnotnull(name) & parsed_id.isNull()
        for name, parsed_id in build_id_casts(df, table).items()
    }
    return (
        first_matching_condition(**cast_failures)
        if cast_failures
        else lit(None).cast("string")
    )


def _control_totals(df: DataFrame, rejected_count: int) -> DataFrame:
    def build_control_total(name: str, data_type: str) -> Column:
        if data_type not in ("string", "int", "bigint"):
            return lit(None)
        return total(
            (length(name) if data_type == "string" else col(name)).cast("decimal(28)")
        )

    metrics = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            lit(rejected_count).cast("bigint").alias("rejected_rows"),
            count_if(isnull(name)).alias("null_count"),
            build_control_total(name, data_type).cast("string").alias("control_total"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*metrics).alias("measures")).select(inline("measures"))

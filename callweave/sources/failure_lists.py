"""Readers for the failed company ids recorded by earlier loads, one per text line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callweave.functions.numbers import id_from_line
from callweave.sources.schemas import SCHEMAS
from callweave.sources.tables import Sources, table_path
from callweave.storage import files

_FAILURE_LOG_NAME = "failed_company_log"


def read_failure_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``line_no``, ``attempt`` and ``companyid`` for each log line that contains an id.

    A source directory without a log has had no failures, and JDBC sources have no such log.
    """
    if source_dir.startswith("jdbc:") or not files.exists(
        spark, table_path(source_dir, _FAILURE_LOG_NAME)
    ):
        return _parse_company_ids(_empty_lines_df(spark))
    return _parse_company_ids(Sources.at(spark, source_dir)[_FAILURE_LOG_NAME])


def read_failure_list(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``companyid`` of each valid line in a text file, or no rows if the file is missing."""
    lines = (
        spark.read.text(path).toDF("line")
        if files.exists(spark, path)
        else _empty_lines_df(spark)
    )
    return _parse_company_ids(lines).select("companyid")


def _parse_company_ids(lines: DataFrame) -> DataFrame:
    parsed = lines.withColumn("companyid", id_from_line(col("line")))
    return parsed.dropna(subset=["companyid"]).drop("line")


def _empty_lines_df(spark: SparkSession) -> DataFrame:
    null_columns = (
        lit(None).cast(declared_type).alias(name)
        for name, declared_type in SCHEMAS[_FAILURE_LOG_NAME].items()
    )
    return spark.range(1).select(*null_columns).limit(0)

"""Tests for sources with loosely typed IDs or no publication timestamps. The invalid IDs are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from callweave.analytics.versions import call_versions_as_known
from callweave.errors import InvalidRowsError, SchemaError
from callweave.jobs.ingest import ingest_upstream_sources
from callweave.jobs.staging import stage_statements
from callweave.sources.schemas import conform_to_schema
from callweave.streaming.versions import stream_daily_versions
from tests.small_world import TABLES
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql_definition,
    make_df,
    write_sources,
)


@pytest.fixture
def loose_dir(tmp_path):
    """Write the test tables with a version table of only decimal IDs, and company IDs cast to double."""
    source_dir = write_sources(tmp_path / "loose", TABLES)
    version_ids = pa.array(
        [Decimal(version) for version, _ in TABLES["transcript"]], pa.decimal128(30, 4)
    )
    pq.write_table(
        pa.table({"transcriptid": version_ids}), f"{source_dir}/transcript.parquet"
    )
    profiles = to_arrow_table("company_profile", TABLES["company_profile"])
    profiles = profiles.set_column(
        0, "companyid", profiles["companyid"].cast(pa.float64())
    )
    pq.write_table(profiles, f"{source_dir}/company_profile.parquet")
    return source_dir


@pytest.fixture
def bad_tags(loose_dir):
    rows = [
        (float(company), tag and f"{tag}.0")
        for company, tag in TABLES["company_industry"]
    ]
    rows += [
        (2.0**53 - 1, str(2**63 - 1)),
        (1.5, "1"),
        (2.0**53, "1"),
        (float("nan"), None),
        (1.0, "x"),
        (1.0, str(2**63)),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), names=["companyid", "subtypeid"]),
        f"{loose_dir}/vendor.tags.parquet",
    )
    return {"company_industry": "vendor.tags"}


def test_loosely_typed_sources_load_directly(spark, loose_dir, world_dir):
    assert_same_rows(
        stage_statements(spark, loose_dir), run_sql_definition(world_dir, "statements")
    )


@pytest.mark.parametrize("job", [call_versions_as_known, stream_daily_versions])
def test_missing_publication_timestamp_raises_schema_error(spark, loose_dir, job):
    with pytest.raises(SchemaError, match="created_utc is missing"):
        job(spark, loose_dir)


def test_rejects_fractional_id(spark):
    with pytest.raises(
        SparkRuntimeException, match="countryid holds a value that is no id"
    ):
        conform_to_schema(
            make_df(spark, "countryid double, country string", [(1.5, "a")]),
            "country_geo",
        ).collect()


def test_strict_validation_and_missing_column_fail_before_writing(
    spark, loose_dir, bad_tags, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    with pytest.raises(InvalidRowsError, match="company_industry"):
        ingest_upstream_sources(
            spark, loose_dir, landing_dir, table_names=bad_tags, strict=True
        )
    with pytest.raises(SchemaError, match="column countryid is missing"):
        ingest_upstream_sources(
            spark, loose_dir, landing_dir, table_names={"country_geo": "vendor.tags"}
        )
    assert not Path(landing_dir).exists()

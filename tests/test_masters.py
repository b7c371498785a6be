"""Tests for schema validation and maintenance of the company and call master tables."""

import pyarrow.parquet as pq
import pytest

from callweave.analytics.calendar import company_call_gaps
from callweave.audits.load_losses import company_drop_reasons
from callweave.errors import InvalidRowsError, NotLoadedError, SchemaError
from callweave.jobs.masters import (
    backfill_call_year,
    cascade_delete_companies,
    stage_calls,
    stage_companies,
)
from callweave.plans.companies import add_missing_company_columns
from callweave.sources.schemas import conform_to_schema
from tests.small_world import ALDER, BIRCH, CEDAR, DOGWOOD, ELM, FIR, TABLES
from tests.support import to_arrow_table, make_df, collect_sorted_rows, write_sources


def test_missing_column_fails_load_before_any_write(spark, tmp_path, warehouse):
    source_dir = write_sources(tmp_path / "sources", TABLES)
    listings = to_arrow_table(
        "transcript_detail", TABLES["transcript_detail"]
    ).drop_columns(["companyid"])
    pq.write_table(listings, f"{source_dir}/transcript_detail.parquet")
    with pytest.raises(
        SchemaError, match="transcript_detail: column companyid is missing"
    ):
        stage_calls(spark, source_dir, warehouse.root)
    assert not warehouse.company.exists()


def test_conform_to_schema_widens_narrow_types_and_rejects_incompatible_types(spark):
    widened_df = conform_to_schema(
        make_df(spark, "extra int, COUNTRY string, countryid int", [(0, "a", 1)]),
        "country_geo",
    )
    assert widened_df.dtypes == [("countryid", "bigint"), ("country", "string")]
    with pytest.raises(SchemaError, match="column countryid is string, not bigint"):
        conform_to_schema(
            make_df(spark, "countryid string, country string", [("1", "a")]),
            "country_geo",
        )


def test_strict_load_fails_on_invalid_listing(spark, world_dir, warehouse):
    with pytest.raises(InvalidRowsError, match="call listings"):
        stage_calls(spark, world_dir, warehouse.root, strict=True)
    assert not warehouse.ecc.exists()


def test_backfills_append_new_calls_and_preserve_existing_calls(
    spark, world_dir, warehouse
):
    assert collect_sorted_rows(
        backfill_call_year(spark, world_dir, warehouse.root, year=2016), "keydevid"
    ) == [(600,)]
    (first_call,) = collect_sorted_rows(warehouse.ecc.read())
    for _ in range(2):
        backfill_call_year(spark, world_dir, warehouse.root, year=2014)
    sorted_calls = collect_sorted_rows(warehouse.ecc.read())
    assert sorted_calls[0] == first_call and first_call[0] > 0
    assert sorted(call[1] for call in sorted_calls[1:]) == [100, 200, 250]
    assert len({call[0] for call in sorted_calls}) == 4


def test_company_delete_cascades_only_to_its_calls(spark, world_dir, warehouse):
    calls = collect_sorted_rows(stage_calls(spark, world_dir, warehouse.root))
    for _ in range(2):
        cascade_delete_companies(spark, world_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.company.read(), "companyid") == [
        (ALDER,),
        (ELM,),
        (FIR,),
    ]
    assert collect_sorted_rows(warehouse.ecc.read()) == [
        call for call in calls if call[2] != BIRCH
    ]


def test_drop_reasons(spark, world_dir):
    expected = [(CEDAR, "no_recent_call", 1), (DOGWOOD, "null_city", 2)]
    assert collect_sorted_rows(company_drop_reasons(spark, world_dir)) == expected


def test_placeholders_fill_missing_columns_and_preserve_nulls(spark):
    filled_df = add_missing_company_columns(
        make_df(spark, "companyid int, industry string", [(1, None), (2, "Mining")])
    )
    assert collect_sorted_rows(filled_df) == [
        (1, None, "Unknown country"),
        (2, "Mining", "Unknown country"),
    ]
    assert collect_sorted_rows(
        add_missing_company_columns(filled_df)
    ) == collect_sorted_rows(filled_df)


def test_analysis_fails_when_input_table_is_not_loaded(spark, world_dir, warehouse):
    stage_companies(spark, world_dir, warehouse.root)
    with pytest.raises(NotLoadedError, match="staged/ecc"):
        company_call_gaps(spark, warehouse.root)

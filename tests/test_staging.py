"""Tests for staging and exporting statement and speaker files."""

import json
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from callweave.jobs.staging import (
    export_one_company,
    stage_statements,
    statement_upload_batches,
)
from callweave.plans.calls import get_listings_between
from callweave.plans.companies import DEFAULT_SINCE
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    has_skewed_version,
    get_latest_passages,
)
from callweave.sources.tables import Sources
from tests.small_world import ALDER, BIRCH, ELM, FIR, KIM, SAM
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    sort_rows,
    collect_sorted_rows,
)


def test_report_counts_dropped_duplicate_components(spark, world_dir, warehouse):
    stage_statements(spark, world_dir, warehouse.root)
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("reports/duplicate_components")), "duplicates"
    ) == [(1,)]


def test_multi_company_selection_matches_per_company_selection(spark, world_dir):
    sources = Sources.at(spark, world_dir)
    listings_df = get_listings_between(sources, DEFAULT_SINCE)

    def collect_passages(*company_ids):
        return collect_sorted_rows(
            get_latest_passages(
                sources, listings_df.filter(col("companyid").isin(*company_ids))
            )
        )

    per_company_rows = [
        row
        for company_id in (ALDER, BIRCH, FIR)
        for row in collect_passages(company_id)
    ]
    assert collect_passages(ALDER, BIRCH, FIR) == sort_rows(per_company_rows)


def test_skewed_version_plan_returns_same_statements(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("callweave.plans.statements.MAX_ORDINARY_LISTINGS", 1)
    assert has_skewed_version(Sources.at(spark, sample_dir))
    assert_same_rows(
        stage_statements(spark, sample_dir),
        run_sql_definition(sample_dir, "statements"),
    )


def test_export_preserves_line_order_across_files(
    spark, tiny_dir, warehouse, as_if_large, monkeypatch
):
    monkeypatch.setattr("callweave.operators.joins.MAX_BROADCAST_IDS", 1)
    export_one_company(spark, tiny_dir, warehouse.root, companyid=12345)
    paths = sorted(
        Path(warehouse.path("exports/company_12345/statements")).rglob("*.json")
    )
    records = [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]
    assert len(paths) > 1
    expected = collect_sorted_rows(
        run_sql_definition(tiny_dir, "one_company_lines"),
        "line_no",
        COMPONENT_ID_COLUMN,
    )
    assert [
        (record["line_no"], record[COMPONENT_ID_COLUMN]) for record in records
    ] == expected


def test_export_includes_speakers(spark, world_dir, warehouse):
    export_one_company(spark, world_dir, warehouse.root, companyid=BIRCH)
    for name in ("participations", "participants"):
        speakers_df = spark.read.json(warehouse.path(f"exports/company_{BIRCH}/{name}"))
        assert collect_sorted_rows(speakers_df, PERSON_ID_COLUMN, "keydevid") == [
            (KIM, 100),
            (SAM, 700),
        ]


def test_export_succeeds_for_company_without_statements(spark, world_dir, caplog):
    assert export_one_company(spark, world_dir, companyid=ELM).isEmpty()
    assert f"no data for company {ELM}" in caplog.text


def test_batches_use_zstd_compression(spark, world_dir, warehouse):
    statement_upload_batches(spark, world_dir, warehouse.root)
    file_metadata = map(
        pq.read_metadata,
        Path(warehouse.path("exports/statement_batches")).rglob("*.parquet"),
    )
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_only_last_batch_per_company_is_partial(spark, world_dir):
    batches_df = statement_upload_batches(spark, world_dir, batch_size=2).filter(
        col("companyid") != FIR
    )
    assert collect_sorted_rows(
        batches_df, "companyid", "batch_no", "slot", "batch_size", COMPONENT_ID_COLUMN
    ) == [
        (ALDER, 0, 0, 2, 102),
        (ALDER, 0, 1, 2, 103),
        (ALDER, 1, 0, 1, 111),
        (BIRCH, 0, 0, 2, 111),
        (BIRCH, 0, 1, 2, 201),
        (BIRCH, 1, 0, 1, 701),
    ]

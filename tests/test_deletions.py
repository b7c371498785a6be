"""Tests for deleting companies from the master tables and the graph."""

import shutil

import pytest

from callweave.analytics.transcripts import link_statements
from callweave.cli import build_parser
from callweave.jobs.deletions import propagate_company_deletes
from callweave.jobs.upkeep import load_new_versions
from callweave.loaders.graph import verify_graph
from callweave.loaders.masters import delete_companies
from callweave.plans.graph import KINDS, flatten
from callweave.storage.table import Table
from tests.small_world import ALDER, BIRCH, FIR
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_scanned_files,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def loaded_dir(spark, world_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    load_new_versions(spark, world_dir, warehouse_dir)
    link_statements(spark, world_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def loaded(loaded_dir, warehouse):
    shutil.copytree(loaded_dir, warehouse.root)
    return warehouse


def test_joint_call_is_deleted_with_owner_and_restored_by_next_load(
    spark, world_dir, loaded
):
    original_rows = collect_sorted_rows(flatten(loaded.graph(), "string"))
    remaining_df = propagate_company_deletes(
        spark, world_dir, loaded.root, companies=[ALDER, FIR, 404]
    )
    assert collect_sorted_rows(
        remaining_df.filter("lost_edges IS NOT NULL"), "kind", "src", "lost_edges"
    ) == [
        *[
            ("Company", "2", 0),
            ("Company", "5", 0),
            ("Country", "Norway", 1),
            ("Country", "Sweden", 1),
        ],
        *[("ECC", "200", 0), ("ECC", "250", 0), ("ECC", "600", 0)],
        *[("Industry", "Chemicals", 1), ("Industry", "Software", 1)],
        *[("Statement", "201", 0), ("Statement", "701", 0)],
    ]
    verify_graph(loaded.graph() | loaded.links())

    part_dirs = [loaded.graph_table(kind).folders() for kind in KINDS]
    assert collect_sorted_rows(
        propagate_company_deletes(spark, world_dir, loaded.root, companies=[])
    ) == collect_sorted_rows(remaining_df)
    assert [loaded.graph_table(kind).folders() for kind in KINDS] == part_dirs

    load_new_versions(spark, world_dir, loaded.root)
    assert collect_sorted_rows(flatten(loaded.graph(), "string")) == original_rows


def test_delete_resumes_after_failure_at_each_stage(
    spark, world_dir, loaded, monkeypatch
):
    original_delete = Table.delete
    failing_paths = ["staged/company", "WAS_GIVEN_AT", "nodes/Statement", "nodes/ECC"]

    def flaky_delete(table, keys_df):
        if failing_paths and table.path.endswith(failing_paths[0]):
            raise ConnectionError("made-up outage")
        original_delete(table, keys_df)

    monkeypatch.setattr(Table, "delete", flaky_delete)
    while failing_paths:
        with pytest.raises(ConnectionError):
            propagate_company_deletes(spark, world_dir, loaded.root)
        verify_graph(loaded.graph() | loaded.links())
        failing_paths.pop(0)
    remaining_df = propagate_company_deletes(spark, world_dir, loaded.root)
    assert_same_rows(remaining_df, run_sql_definition(world_dir, "operating_graph"))


def test_company_delete_rewrites_only_affected_master_files(
    spark, warehouse, as_if_large
):
    master_tables = warehouse.company, warehouse.ecc
    ids_df = spark.range(4_000).selectExpr(
        "id", "id AS keydevid", "id DIV 10 AS companyid"
    )
    for table in master_tables:
        table.append(
            table.read().unionByName(
                ids_df.dropDuplicates(table.key), allowMissingColumns=True
            )
        )
    files_before = [get_scanned_files(table.read()) for table in master_tables]
    delete_companies(warehouse, make_df(spark, "companyid bigint", [(BIRCH,)]))
    for table, files, expected_count in zip(master_tables, files_before, (399, 3_990)):
        assert len(files) == 4 and len(files - get_scanned_files(table.read())) == 1
        assert table.read().count() == expected_count


def test_cli_parses_companies_option():
    parse = build_parser().parse_args
    assert parse(
        ["propagate_company_deletes", "sources", "--companies", "1", "2"]
    ).companies == [1, 2]
    assert parse(["propagate_company_deletes", "sources"]).companies is None

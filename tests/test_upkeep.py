"""Tests for daily loads, pruning and merging on a long-lived graph. All names and text are synthetic."""

from pathlib import Path

import duckdb
import pytest
from callweave.jobs.identities import merge_participant_identities
from callweave.jobs.studies import extract_study_graph
from callweave.jobs.upkeep import load_new_versions
from callweave.plans.graph import KINDS, TRANSCRIPT_KINDS, flatten
from callweave.sources.schemas import UPSTREAM_SOURCES
from tests.small_world import ALDER, BIRCH, KIM, LEE, SAM, listing, sources
from tests.support import run_sql_definition, sort_rows, collect_sorted_rows


def assert_increments_equal_full_loads(spark, warehouse, source_dirs):
    """Assert each incremental load matches a full load, which upserts the SQL definition's rows and never deletes."""
    expected = {}
    for source_dir in source_dirs:
        expected |= {
            row[:3]: row
            for row in collect_sorted_rows(
                run_sql_definition(source_dir, "transcript_graph")
            )
        }
        load_new_versions(spark, source_dir, warehouse.root)
        assert collect_sorted_rows(
            flatten(warehouse.graph(TRANSCRIPT_KINDS), "bigint")
        ) == sort_rows(expected.values())


def test_incremental_load_handles_late_data_corrections_and_withdrawals(
    spark, tmp_path, warehouse
):
    listings = [
        listing(1, 100, ALDER),
        listing(2, 100, ALDER),
        listing(3, 300, BIRCH, None),
    ]
    passages = [
        (1_000, 1, 1, LEE, "old"),
        (2_000, 2, 1, KIM, "first"),
        (3_000, 3, 1, KIM, "untitled"),
    ]
    late_passage = (2_500, 2, 2, SAM, "late")
    speakers = [(1_000, "Lee"), (2_000, "Kim"), (2_500, "Sam")]
    daily_snapshots = [
        (listings, passages, speakers),
        (listings, [*passages, late_passage], speakers),
        (listings, [*passages, late_passage], [*speakers, (3_000, "Kim K")]),
        (
            listings,
            [*passages, (*late_passage[:-1], "corrected")],
            [*speakers, (3_000, "Kim K")],
        ),
        (
            [listings[0], listing(3, 300, BIRCH)],
            passages,
            [*speakers, (3_000, "Kim K")],
        ),
    ]
    source_dirs = [
        sources(tmp_path / str(day), *snapshot)
        for day, snapshot in enumerate(daily_snapshots)
    ]
    assert_increments_equal_full_loads(spark, warehouse, source_dirs)

    folders_before = [warehouse.graph_table(kind).folders() for kind in KINDS]
    load_new_versions(spark, source_dirs[-1], warehouse.root)
    assert [warehouse.graph_table(kind).folders() for kind in KINDS] == folders_before


def test_incremental_load_handles_logged_late_arrivals(
    spark, sample_dir, tmp_path, warehouse
):
    if not Path(sample_dir, "passage_arrival.parquet").exists():
        pytest.skip("the sample has no log of late deliveries")
    arrival_columns = {
        "transcript_component": "passage_utc",
        "component_person": "speaker_utc",
    }
    for table in UPSTREAM_SOURCES:
        query = f"FROM '{sample_dir}/{table}.parquet'"
        if table in arrival_columns:
            late_query = f"FROM '{sample_dir}/passage_arrival.parquet' WHERE {arrival_columns[table]} IS NOT NULL"
            query += f" ANTI JOIN ({late_query}) USING (transcriptcomponentid)"
        duckdb.sql(query).write_parquet(str(tmp_path / f"{table}.parquet"))
    assert_increments_equal_full_loads(spark, warehouse, [str(tmp_path), sample_dir])


def test_identity_merge_remaps_edges_records_ids_and_is_idempotent(
    spark, tmp_path, warehouse
):
    listings = [listing(1, 100, ALDER), listing(2, 100, ALDER), listing(3, 300, BIRCH)]
    # Kim's lowest ID, 5, appears only in a superseded passage, so it has no node.
    passages = [
        (11, 1, 1, 5, "a"),
        (21, 2, 1, 6, "b"),
        (22, 2, 2, 7, "c"),
        (23, 2, 3, 8, "d"),
        (31, 3, 1, 7, "e"),
    ]
    source_dir = sources(
        tmp_path,
        listings,
        passages,
        [(11, "kim"), (21, "Kim"), (22, " KIM"), (23, "Sam"), (31, "Kim K")],
    )
    merged_df = merge_participant_identities(spark, source_dir, warehouse.root).drop(
        "description"
    )
    assert collect_sorted_rows(merged_df) == [
        ("PARTICIPATED_IN", 5, 100, None, 2),
        ("PARTICIPATED_IN", 5, 300, None, 1),
        ("PARTICIPATED_IN", 8, 100, None, 1),
        ("Participant", 5, 5, "Kim K", 2),
        ("Participant", 8, 8, "Sam", 1),
        *(
            ("SPOKEN_BY", *edge, None, 1)
            for edge in ((21, 5), (22, 5), (23, 8), (31, 5))
        ),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("control/participant_merges")).drop("write")
    ) == [(6, 5), (7, 5)]
    rerun_df = merge_participant_identities(spark, source_dir, warehouse.root).drop(
        "description"
    )
    assert collect_sorted_rows(rerun_df) == [
        (*row[:-1], 1) for row in collect_sorted_rows(merged_df)
    ]


def test_study_extracts_calls_and_related_nodes_without_modifying_graph(
    spark, world_dir, warehouse
):
    study_df = extract_study_graph(
        spark,
        world_dir,
        warehouse.root,
        country="Norway",
        first_year=2014,
        last_year=2014,
    )
    assert collect_sorted_rows(study_df, "kind", "src", "dst", "cut_edges") == [
        ("ARRANGED", "2", "200", None),
        ("ARRANGED", "2", "250", None),
        ("Company", "2", "2", 0),
        ("Country", "Norway", "Norway", 1),
        ("ECC", "200", "200", 0),
        ("ECC", "250", "250", 0),
        ("IN_COUNTRY", "2", "Norway", None),
        ("IN_INDUSTRY", "2", "Chemicals", None),
        ("Industry", "Chemicals", "Chemicals", 1),
        ("Statement", "201", "201", 0),
        ("WAS_GIVEN_AT", "201", "200", None),
    ]
    folders_before = [warehouse.graph_table(kind).folders() for kind in KINDS]
    assert extract_study_graph(
        spark, world_dir, warehouse.root, country="Atlantis"
    ).isEmpty()
    assert [warehouse.graph_table(kind).folders() for kind in KINDS] == folders_before

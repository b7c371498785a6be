"""Compare repeated loads with the SQL definitions evaluated on the earlier and current source snapshots."""

from collections import Counter
from datetime import date

import pytest

from callweave.definitions import build_definition_query
from callweave.jobs.feeds import upload_statement_feed
from callweave.jobs.reloads import (
    DEFAULT_AS_OF,
    graph_change_report,
    reload_transcript_edges,
    restage_calls,
    restage_companies,
)
from callweave.jobs.upkeep import load_new_versions, prune_superseded_statements
from callweave.loaders.graph import ensure_call_nodes
from callweave.loaders.increments import load_increment
from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.loaders.transcripts import load_transcripts, prepare_load
from callweave.plans.graph import EDGES, KINDS, TRANSCRIPT_KINDS, flatten
from callweave.plans.statements import COMPONENT_ID_COLUMN
from tests.small_world import ALDER, BIRCH, ELM, FIR, KIM, TABLES
from tests.support import (
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
    write_sources,
)


def build_earlier_snapshot_sql(definition_name):
    return f"""
        WITH transcript_detail AS (
            FROM main.transcript_detail
            WHERE transcriptid IN (SELECT transcriptid FROM transcript WHERE epoch(created_utc) < 1577836800)
        )
        FROM ({build_definition_query(definition_name)})
    """


def index_rows_by_key(table, key_length=1):
    return {row[:key_length]: row for row in collect_sorted_rows(table)}


def assert_ids_unique_and_increasing(master_df):
    ids, run_numbers = zip(*collect_sorted_rows(master_df, "id", "run_no"))
    assert (
        ids[0] > 0
        and len(set(ids)) == len(ids)
        and list(run_numbers) == sorted(run_numbers)
    )


@pytest.fixture(params=["world_dir", "sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_renamed_company_keeps_original_name(spark, world_dir):
    assert collect_sorted_rows(
        restage_companies(spark, world_dir), "companyid", "companyname", "name_outdated"
    ) == [
        (ALDER, "Alder", True),
        (BIRCH, "Birch", False),
        (ELM, "Elm", False),
        (FIR, "Fir", False),
    ]


def test_restaged_companies(spark, sample_dir):
    old = index_rows_by_key(
        run_sql(sample_dir, build_earlier_snapshot_sql("companies"))
    )
    new = index_rows_by_key(run_sql_definition(sample_dir, "companies"))
    expected = [
        (*row, 1 if key in old else 2, new.get(key, row)[1] != row[1])
        for key, row in (new | old).items()
    ]
    master_df = restage_companies(spark, sample_dir)
    assert collect_sorted_rows(master_df.drop("id")) == sorted(expected)
    assert_ids_unique_and_increasing(master_df)


def test_restaged_calls(spark, source_dir):
    known_companies_sql = f"FROM ({build_earlier_snapshot_sql('companies')}) UNION FROM ({build_definition_query('companies')})"
    old = index_rows_by_key(run_sql(source_dir, build_earlier_snapshot_sql("calls")))
    new = index_rows_by_key(
        run_sql(
            source_dir, build_definition_query("calls", companies=known_companies_sql)
        )
    )
    expected = [
        (*row, 1 if key in old else 2, new.get(key, row) != row)
        for key, row in (new | old).items()
    ]
    master_df = restage_calls(spark, source_dir)
    assert collect_sorted_rows(master_df.drop("id")) == sorted(expected)
    assert_ids_unique_and_increasing(master_df)


def test_reloaded_edges(spark, source_dir):
    old, new = (
        {
            row
            for row in collect_sorted_rows(
                run_sql(source_dir, sql), "kind", "src", "dst"
            )
            if row[0] in EDGES
        }
        for sql in (
            build_earlier_snapshot_sql("transcript_graph"),
            build_definition_query("transcript_graph"),
        )
    )
    expected = [(*edge, 1 if edge in old else 2, edge not in new) for edge in old | new]
    assert old - new
    assert collect_sorted_rows(reload_transcript_edges(spark, source_dir)) == sorted(
        expected
    )


def test_change_report(spark, source_dir):
    old = index_rows_by_key(
        run_sql(source_dir, build_earlier_snapshot_sql("whole_graph")), 3
    )
    new = index_rows_by_key(run_sql_definition(source_dir, "whole_graph"), 3)
    changed_keys = {key for key in old.keys() & new.keys() if old[key] != new[key]}
    outcome_keys = [
        new.keys() - old.keys(),
        old.keys() - new.keys(),
        changed_keys,
        old.keys() & new.keys() - changed_keys,
    ]
    outcome_counts = [Counter(kind for kind, _, _ in keys) for keys in outcome_keys]
    expected = [(kind, *(counts[kind] for counts in outcome_counts)) for kind in KINDS]
    assert collect_sorted_rows(graph_change_report(spark, source_dir)) == sorted(
        expected
    )


def test_incremental_loads_are_consistent_with_full_loads(spark, sample_dir, warehouse):
    run = Run.open(spark, sample_dir, warehouse.root)
    ensure_call_nodes(run)
    first_df, second_df, third_df = (
        load_increment(load_run).passages
        for load_run in (run.as_of(DEFAULT_AS_OF), run, run)
    )
    stored_keys = set(
        collect_sorted_rows(
            flatten(warehouse.graph(TRANSCRIPT_KINDS), "bigint"), "kind", "src", "dst"
        )
    )
    current_keys = set(
        collect_sorted_rows(
            run_sql_definition(sample_dir, "transcript_graph"), "kind", "src", "dst"
        )
    )
    assert current_keys <= stored_keys
    stale_edges = {
        (src, dst)
        for kind, src, dst in stored_keys - current_keys
        if kind == "WAS_GIVEN_AT"
    }
    assert stale_edges <= set(
        collect_sorted_rows(first_df, COMPONENT_ID_COLUMN, "keydevid")
    )

    assert (
        second_df.count() < run_sql_definition(sample_dir, "statements").num_rows * 0.7
    )
    assert set(collect_sorted_rows(third_df, "companyid")) == set(
        collect_sorted_rows(warehouse.failure_ledger.read(), "companyid")
    )


def test_incremental_load_links_relisted_passage_to_call_where_it_is_still_latest(
    spark, tmp_path, warehouse
):
    load_new_versions(spark, write_sources(tmp_path / "before", TABLES), warehouse.root)
    new_rows = {
        "transcript_detail": [
            (21, 200, BIRCH, "Birch", "New Year call", date(2014, 1, 1), "09:00:00")
        ],
        "transcript": [(21, None)],
        "transcript_component": [(211, 21, 1, KIM, "corrected")],
        "component_person": [(211, "Kim K", "Executives")],
    }
    updated_tables = {
        table: [*rows, *new_rows.get(table, ())] for table, rows in TABLES.items()
    }
    edge_table = warehouse.graph_table("WAS_GIVEN_AT")
    edges_before = set(collect_sorted_rows(edge_table.read()))
    load_new_versions(
        spark, write_sources(tmp_path / "after", updated_tables), warehouse.root
    )
    assert set(collect_sorted_rows(edge_table.read())) - edges_before == {
        (211, 200),
        (201, 250),
    }
    assert (KIM, "Kim", "Executives") in collect_sorted_rows(
        warehouse.graph_table("Participant").read()
    )


def test_pruning_requires_loaded_replacement_and_preserves_feed_statements(
    spark, world_dir, warehouse
):
    run = Run.open(spark, world_dir, warehouse.root)
    load_transcripts(
        warehouse,
        prepare_load(run.as_of(DEFAULT_AS_OF), get_or_build_company_master(run)),
    )
    assert (
        collect_sorted_rows(
            prune_superseded_statements(spark, world_dir, warehouse.root)
        )
        == []
    )

    load_transcripts(warehouse, prepare_load(run, get_or_build_company_master(run)))
    upload_statement_feed(spark, world_dir, warehouse.root)
    assert collect_sorted_rows(
        prune_superseded_statements(spark, world_dir, warehouse.root)
    ) == [(101, 100, 111)]
    graph = warehouse.graph()
    assert [key for key, *_ in collect_sorted_rows(graph["Statement"])] == [
        102,
        103,
        111,
        201,
        701,
        999,
    ]
    assert {src for src, _ in collect_sorted_rows(graph["WAS_GIVEN_AT"])} == {
        102,
        103,
        111,
        201,
        999,
    }

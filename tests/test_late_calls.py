"""Tests for feed statements that arrive before their call or after its deletion. The feed is synthetic."""

import json

import pytest

from callweave.jobs.deletions import load_after_company_delete
from callweave.jobs.feeds import upload_deliveries, upload_statement_feed
from callweave.jobs.upkeep import load_new_versions
from callweave.loaders.feeds import blocked_lines
from callweave.loaders.graph import verify_graph
from callweave.plans.statements import COMPONENT_ID_COLUMN
from callweave.storage.table import Table
from tests.small_world import ALDER, FIR, TABLES, listing
from tests.support import collect_sorted_rows, write_sources


def write_sources_with_links(folder, links, **tables):
    """Write the ``small_world`` tables with one feed line per (statement ID, call ID) pair in ``links``."""
    lines = (
        json.dumps({COMPONENT_ID_COLUMN: statement_id, "keydevid": call_id})
        for statement_id, call_id in links
    )
    return write_sources(folder, TABLES | tables | {"statement_feed": enumerate(lines)})


def read_delivered_edges(warehouse):
    return collect_sorted_rows(
        warehouse.graph_table("WAS_GIVEN_AT").read().filter("src < 10")
    )


def test_pending_edge_resolves_to_late_arriving_call_after_outage(
    spark, tmp_path, warehouse, as_if_large, monkeypatch
):
    def failing_delete(*_):
        raise ConnectionError("made-up outage")

    source_dir = write_sources_with_links(
        tmp_path / "sources", [(1, 100), (1, 1000), (1, 1000), (2, 404), (3, None)]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "delete", failing_delete)
        upload_deliveries(spark, source_dir, warehouse.root)
    report_df = upload_deliveries(spark, source_dir, warehouse.root)
    assert collect_sorted_rows(report_df) == [
        (100, 1, 0, 1),
        (404, 1, 1, 0),
        (1000, 1, 1, 1),
    ]
    assert read_delivered_edges(warehouse) == [(1, 100), (1, 1000)]
    assert collect_sorted_rows(warehouse.waiting_edges.read()) == [(2, 404)]
    verify_graph(warehouse.graph())


def test_daily_load_resolves_pending_edges_for_new_calls(spark, tmp_path, warehouse):
    initial_source_dir = write_sources_with_links(tmp_path / "before", [(2, 404)])
    load_new_versions(spark, initial_source_dir, warehouse.root)
    upload_statement_feed(spark, initial_source_dir, warehouse.root)
    assert read_delivered_edges(warehouse) == []
    listings = [*TABLES["transcript_detail"], listing(99, 404, ALDER)]
    load_new_versions(
        spark,
        write_sources_with_links(tmp_path / "after", [], transcript_detail=listings),
        warehouse.root,
    )
    assert (
        read_delivered_edges(warehouse) == [(2, 404)]
        and warehouse.waiting_edges.read().isEmpty()
    )


def test_feed_does_not_restore_statements_of_permanently_deleted_call(
    spark, tmp_path, warehouse
):
    # Call 800 is deleted with Fir, while joint call 100 is reassigned from Alder to Birch.
    source_dir = write_sources_with_links(
        tmp_path / "sources", [(1, 800), (2, 100), (3, None)]
    )
    load_after_company_delete(spark, source_dir, warehouse.root, companies=[ALDER, FIR])
    created_df = upload_statement_feed(spark, source_dir, warehouse.root).filter(
        "outcome = 'created'"
    )
    assert collect_sorted_rows(created_df, COMPONENT_ID_COLUMN, "calls") == [
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(blocked_lines(warehouse).read()) == [(0, 1, 800)]
    assert warehouse.waiting_edges.read().isEmpty()

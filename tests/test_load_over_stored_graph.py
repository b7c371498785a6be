"""Tests that loading into an existing graph processes only new or changed rows. All data is synthetic."""

from callweave.loaders import graph, increments
from callweave.loaders.daily import run_incremental_load
from callweave.loaders.run import Run
from callweave.loaders.transcripts import ensure_transcript_graph
from callweave.plans.statements import COMPONENT_ID_COLUMN
from tests.revised_calls import write_revised_calls
from tests.support import make_df, collect_sorted_rows


def test_first_daily_load_processes_only_missing_and_changed_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    source_dir = write_revised_calls(tmp_path / "sources")
    ensure_transcript_graph(Run.open(spark, source_dir, warehouse.root))
    node_table, edge_table = map(warehouse.graph_table, ["Statement", "WAS_GIVEN_AT"])
    original_rows = [
        collect_sorted_rows(table.read()) for table in (node_table, edge_table)
    ]
    changed_rows = [
        (80, "tea", "Speaker 0", 0),
        (81, None, "Speaker 1", 1),
        (82, "café 82", None, 2),
    ]
    node_table.upsert(
        make_df(
            spark,
            f"{COMPONENT_ID_COLUMN} bigint, text string, name string, statement_order int",
            changed_rows,
        )
    )
    node_table.replace(node_table.read().filter(f"{COMPONENT_ID_COLUMN} != 83"))
    edge_table.replace(edge_table.read().filter("src != 83"))
    merged_ids = []
    validated_edges = []
    original_between_stored_nodes = graph.between_stored_nodes

    def spy_merge_nodes(target, nodes_by_label):
        merged_ids.extend(
            collect_sorted_rows(nodes_by_label["Statement"], COMPONENT_ID_COLUMN)
            if "Statement" in nodes_by_label
            else []
        )
        graph.merge_nodes(target, nodes_by_label)

    def spy_between_stored_nodes(target, kind, edges_df):
        validated_edges.extend(
            collect_sorted_rows(edges_df) if kind == "WAS_GIVEN_AT" else []
        )
        return original_between_stored_nodes(target, kind, edges_df)

    monkeypatch.setattr(increments, "merge_nodes", spy_merge_nodes)
    monkeypatch.setattr(graph, "between_stored_nodes", spy_between_stored_nodes)
    run_incremental_load(Run.open(spark, source_dir, warehouse.root))
    assert [
        collect_sorted_rows(table.read()) for table in (node_table, edge_table)
    ] == original_rows
    assert merged_ids == [(80,), (81,), (82,), (83,)]
    assert validated_edges == [(83, 0)]

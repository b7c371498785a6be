"""Tests that counting deleted edges per node does not shuffle the remaining edges."""

from callweave.jobs.deletions import _restore_missing_edges
from callweave.loaders.deletions import removed_edges
from tests.support import make_df, collect_sorted_rows, collect_plan_metrics


def test_looks_up_only_edges_in_deletion_log(spark, warehouse, as_if_large):
    call_table, edge_table = map(warehouse.graph_table, ["ECC", "WAS_GIVEN_AT"])
    call_table.append(
        call_table.read().unionByName(
            spark.range(2).toDF("keydevid"), allowMissingColumns=True
        )
    )
    edge_table.append(spark.range(5_000).selectExpr("id AS src", "id % 2 AS dst"))
    logged_edges = [(4, 0), (5_001, 1), (5_001, 1), (5_003, 1)]
    removed_edges(warehouse, "WAS_GIVEN_AT").append(
        make_df(spark, "src bigint, dst bigint", logged_edges)
    )
    counts_df = _restore_missing_edges(warehouse)["ECC"]
    assert collect_plan_metrics(counts_df)["shuffled"] < 100
    assert collect_sorted_rows(counts_df, "keydevid", "lost_edges") == [(0, 0), (1, 2)]

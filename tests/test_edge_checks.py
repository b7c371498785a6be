"""Tests that edges are validated against stored statements without being shuffled."""

from callweave.loaders.graph import between_stored_nodes
from tests.support import collect_sorted_rows, collect_plan_metrics


def test_endpoint_validation_does_not_shuffle_statement_edges(
    spark, warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    table = warehouse.graph_table("Statement")
    stored_ids_df = spark.range(5_000).filter("id % 10 != 5")
    table.append(
        stored_ids_df.selectExpr("id", "'said'", "'Kim'", "1").toDF(*table.schema.names)
    )
    edges_df = spark.range(5_000).selectExpr("nullif(id, 1) AS src", "id + 1 AS dst")
    valid_df = between_stored_nodes(warehouse, "FOLLOWED_BY", edges_df)
    assert collect_plan_metrics(valid_df)["shuffled"] < 2_500
    assert collect_sorted_rows(valid_df) == [
        (n, n + 1) for n in range(4_999) if n != 1 and n % 10 not in (4, 5)
    ]

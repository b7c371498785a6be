"""Tests that endpoint validation for new edges avoids redundant passes. The statements are synthetic."""

from pyspark.sql.functions import col

from callweave.loaders.graph import between_stored_nodes, merge_edges
from tests.support import collect_sorted_rows


def write_statements(warehouse, ids_df):
    table = warehouse.graph_table("Statement")
    table.upsert(
        ids_df.selectExpr("id", "'said'", "'Kim'", "1").toDF(*table.schema.names)
    )
    return table


def test_initial_load_computes_edges_once(spark, warehouse, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    write_statements(warehouse, spark.range(500))
    evaluation_count = spark.sparkContext.accumulator(0)

    def make_edge(n):
        evaluation_count.add(1)
        return n, n + 1

    edges_df = (
        spark.sparkContext.range(600, numSlices=1)
        .map(make_edge)
        .toDF("src bigint, dst bigint")
    )
    merge_edges(warehouse, {"FOLLOWED_BY": edges_df})
    assert evaluation_count.value == 600
    assert collect_sorted_rows(warehouse.graph_table("FOLLOWED_BY").read()) == [
        (n, n + 1) for n in range(499)
    ]


def test_endpoint_validation_skips_upsert_resolution(spark, warehouse, as_if_large):
    write_statements(warehouse, spark.range(6))
    table = write_statements(warehouse, spark.range(3, 8))
    table.delete(spark.range(4, 5).toDF(*table.key))
    edges_df = spark.range(9).select(
        col("id").alias("src"), (col("id") + 1).alias("dst")
    )
    valid_df = between_stored_nodes(warehouse, "FOLLOWED_BY", edges_df)
    assert "LeftAnti" not in valid_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(valid_df) == [(0, 1), (1, 2), (2, 3), (5, 6), (6, 7)]

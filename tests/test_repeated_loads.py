"""Tests for compression and shuffle volume when appending to graph tables."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import collect_sorted_rows, collect_plan_metrics


def test_statement_text_uses_zstd_compression(spark, warehouse):
    table = warehouse.graph_table("Statement")
    table.append(
        spark.range(9)
        .selectExpr("id", "'said'", "'Kim'", "1")
        .toDF(*table.schema.names)
    )
    file_metadata = map(pq.read_metadata, Path(table.path).rglob("*.parquet"))
    assert {
        metadata.row_group(0).column(1).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_batch_is_shuffled_once_to_find_new_keys(spark, warehouse, as_if_large):
    edges_df = spark.range(2_001).selectExpr("id AS src", "nullif(id DIV 50, 0) AS dst")
    table = warehouse.graph_table("WAS_GIVEN_AT")
    table.append(edges_df.filter("src < 2000"))
    new_edges_df = table.absent(edges_df)
    assert collect_plan_metrics(new_edges_df)["shuffled"] < 2.5 * 2_001
    assert collect_sorted_rows(new_edges_df) == [(2_000, 40)]

"""Tests for the database sinks. No database server is started."""

import json
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from callweave.sinks.graph_database import build_merge_query, build_outbox
from tests.support import collect_sorted_rows


def test_statement_position_maps_to_order_property():
    assert "SET node.`order` = item.statement_order" in build_merge_query("Statement")


def make_recording_connection_factory(folder):
    """Return a factory for fake graph database connections that write each transaction to a timestamped file."""

    @contextmanager
    def open_connection():
        yield lambda *args: Path(folder, f"{time.monotonic_ns():020}").write_text(
            json.dumps(args)
        )

    return open_connection


def test_batches_are_independent_of_row_order(spark):
    edges_df = spark.range(500).selectExpr("id AS src", "id % 3 AS dst")
    batches, repartitioned_batches = (
        collect_sorted_rows(build_outbox({"ARRANGED": df}, 7))
        for df in (edges_df, edges_df.repartition(5))
    )
    assert (
        batches == repartitioned_batches
        and sum(record_count for *_, record_count, _ in batches) == 500
    )


def test_cypher_merges_by_key():
    assert build_merge_query("Company") == (
        "UNWIND $batch AS item MERGE (node:Company {companyid: item.companyid}) "
        "SET node.name = item.name SET node.symbol = item.symbol"
    )
    assert build_merge_query("IN_COUNTRY") == (
        "UNWIND $batch AS item MATCH (src:Company {companyid: item.src}) "
        "MATCH (dst:Country {name: item.dst}) MERGE (src)-[:IN_COUNTRY]->(dst)"
    )

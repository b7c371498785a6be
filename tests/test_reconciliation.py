"""Tests for passage reconciliation and links excluded from the graph, using the small_world dataset."""

import pytest

from callweave.analytics.transcripts import link_statements
from callweave.audits.reconciliation import reconcile_passages
from callweave.errors import InvalidRowsError
from callweave.plans.graph import KINDS
from tests.small_world import KIM, OLA, TABLES
from tests.support import make_df, collect_sorted_rows, write_sources


def test_reconciliation_reports_every_outcome_and_detects_missing_edge(
    spark, tmp_path, warehouse
):
    extra_passages = [
        (version * 10 + 1, version, 1, KIM, None) for version in (99, 50, 40)
    ]
    passages = TABLES["transcript_component"] + extra_passages
    source_dir = write_sources(tmp_path, TABLES | {"transcript_component": passages})
    reconciliation_df = reconcile_passages(
        spark, source_dir, warehouse.root, strict=True
    )
    assert collect_sorted_rows(reconciliation_df.drop("transcriptid")) == [
        (101, "superseded", False, 0),
        *((passage_id, "linked", True, 1) for passage_id in (102, 103, 111)),
        (112, "no_speaker", False, 0),
        (201, "linked", True, 1),
        (401, "unknown_company", False, 0),
        (501, "out_of_period", False, 0),
        (601, "unpublished", False, 0),
        (701, "no_call", True, 0),
        *((passage_id, "company_failed", False, 0) for passage_id in (801, 811)),
        (991, "unlisted", False, 0),
    ]

    warehouse.graph_table("WAS_GIVEN_AT").delete(
        make_df(spark, "src bigint, dst bigint", [(201, 200)])
    )
    folders_before = [warehouse.graph_table(kind).folders() for kind in KINDS]
    with pytest.raises(InvalidRowsError, match="201"):
        reconcile_passages(spark, source_dir, warehouse.root, strict=True)
    report = warehouse.table(
        "reports/passage_reconciliation", "outcome string, disagreements bigint"
    )
    assert collect_sorted_rows(report.read().filter("disagreements > 0")) == [
        ("linked", 1)
    ]
    assert [warehouse.graph_table(kind).folders() for kind in KINDS] == folders_before


def test_failed_company_links_are_excluded_from_graph(spark, world_dir, warehouse):
    links_df = link_statements(spark, world_dir, warehouse.root)
    assert collect_sorted_rows(links_df.filter("NOT in_graph")) == [
        ("SPOKEN_BY", 811, OLA, False)
    ]
    assert [
        statement_id
        for statement_id, _ in collect_sorted_rows(warehouse.links()["SPOKEN_BY"])
    ] == [102, 103, 111]

"""Tests that superseded passages are not shuffled, even when there are too many version IDs for bitmaps."""

from callweave.plans.statements import COMPONENT_ID_COLUMN, select_latest_by_version
from tests.support import collect_sorted_rows, collect_plan_metrics


def test_superseded_versions_are_not_shuffled_when_latest_ids_are_sparse(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr("callweave.operators.joins.MAX_BROADCAST_IDS", 20)
    ids_df = spark.range(18_000).selectExpr(
        "id AS transcriptcomponentid", "id DIV 20 * 500 AS transcriptid"
    )
    passages_df = ids_df.selectExpr(
        "*", "int(transcriptcomponentid % 20) componentorder", "1L transcriptpersonid"
    )
    speakers_df = ids_df.selectExpr(
        ids_df.columns[0], "'Kim' transcriptpersonname", "'Analysts' speakertypename"
    )
    versions_df = spark.range(900).selectExpr(
        "1L companyid", "id DIV 3 keydevid", "id * 500 transcriptid"
    )
    latest_df = select_latest_by_version(passages_df, speakers_df, versions_df)
    assert collect_plan_metrics(latest_df)["shuffled"] < 4 * 6_000
    assert collect_sorted_rows(latest_df, COMPONENT_ID_COLUMN) == [
        (n,) for n in range(18_000) if n // 20 % 3 == 2
    ]

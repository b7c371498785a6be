"""Tests that comparing two snapshots of a source shuffles their text only once."""

from datetime import UTC, datetime

import pyarrow.parquet as pq

from callweave.jobs.reloads import graph_change_report
from callweave.operators import joins
from tests.revised_calls import CALLS, POSITIONS, STATEMENT_COUNT, write_revised_calls
from tests.support import to_arrow_table, collect_plan_metrics


def test_text_shared_by_both_snapshots_is_shuffled_once(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(joins, "MAX_TASK_ROWS", STATEMENT_COUNT // 4, raising=False)
    source_dir = write_revised_calls(tmp_path)
    # Only the latest version of the first call is published after the earlier snapshot.
    transcript_rows = [
        (n, datetime(2021 if n == 2 else 2019, 1, 1, tzinfo=UTC))
        for n in range(3 * CALLS)
    ]
    pq.write_table(
        to_arrow_table("transcript", transcript_rows), tmp_path / "transcript.parquet"
    )
    report_df = graph_change_report(spark, source_dir).filter("kind = 'Statement'")
    assert collect_plan_metrics(report_df)["shuffled"] < 3.5 * STATEMENT_COUNT
    assert report_df.collect() == [
        ("Statement", POSITIONS, POSITIONS, 0, STATEMENT_COUNT - POSITIONS)
    ]

"""Tests that large loads keep an efficient query plan and partitions small enough to sort in memory."""

from callweave.plans.statements import get_latest_passages
from callweave.sources.tables import Sources
from tests.revised_calls import STATEMENT_COUNT, write_revised_calls
from tests.support import collect_sorted_rows, collect_plan_metrics


def test_orphan_speaker_rows_do_not_cause_shuffle_of_superseded_passages(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    sources = Sources.at(spark, write_revised_calls(tmp_path))
    orphan_speakers_df = spark.range(1, 51).selectExpr(
        "id * 100000", "'Nobody'", "'Analysts'"
    )
    dirty_sources = sources.replacing(
        component_person=sources["component_person"].union(orphan_speakers_df)
    )
    latest_df = get_latest_passages(dirty_sources, sources["transcript_detail"])
    assert collect_plan_metrics(latest_df)["shuffled"] < 4 * STATEMENT_COUNT
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        get_latest_passages(sources, sources["transcript_detail"])
    )

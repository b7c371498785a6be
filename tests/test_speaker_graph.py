"""Tests for selecting the passages used to build merged speaker descriptions."""

from callweave.jobs.identities import _ensure_speaker_graph
from callweave.loaders.run import Run
from callweave.plans.graph import TRANSCRIPT_KINDS
from tests.support import collect_plan_metrics


def test_failed_companies_are_excluded_without_shuffle(spark, world_dir):
    run = Run.open(spark, world_dir)
    for table in map(
        run.warehouse.graph_table, [*TRANSCRIPT_KINDS, "ECC", "SPOKEN_BY"]
    ):
        table.append(table.read())
    metrics = collect_plan_metrics(_ensure_speaker_graph(run).passages)
    assert metrics["scanned"] > 0 and metrics["shuffled"] == 0

"""Tests that failures stay open until a load or retry finds them resolved. The invalid values are synthetic."""

import pytest
from callweave.jobs.upkeep import load_new_versions
from callweave.plans.graph import flatten
from tests.small_world import BIRCH, FIR
from tests.support import collect_sorted_rows
from tests.test_bad_ids import write_sources_with_bad_ids


def test_daily_load_closes_and_reopens_failure(spark, tmp_path, world_dir, warehouse):
    invalid_dir = write_sources_with_bad_ids(
        tmp_path / "loose", {("transcript_component", "componentorder"): {201: "first"}}
    )
    for source_dir, failed_ids in (
        (invalid_dir, [BIRCH, FIR]),
        (world_dir, [FIR]),
        (invalid_dir, [BIRCH, FIR]),
    ):
        load_new_versions(spark, source_dir, warehouse.root)
        assert collect_sorted_rows(warehouse.open_failures.read()) == [
            (company_id, 0) for company_id in failed_ids
        ]

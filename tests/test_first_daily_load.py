"""Tests that the first daily load runs as a full load, with no extra source scans to detect changes."""

from callweave.jobs.upkeep import load_new_versions
from callweave.loaders.manifest import Manifest
from tests.support import assert_same_rows, run_sql_definition


def test_initial_load_does_not_filter_sources_by_version(
    spark, world_dir, warehouse, monkeypatch
):
    version_filters = []
    original_sources_of = Manifest.sources_of

    def spy_sources_of(manifest, versions):
        version_filters.append(versions)
        return original_sources_of(manifest, versions)

    monkeypatch.setattr(Manifest, "sources_of", spy_sources_of)
    sizes_df = load_new_versions(spark, world_dir, warehouse.root)
    assert_same_rows(sizes_df, run_sql_definition(world_dir, "transcript_graph_sizes"))
    assert not version_filters

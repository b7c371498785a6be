"""The daily incremental load skips steps that are up to date. All names and texts are synthetic."""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callweave.jobs.deletions import propagate_company_deletes
from callweave.jobs.upkeep import load_new_versions
from callweave.loaders import daily
from callweave.plans.graph import MASTER_KINDS, TRANSCRIPT_KINDS, flatten
from callweave.sources.intake import SOURCE_FILE_COLUMN, SourceReader
from tests.small_world import ALDER, BIRCH, ELM, KIM, SAM, listing, sources
from tests.support import to_arrow_table, run_sql_definition, collect_sorted_rows

LISTINGS = [listing(1, 100, ALDER), listing(2, 200, BIRCH)]
PASSAGES = [(1_000, 1, 1, KIM, "one"), (2_000, 2, 1, SAM, "two")]
LATER_LISTINGS = [listing(3, 300, ALDER), listing(4, 400, ELM)]
LATER_PASSAGES = [(3_000, 3, 1, KIM, "three"), (4_000, 4, 1, SAM, "four")]


def write_source_batch(folder, listings, components):
    return sources(
        folder,
        listings,
        components,
        [(row[0], f"Speaker {row[3]}") for row in components],
    )


@pytest.fixture
def monday(spark, tmp_path, warehouse):
    """Return a source folder that is already loaded into the warehouse."""
    folder = write_source_batch(tmp_path / "monday", LISTINGS, PASSAGES)
    load_new_versions(spark, folder, warehouse.root)
    return folder


@pytest.fixture
def tuesday(tmp_path):
    """Return a source folder with the ``monday`` data plus one call each for an existing and a new company."""
    return write_source_batch(
        tmp_path / "tuesday", LISTINGS + LATER_LISTINGS, PASSAGES + LATER_PASSAGES
    )


def assert_matches_sql_definition(warehouse, source_dir):
    masters_df = flatten(warehouse.graph(MASTER_KINDS), "string")
    columns = "kind", "src", "dst", "name", "symbol"
    assert collect_sorted_rows(masters_df, *columns) == collect_sorted_rows(
        run_sql_definition(source_dir, "master_graph"), *columns
    )
    transcripts_df = flatten(warehouse.graph(TRANSCRIPT_KINDS), "bigint")
    assert collect_sorted_rows(transcripts_df) == collect_sorted_rows(
        run_sql_definition(source_dir, "transcript_graph")
    )


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and modification time."""
    file_stat = path.stat()
    path.write_bytes(bytes(file_stat.st_size))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def outage(*_):
    raise OSError("outage")


def test_unchanged_sources_skip_source_reads_and_all_writes(spark, monday, warehouse):
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    for path in Path(monday).iterdir():
        corrupt_file(path)
    assert (
        collect_sorted_rows(
            load_new_versions(spark, monday, warehouse.root), "row_count"
        )
        == [(2,)] * 4
    )
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before
    with pytest.raises(Exception, match="FOOTER|footer"):
        load_new_versions(spark, monday, warehouse.root, since=date(2010, 1, 1))


def test_only_new_companies_and_calls_are_merged_into_the_graph(
    spark, monday, tuesday, warehouse, as_if_large, monkeypatch
):
    original_extend = daily.extend_master_graph
    merged_ids = []

    def spy_on_extend(target, companies_df, calls_df):
        merged_ids.extend(
            [
                collect_sorted_rows(companies_df, "companyid"),
                collect_sorted_rows(calls_df, "keydevid"),
            ]
        )
        original_extend(target, companies_df, calls_df)

    monkeypatch.setattr(daily, "extend_master_graph", spy_on_extend)
    load_new_versions(spark, tuesday, warehouse.root)
    assert merged_ids == [[(ELM,)], [(300,), (400,)]]
    assert_matches_sql_definition(warehouse, tuesday)


def test_next_run_completes_interrupted_steps(
    spark, monday, tuesday, warehouse, monkeypatch
):
    for step in ("extend_master_graph", "load_increment"):
        with monkeypatch.context() as patcher, pytest.raises(OSError, match="outage"):
            patcher.setattr(daily, step, outage)
            load_new_versions(spark, tuesday, warehouse.root)
    load_new_versions(spark, tuesday, warehouse.root)
    assert_matches_sql_definition(warehouse, tuesday)


def test_detects_changes_by_other_jobs_when_sources_are_unchanged(
    spark, monday, warehouse
):
    propagate_company_deletes(spark, monday, warehouse.root)
    assert collect_sorted_rows(warehouse.graph_table("ECC").read(), "keydevid") == [
        (100,)
    ]
    load_new_versions(spark, monday, warehouse.root)
    assert_matches_sql_definition(warehouse, monday)


def test_file_listings_and_fingerprints_track_source_files(spark, tmp_path):
    def write_and_fingerprint(relative_path):
        path = tmp_path / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow_table("transcript", [(1, None)]), path)
        reader = SourceReader(spark, str(tmp_path))
        assert collect_sorted_rows(reader.listing("transcript")) == collect_sorted_rows(
            reader.rows("transcript"), SOURCE_FILE_COLUMN
        )
        return reader.stamps(["transcript"])["transcript"]

    relative_paths = [f"transcript.parquet/day={day}/a file.parquet" for day in (1, 2)]
    fingerprints = [
        *map(write_and_fingerprint, relative_paths),
        write_and_fingerprint("quarantine/transcript.parquet/rejected.parquet"),
    ]
    assert len(set(fingerprints)) == 3
    assert SourceReader(spark, str(tmp_path)).stamps(["transcript"]) == {
        "transcript": fingerprints[-1]
    }


def test_jdbc_source_is_always_treated_as_changed(spark):
    first, second = (
        SourceReader(spark, "jdbc:derby:memory:unused").stamps(["transcript"])
        for _ in range(2)
    )
    assert first != second

"""Tests that the daily load reads only the source files it needs. All transcript text is synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callweave.jobs.upkeep import load_new_versions
from callweave.loaders.manifest import Manifest
from callweave.loaders.run import Run
from callweave.operators.ranking import keep_first
from callweave.plans.statements import COMPONENT_ID_COLUMN, PERSON_ID_COLUMN
from tests.small_world import ALDER, BIRCH, FIR, KIM, LEE, OLA, SAM, listing, sources
from tests.support import to_arrow_table, collect_sorted_rows, collect_plan_metrics

LISTINGS = [listing(1, 100, ALDER), listing(2, 200, BIRCH), listing(3, None, FIR)]
PASSAGES = [
    (1_000, 1, 1, KIM, "one"),
    (2_000, 2, 1, SAM, "two"),
    (3_000, 3, 1, OLA, "fails its company"),
]
LATE_PASSAGE = (2_500, 2, 2, LEE, "late")


@pytest.fixture
def folder(tmp_path):
    """Write the sources and return the passages directory, which has one Parquet file per version."""
    speakers = [
        (passage[0], f"Speaker {passage[3]}") for passage in [*PASSAGES, LATE_PASSAGE]
    ]
    passages_dir = Path(
        sources(tmp_path / "sources", LISTINGS, [], speakers),
        "transcript_component.parquet",
    )
    passages_dir.unlink()
    passages_dir.mkdir()
    for passage in PASSAGES:
        write_passages(passages_dir / f"{passage[1]}.parquet", [passage])
    return passages_dir


def write_passages(path, passages):
    pq.write_table(to_arrow_table("transcript_component", passages), path)


def corrupt_text_column(path):
    """Overwrite the text column's Parquet pages, preserving the file size and modification time."""
    file_stat = path.stat()
    text_chunk = pq.read_metadata(path).row_group(0).column(4)
    with path.open("r+b") as file:
        file.seek(text_chunk.dictionary_page_offset)
        file.write(b"\xff" * text_chunk.total_compressed_size)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    with pytest.raises(OSError):
        pq.read_table(path)


def test_daily_load_reads_text_and_ranks_speakers_only_for_changed_versions(
    spark, folder, warehouse, as_if_large, monkeypatch
):
    ranked_speakers = []

    def spy_keep_first(df, group, order):
        ranked_speakers.append(
            {person_id for (person_id,) in collect_sorted_rows(df, PERSON_ID_COLUMN)}
        )
        return keep_first(df, group, order)

    load_new_versions(spark, str(folder.parent), warehouse.root)
    monkeypatch.setattr("callweave.loaders.increments.keep_first", spy_keep_first)
    write_passages(folder / "late.parquet", [LATE_PASSAGE])
    for skipped_files in (["1", "3"], ["2", "late"]):
        for name in skipped_files:
            corrupt_text_column(folder / f"{name}.parquet")
        (folder.parent / "transcript.parquet").touch()
        load_new_versions(spark, str(folder.parent), warehouse.root)
    texts = collect_sorted_rows(
        warehouse.graph_table("Statement").read(), COMPONENT_ID_COLUMN, "text"
    )
    assert texts == [(1_000, "one"), (2_000, "two"), (2_500, "late")]
    assert ranked_speakers == [{SAM, LEE}, set()]


@pytest.mark.parametrize("named_files", [100, 0])
def test_digests_depend_on_row_content_not_file_layout(
    spark, folder, warehouse, monkeypatch, named_files
):
    def build_manifest():
        return Manifest(Run.open(spark, str(folder.parent), warehouse.root))

    monkeypatch.setattr("callweave.sources.intake.MAX_NAMED_FILES", named_files)
    initial_manifest = build_manifest()
    initial_digests = set(collect_sorted_rows(initial_manifest.contents()))
    filtered_sources = initial_manifest.sources_of(
        initial_manifest.contents().filter("transcriptid = 2")
    )
    assert collect_plan_metrics(filtered_sources["transcript_component"])["files"] == (
        1 if named_files else 3
    )

    (folder / "1.parquet").unlink()
    write_passages(folder / "2.parquet", PASSAGES[:2])
    assert set(collect_sorted_rows(build_manifest().contents())) == initial_digests
    write_passages(
        folder / "2.parquet", [PASSAGES[0], (*PASSAGES[1][:-1], "corrected")]
    )
    assert [
        version
        for version, _ in initial_digests
        - set(collect_sorted_rows(build_manifest().contents()))
    ] == [2]

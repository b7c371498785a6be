"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callweave.errors import SchemaError
from callweave.loaders.feeds import rejected_lines
from callweave.sources.schemas import SCHEMAS
from callweave.streaming import versions
from callweave.streaming.feeds import stream_call_feed, stream_statement_feed
from callweave.streaming.passages import (
    stream_latest_passages,
    stream_participation_edges,
    stream_passage_speakers,
)
from callweave.streaming.versions import stream_daily_versions, stream_revision_sessions
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
)

STREAMS = {
    stream_call_feed: ("first_feed_calls", ["call_feed"]),
    stream_statement_feed: ("last_feed_statements", ["statement_feed"]),
    stream_latest_passages: ("latest_passages", ["transcript_component"]),
    stream_participation_edges: ("speaker_call_links", ["transcript_component"]),
    stream_passage_speakers: (
        "passage_speakers",
        ["transcript_component", "component_person"],
    ),
    stream_daily_versions: ("daily_versions", ["transcript"]),
    stream_revision_sessions: ("revision_sessions", ["transcript"]),
}
BATCH_COUNT = 3


def add_file(source_dir, table_name, file_stem, arrow_table):
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(arrow_table, table_dir / f"{file_stem}.parquet")


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash after the last batch wrote its output."""
    (commits_dir,) = Path(warehouse.path("streams/progress")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_accepts_single_file_source(spark, world_dir, job):
    assert_same_rows(
        job(spark, world_dir), run_sql_definition(world_dir, STREAMS[job][0])
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_out_of_order_data_restarts_and_batch_replay(
    spark, tiny_dir, tmp_path, warehouse, job
):
    definition_name, streamed_tables = STREAMS[job]
    for table_name in SCHEMAS.keys() - streamed_tables:
        shutil.copyfile(
            f"{tiny_dir}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    for batch_id in range(BATCH_COUNT):
        for table_name in streamed_tables:
            arrow_table = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
            shuffled_indices = random.Random(table_name).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            add_file(
                tmp_path,
                table_name,
                batch_id,
                arrow_table.take(shuffled_indices[batch_id::BATCH_COUNT]),
            )
        result_df = job(spark, str(tmp_path), warehouse.root)
        if batch_id == 1:
            delete_last_commit(warehouse)
    assert_same_rows(result_df, run_sql_definition(tiny_dir, definition_name))

    if job is stream_statement_feed:
        lines = collect_sorted_rows(
            run_sql_definition(tiny_dir, "typed_statement_feed"), "line_no", "valid"
        )
        quarantined = collect_sorted_rows(rejected_lines(warehouse).read(), "line_no")
        assert quarantined == [
            (line_no,) for line_no, is_valid in lines if not is_valid
        ]


def test_late_arriving_version_merges_two_sessions(spark, tmp_path, warehouse):
    start = datetime(2020, 1, 1, tzinfo=UTC)
    gap = timedelta(hours=48)
    listings = [
        (version, 100, 1, "Alder", "Call", date(2020, 1, 1), None)
        for version in (1, 2, 3, 4, 4)
    ]
    add_file(
        tmp_path, "transcript_detail", 0, to_arrow_table("transcript_detail", listings)
    )

    def ingest_and_collect_sessions(batch_id, rows):
        add_file(tmp_path, "transcript", batch_id, to_arrow_table("transcript", rows))
        sessions_df = stream_revision_sessions(spark, str(tmp_path), warehouse.root)
        return collect_sorted_rows(sessions_df, "newest_transcriptid", "versions")

    on_time_rows = [
        (1, start),
        (3, start + 2 * gap),
        (4, start + 3 * gap + timedelta(microseconds=1)),
    ]
    assert ingest_and_collect_sessions(0, on_time_rows) == [(1, 1), (3, 1), (4, 1)]
    assert ingest_and_collect_sessions(1, [(2, start + gap)]) == [(3, 3), (4, 1)]


@pytest.mark.parametrize(
    ("job", "step"),
    [(stream_daily_versions, "version_dates"), (stream_revision_sessions, "look_up")],
)
def test_micro_batch_shuffles_only_rows_for_its_versions(
    spark, tmp_path, warehouse, monkeypatch, job, step
):
    listings = [
        (version, 100 * version, 1, "Alder", "Call", date(2020, 1, 1), None)
        for version in range(1, 6)
    ]
    add_file(
        tmp_path, "transcript_detail", 0, to_arrow_table("transcript_detail", listings)
    )
    original_step = getattr(versions, step)
    seen_ids = []

    def step_spy(df, *args, **kwargs):
        seen_ids.append(collect_sorted_rows(df, "transcriptid"))
        return original_step(df, *args, **kwargs)

    monkeypatch.setattr(versions, step, step_spy)
    for batch_id, batch_versions in enumerate([(2, 3, 4), (1, 5)]):
        transcript_rows = [
            (version, datetime(2020, 1, 2, tzinfo=UTC)) for version in batch_versions
        ]
        add_file(
            tmp_path,
            "transcript",
            batch_id,
            to_arrow_table("transcript", transcript_rows),
        )
        job(spark, str(tmp_path), warehouse.root)
    assert seen_ids == [[(2,), (3,), (4,)], [(1,), (5,)]]


def test_stream_accepts_empty_source_and_rejects_invalid_schema(
    spark, tmp_path, warehouse
):
    (tmp_path / "statement_feed.parquet").mkdir()
    assert stream_statement_feed(spark, str(tmp_path), warehouse.root).isEmpty()
    add_file(
        tmp_path,
        "statement_feed",
        0,
        to_arrow_table("statement_feed", [(1, "{}")]).drop_columns(["line"]),
    )
    with pytest.raises(SchemaError, match="column line is missing"):
        stream_statement_feed(spark, str(tmp_path), warehouse.root)


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, warehouse):
    def write_feed_file(line_no):
        line = f'{{"c_transcriptcomponentid": 1, "componenttext": "wording {line_no}"}}'
        # Spark ignores files whose name starts with a dot, so it never reads a partially written file.
        add_file(
            tmp_path,
            "statement_feed",
            ".partial",
            to_arrow_table("statement_feed", [(line_no, line)]),
        )
        feed_dir = tmp_path / "statement_feed.parquet"
        (feed_dir / ".partial.parquet").rename(feed_dir / f"{line_no}.parquet")

    write_feed_file(1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_statement_feed,
            spark,
            str(tmp_path),
            warehouse.root,
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_feed_file(2)
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result(), "text") == [("wording 2",)]

"""Streaming jobs for transcript passages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from callweave.loaders.identities import remap_edges_to_canonical_ids
from callweave.loaders.run import Run
from callweave.operators.joins import filter_by_id_range
from callweave.operators.ranking import keep_first
from callweave.operators.stacking import union_with_label
from callweave.plans.aliases import with_canonical_ids
from callweave.plans.calls import get_listings_between
from callweave.plans.companies import DEFAULT_SINCE
from callweave.plans.speakers import version_calls
from callweave.plans.statements import build_passage_candidates, has_skewed_version
from callweave.session import run_concurrently
from callweave.sources.streams import read_stream
from callweave.storage.warehouse import Warehouse
from callweave.streaming.runner import run_stream, upsert_top_ranked

_PASSAGE_ID_COLUMN = "transcriptcomponentid"


def stream_latest_passages(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest passage for each call and position as transcript versions arrive.

    A late-arriving older version never overwrites newer ones, but fills in the positions they
    lack. Returns the stored table.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    sources = run.sources.check("transcript_detail", "transcript", "component_person")
    published_df = get_listings_between(sources, since).join(
        sources["transcript"], "transcriptid", "left_semi"
    )
    schema = """
        keydevid bigint, componentorder int, transcriptid bigint, transcriptcomponentid bigint,
        transcriptpersonid bigint, componenttext string
    """
    latest_passages = run.warehouse.table(
        "streams/latest_passages", schema, ["keydevid", "componentorder"]
    )
    order_by = [desc("transcriptid"), _PASSAGE_ID_COLUMN]
    is_skewed = has_skewed_version(sources)

    def process_batch(batch_df: DataFrame) -> None:
        speakers_df = filter_by_id_range(
            sources["component_person"], batch_df, _PASSAGE_ID_COLUMN
        )
        calls_df = version_calls(
            filter_by_id_range(published_df, batch_df, "transcriptid")
        )
        candidates_df = build_passage_candidates(
            batch_df,
            speakers_df.select(_PASSAGE_ID_COLUMN).distinct(),
            calls_df,
            is_skewed,
        )
        texts_df = batch_df.select(_PASSAGE_ID_COLUMN, "componenttext")
        latest_df = keep_first(candidates_df, latest_passages.key, order_by).join(
            texts_df, _PASSAGE_ID_COLUMN
        )
        upsert_top_ranked(
            latest_passages,
            latest_df,
            order_by,
            ranked_by=["transcriptid", _PASSAGE_ID_COLUMN],
        )

    stream_df = read_stream(spark, source_dir, "transcript_component")
    run_stream(stream_df, run.warehouse, "latest_passages", process_batch, every)
    return latest_passages.read()


def stream_participation_edges(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = DEFAULT_SINCE,
    every: str | None = None,
) -> DataFrame:
    """Insert deduplicated speaker-to-call edges as passages arrive.

    Merged speakers are stored under their canonical id, and edges written before a merge are
    remapped when the stream next starts. Returns the stored edges.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    listings_df = get_listings_between(run.sources, since)
    edges = run.warehouse.table("streams/participation_edges", "src bigint, dst bigint")
    if edges.exists() and (aliases_df := run.warehouse.aliases()) is not None:
        remap_edges_to_canonical_ids(edges, "PARTICIPATED_IN", aliases_df)

    def process_batch(batch_df: DataFrame) -> None:
        calls_df = version_calls(
            filter_by_id_range(listings_df, batch_df, "transcriptid")
        )
        edges_df = (
            batch_df.distinct()
            .join(calls_df, "transcriptid")
            .drop("transcriptid")
            .toDF("src", "dst")
        )
        edges.insert_absent(
            with_canonical_ids(
                edges_df, "src", run.warehouse.aliases(), "dst"
            ).distinct()
        )

    passages_df = read_stream(spark, source_dir, "transcript_component")
    stream_df = passages_df.select("transcriptid", "transcriptpersonid").dropna()
    run_stream(stream_df, run.warehouse, "participation_edges", process_batch, every)
    return edges.read()


def stream_passage_speakers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Join passages to their speaker rows when the two arrive separately, in any order.

    The delay is unbounded, so a stream-stream join would keep every row in executor state
    indefinitely. Both sides are persisted in tables instead, and each micro-batch is joined to the
    other side's table. Returns the stored matches.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    speaker_ddl = "transcriptpersonname string, speakertypename string"
    passage_ddl = "transcriptid bigint, transcriptpersonid bigint"
    passages = warehouse.table(
        "streams/seen_passages",
        f"{_PASSAGE_ID_COLUMN} bigint, {passage_ddl}",
        [_PASSAGE_ID_COLUMN],
    )
    speakers = warehouse.table(
        "streams/seen_speakers", f"{_PASSAGE_ID_COLUMN} bigint, {speaker_ddl}"
    )
    matches = warehouse.table(
        "streams/passage_speakers",
        f"{_PASSAGE_ID_COLUMN} bigint, {speaker_ddl}, {passage_ddl}",
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_passages_df = batch_df.filter(col("side") == "passage").select(
            passages.schema.names
        )
        new_speakers_df = (
            batch_df.filter(col("side") == "speaker")
            .select(speakers.schema.names)
            .distinct()
        )
        seen_passages_df = filter_by_id_range(
            passages.read(), batch_df, _PASSAGE_ID_COLUMN
        )
        speaker_matches_df = new_speakers_df.join(
            seen_passages_df.union(new_passages_df), _PASSAGE_ID_COLUMN
        )
        passage_matches_df = filter_by_id_range(
            speakers.read(), new_passages_df, _PASSAGE_ID_COLUMN
        ).join(new_passages_df, _PASSAGE_ID_COLUMN)
        run_concurrently(
            spark,
            lambda: matches.insert_absent(
                speaker_matches_df.union(passage_matches_df).distinct()
            ),
            lambda: passages.insert_absent(new_passages_df),
            lambda: speakers.insert_absent(new_speakers_df),
        )

    streams_by_side = {
        "passage": read_stream(spark, source_dir, "transcript_component").select(
            passages.schema.names
        ),
        "speaker": read_stream(spark, source_dir, "component_person"),
    }
    run_stream(
        union_with_label(streams_by_side, "side"),
        warehouse,
        "passage_speakers",
        process_batch,
        every,
    )
    return matches.read()

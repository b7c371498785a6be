"""Event-time streaming aggregations over published transcript versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    floor,
    lag,
    unix_micros,
)

from callweave.functions.times import utc_date
from callweave.loaders.run import Run
from callweave.operators.joins import look_up, prefilter_by_ids, filter_by_id_range
from callweave.plans.speakers import version_calls, version_dates
from callweave.sources.streams import read_stream
from callweave.storage.scratch import materialize
from callweave.streaming.runner import run_stream


def stream_daily_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    late_after_days: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Count the versions published on each UTC day to monitor the source.

    ``late_versions`` counts versions published more than ``late_after_days`` after their call, and
    ``undated_versions`` those with no call date. Each batch looks up only the ``transcript_detail``
    rows for its own versions. Returns the stored counts.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    metrics = {
        "versions": count("*"),
        "late_versions": count_if(
            datediff("created_day", "call_date") > late_after_days
        ),
        "undated_versions": count_if(col("call_date").isNull()),
    }
    schema = ", ".join(["created_day date", *(f"{name} bigint" for name in metrics)])
    daily_table = run.warehouse.table("streams/daily_versions", schema, ["created_day"])
    # Key each batch's counts by day and lowest version ID so that replayed batches are not double-counted.
    increments_table = run.warehouse.table(
        "streams/daily_version_additions",
        f"{schema}, first_version bigint",
        ["created_day", "first_version"],
    )

    def process_batch(versions: DataFrame) -> None:
        details = prefilter_by_ids(
            run.sources["transcript_detail"], versions, "transcriptid"
        )
        batch_counts = materialize(
            versions.withColumn("created_day", utc_date(col("created_utc")))
            .join(version_dates(details), "transcriptid", "left")
            .groupBy("created_day")
            .agg(
                F.min("transcriptid").alias("first_version"),
                *(metrics[name].alias(name) for name in metrics),
            )
        )
        increments_table.insert_absent(batch_counts)
        in_range = filter_by_id_range(
            increments_table.read(), batch_counts, "created_day"
        )
        affected = in_range.join(batch_counts, "created_day", "left_semi")
        daily_table.upsert(
            affected.groupBy("created_day").agg(
                *(F.sum(name).alias(name) for name in metrics)
            )
        )

    run_stream(
        _read_published_versions(spark, source_dir),
        run.warehouse,
        "daily_version_additions",
        process_batch,
        every,
    )
    return daily_table.read()


def stream_revision_sessions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    gap_hours: int = 48,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each call's versions to detect when a transcript is no longer being revised.

    A late version can merge two sessions, so each batch recomputes the sessions of the affected
    calls only. Returns the stored sessions, including open ones.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    details = run.sources["transcript_detail"]
    history_table = run.warehouse.table(
        "streams/call_versions",
        "keydevid bigint, transcriptid bigint, created_utc timestamp",
    )
    schema = """
        keydevid bigint, first_utc timestamp, last_utc timestamp, versions bigint,
        newest_transcriptid bigint
    """
    sessions_table = run.warehouse.table(
        "streams/revision_sessions", schema, ["keydevid"]
    )

    def process_batch(versions: DataFrame) -> None:
        calls = version_calls(prefilter_by_ids(details, versions, "transcriptid"))
        new_versions = materialize(versions.join(calls, "transcriptid"))
        history_table.insert_absent(new_versions)
        candidates = prefilter_by_ids(history_table.read(), new_versions, "keydevid")
        call_ids = new_versions.select("keydevid").distinct()
        affected = look_up(
            candidates, "keydevid", call_ids, "left_semi", spread_by="transcriptid"
        )
        sessions_table.upsert(revision_sessions(affected, gap_hours))

    run_stream(
        _read_published_versions(spark, source_dir),
        run.warehouse,
        "revision_sessions",
        process_batch,
        every,
    )
    return sessions_table.read()


def revision_sessions(versions: DataFrame, gap_hours: int) -> DataFrame:
    """Group each call's versions into sessions separated by gaps of more than ``gap_hours``.

    Versions in the same ``gap_hours`` time bucket always share a session, so they are pre-aggregated.
    This bounds each window partition by the call's time span, regardless of its version count.
    """
    gap_micros = gap_hours * 3_600_000_000
    buckets = versions.groupBy(
        "keydevid", floor(unix_micros("created_utc") / gap_micros)
    ).agg(
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
        count("*").alias("versions"),
        F.max("transcriptid").alias("newest_transcriptid"),
    )
    call_window = Window.partitionBy("keydevid").orderBy("first_utc")
    idle_micros = unix_micros("first_utc") - unix_micros(
        lag("last_utc").over(call_window)
    )
    return (
        buckets.withColumn("reopened", idle_micros > gap_micros)
        .withColumn("session", count_if(col("reopened")).over(call_window))
        .groupBy("keydevid", "session")
        .agg(
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            F.sum("versions").alias("versions"),
            F.max("newest_transcriptid").alias("newest_transcriptid"),
        )
        .drop("session")
    )


def _read_published_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_stream(spark, source_dir, "transcript").filter(
        col("created_utc").isNotNull()
    )

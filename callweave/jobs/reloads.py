"""Jobs that load a historical snapshot of the sources, followed by the current data.

Master tables are insert-only and loads never delete graph edges, so an incrementally loaded
warehouse drifts from a full rebuild. These jobs measure that drift.
"""

from datetime import UTC, datetime
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from callweave.archive import DerivedArchive
from callweave.loaders.masters import (
    highest_id,
    insert_companies,
    store_calls,
    store_companies,
)
from callweave.loaders.run import Run
from callweave.operators.stacking import union_with_label
from callweave.plans.companies import build_companies
from callweave.plans.graph import KINDS, NODES, Graph, get_key_columns
from callweave.plans.statements import build_transcripts_with_shared_texts
from callweave.session import map_concurrently, run_concurrently
from callweave.sources.schemas import MASTER_SOURCES, UPSTREAM_SOURCES
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize

DEFAULT_AS_OF = datetime(2020, 1, 1, tzinfo=UTC)


def restage_companies(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load companies from the ``as_of`` snapshot, reload from current sources, and flag stale names.

    Returns the master table with the ``run_no`` that inserted each company and a ``name_outdated``
    flag, set where the current source name differs.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    run.sources.check(*MASTER_SOURCES, "transcript")
    master = run.warehouse.company
    current_companies, _ = run_concurrently(
        spark,
        lambda: materialize(build_companies(run.sources, run.since)),
        lambda: store_companies(run.as_of(as_of)),
    )
    run_no = _run_number(highest_id(master))
    insert_companies(run.warehouse, current_companies)
    flagged = _flag_changed_rows(
        master.read(), current_companies, "companyid", ["companyname"], "name_outdated"
    )
    return flagged.select(*master.schema.names, run_no, "name_outdated")


def restage_calls(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load calls from the ``as_of`` snapshot, reload from current sources, and flag stale rows.

    Returns the master table with the ``run_no`` that inserted each call and an ``outdated`` flag,
    set where the company, title or timestamp differs in the current sources.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    run.sources.check(*MASTER_SOURCES, "transcript")
    master = run.warehouse.ecc
    snapshot_run = run.as_of(as_of)
    store_companies(snapshot_run)
    store_calls(snapshot_run)
    run_no = _run_number(highest_id(master))
    store_companies(run)
    current_calls = store_calls(run)
    compare_columns = ["companyid", "title", "datetime_utc"]
    flagged = _flag_changed_rows(
        master.read(), current_calls, "keydevid", compare_columns, "outdated"
    )
    return flagged.select(*master.schema.names, run_no, "outdated")


def reload_transcript_edges(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge the current transcript edges into the ``as_of`` snapshot's edges and flag stale ones.

    A new transcript version adds new passages, but the edges of the old passages remain. The merge
    writes to tables separate from the graph. Returns each edge with the ``run_no`` that inserted
    it and a ``stale`` flag, set if the current sources no longer produce it.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    old_graph, new_graph = map_concurrently(
        spark, attrgetter("graph"), _derive_snapshot_archives(run.sources, as_of)
    )

    def reload_edges(kind: str) -> DataFrame:
        table = run.warehouse.table(
            f"reloads/{kind}",
            "src bigint, dst bigint, run_no int",
            get_key_columns(kind),
        )
        current_edges, _ = run_concurrently(
            spark,
            lambda: materialize(new_graph[kind]),
            lambda: table.insert_absent(old_graph[kind].withColumn("run_no", lit(1))),
        )
        table.insert_absent(current_edges.withColumn("run_no", lit(2)))
        fresh_edges = current_edges.withColumn("stale", lit(False))
        return table.read().join(fresh_edges, table.key, "left").fillna({"stale": True})

    kinds = ["PARTICIPATED_IN", "WAS_GIVEN_AT"]
    return union_with_label(
        dict(zip(kinds, map_concurrently(spark, reload_edges, kinds)))
    )


def graph_change_report(
    spark: SparkSession, source_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the rows per kind that a rebuild would add, remove or change in the ``as_of`` graph."""
    sources = Sources.at(spark, source_dir)
    old_archive, new_archive = _derive_snapshot_archives(sources, as_of)
    old_transcripts, new_transcripts = build_transcripts_with_shared_texts(
        sources,
        map_concurrently(
            spark, attrgetter("loaded_transcripts"), [old_archive, new_archive]
        ),
    )
    return compare_graphs(
        old_archive.graph_with(old_transcripts), new_archive.graph_with(new_transcripts)
    )


def compare_graphs(old_graph: Graph, new_graph: Graph) -> DataFrame:
    """Count the ``added``, ``removed``, ``changed`` and ``unchanged`` rows of each kind."""
    before, after = col("before"), col("after")
    counts = [
        count_if(before.isNull()).alias("added"),
        count_if(after.isNull()).alias("removed"),
        count_if(before != after).alias("changed"),
        count_if(before == after).alias("unchanged"),
    ]

    def count_changes(kind: str) -> DataFrame:
        key_columns = get_key_columns(kind)
        properties = struct(
            lit(True), *(NODES[kind].properties if kind in NODES else ())
        )
        old_df = old_graph[kind].select(*key_columns, properties.alias("before"))
        new_df = new_graph[kind].select(*key_columns, properties.alias("after"))
        return old_df.join(new_df, key_columns, "full").agg(*counts)

    return union_with_label({kind: count_changes(kind) for kind in KINDS})


def _derive_snapshot_archives(
    sources: Sources, as_of: datetime
) -> list[DerivedArchive]:
    def derive_archive(snapshot: Sources) -> DerivedArchive:
        archive = DerivedArchive(snapshot)
        archive.calls_and_transcripts()
        return archive

    snapshots = [sources.check(*UPSTREAM_SOURCES).published_before(as_of), sources]
    return map_concurrently(sources.spark, derive_archive, snapshots)


def _run_number(first_run_max_id: int) -> Column:
    return when(col("id") <= first_run_max_id, 1).otherwise(2).alias("run_no")


def _flag_changed_rows(
    stored: DataFrame,
    incoming: DataFrame,
    join_key: str,
    columns: list[str],
    flag_column: str,
) -> DataFrame:
    values = struct(*columns)
    joined = stored.join(
        incoming.select(join_key, values.alias("offered")), join_key, "left"
    )
    return joined.withColumn(
        flag_column, coalesce(values != col("offered"), lit(False))
    )

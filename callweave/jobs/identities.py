"""Identity resolution jobs that merge duplicate Participant nodes and preserve the merges in later loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from callweave.jobs.reloads import DEFAULT_AS_OF
from callweave.loaders.graph import merge_edges, store_master_graph
from callweave.loaders.identities import SPEAKER_EDGE_COLUMNS, merge_speakers
from callweave.loaders.masters import (
    get_or_build_call_master,
    get_or_build_company_master,
    store_calls,
    store_companies,
)
from callweave.loaders.run import Run
from callweave.loaders.transcripts import (
    fetch_transcripts,
    load_transcripts,
    prepare_load,
)
from callweave.plans.aliases import with_canonical_ids
from callweave.plans.graph import TRANSCRIPT_KINDS, flatten, get_key_columns
from callweave.plans.speakers import identity_groups
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    SPEAKER_ATTRIBUTE_COLUMNS,
    Transcripts,
)
from callweave.session import run_concurrently
from callweave.storage.scratch import materialize


def merge_participant_identities(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each identity group's Participant nodes into one canonical node and repoint their edges to it.

    The canonical node has the group's lowest id. As in a regular load, its properties come from the first
    statement at the company with the highest id. The graph and its ``SPOKEN_BY`` edges are loaded first
    if they do not exist. The id mapping is recorded in ``control/participant_merges`` and applied by all
    later loads. Returns the three updated tables as stored, with the number of original rows merged into
    each row in ``merged_from``.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    warehouse = run.warehouse
    kinds = ["Participant", *SPEAKER_EDGE_COLUMNS]
    transcripts, groups = run_concurrently(
        spark, lambda: _ensure_speaker_graph(run), lambda: identity_groups(run.sources)
    )
    graph_before = warehouse.graph(kinds)
    merge_speakers(warehouse, groups, transcripts.passages)

    def with_merge_counts(kind: str, df: DataFrame) -> DataFrame:
        key_columns, (speaker_column, other_endpoint) = get_key_columns(
            kind
        ), SPEAKER_EDGE_COLUMNS.get(kind, (PERSON_ID_COLUMN, PERSON_ID_COLUMN))
        remapped = with_canonical_ids(
            graph_before[kind].select(key_columns),
            speaker_column,
            warehouse.aliases(),
            other_endpoint,
        )
        return df.join(
            remapped.groupBy(key_columns).agg(count("*").alias("merged_from")),
            key_columns,
        )

    graph_after = warehouse.graph(kinds)
    return flatten(
        {kind: with_merge_counts(kind, df) for kind, df in graph_after.items()},
        "bigint",
    )


def load_after_identity_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load and merge speakers as of an earlier time, then load the current sources into the same graph.

    The second load creates no new identity groups and maps statements with a merged speaker id to its
    canonical id. Returns the stored Participant nodes and ``PARTICIPATED_IN`` edges, with ``run_no`` 1 for
    rows that existed after the merge and 2 for the rest, and each node's number of ``aliases``.
    """
    run = Run.open(spark, source_dir, warehouse_dir)
    warehouse = run.warehouse
    earlier_run = run.as_of(as_of)
    kinds = ["Participant", "PARTICIPATED_IN"]
    transcripts, groups = run_concurrently(
        spark, lambda: _load(earlier_run), lambda: identity_groups(earlier_run.sources)
    )
    merge_speakers(warehouse, groups, transcripts.passages)
    first_run_keys = flatten(warehouse.graph(kinds), "bigint").select(
        "kind", "src", "dst", lit(1).alias("run_no")
    )
    _load(run)

    graph = dict(warehouse.graph(kinds))
    alias_counts = (
        warehouse.aliases()
        .groupBy("canonical_id")
        .count()
        .toDF(PERSON_ID_COLUMN, "aliases")
    )
    graph["Participant"] = (
        graph["Participant"]
        .join(alias_counts, PERSON_ID_COLUMN, "left")
        .fillna({"aliases": 0})
    )
    graph_df = (
        flatten(graph, "bigint")
        .join(first_run_keys, ["kind", "src", "dst"], "left")
        .fillna({"run_no": 2})
    )
    return graph_df.select(*graph_df.drop("aliases").columns, "aliases")


def _load(run: Run) -> Transcripts:
    """Update the master tables and the graph without staging, and return the loaded transcripts."""

    def load_masters() -> None:
        store_calls(run)
        store_master_graph(run)

    store_companies(run)
    transcripts, _ = run_concurrently(
        run.spark,
        lambda: fetch_transcripts(run, get_or_build_company_master(run)),
        load_masters,
    )
    return load_transcripts(run.warehouse, transcripts)


def _ensure_speaker_graph(run: Run) -> Transcripts:
    """Build the transcript graph and ``SPOKEN_BY`` edges if missing, and return the loaded companies' transcripts."""
    warehouse = run.warehouse
    transcripts = prepare_load(run, get_or_build_company_master(run))
    if not warehouse.has_graph(TRANSCRIPT_KINDS):
        load_transcripts(warehouse, transcripts)
    if not warehouse.has_graph(["SPOKEN_BY"]):
        owner_passages = transcripts.passages.join(
            get_or_build_call_master(run), ["keydevid", "companyid"], "left_semi"
        )
        speaker_edges = (
            owner_passages.dropna(subset=[PERSON_ID_COLUMN, *SPEAKER_ATTRIBUTE_COLUMNS])
            .select(COMPONENT_ID_COLUMN, PERSON_ID_COLUMN)
            .toDF("src", "dst")
        )
        merge_edges(
            warehouse,
            {
                "SPOKEN_BY": with_canonical_ids(
                    speaker_edges, "dst", warehouse.aliases(), "src"
                )
            },
        )
    return transcripts.without(materialize(transcripts.failed_companies()))

"""Statement-level research tables and conversation analytics for calls."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from callweave.archive import Archive, StoredArchive, open_archive
from callweave.functions.conditions import total
from callweave.functions.text import word_count
from callweave.loaders.graph import between_stored_nodes, merge_nodes
from callweave.operators.sequence import (
    with_running_aggregates,
    running_max,
    with_previous,
)
from callweave.operators.stacking import union_with_label
from callweave.plans.aliases import with_canonical_ids
from callweave.plans.graph import transcript_nodes
from callweave.session import map_concurrently
from callweave.sources.schemas import ANALYSTS, EXECUTIVES
from callweave.storage.scratch import materialize
from callweave.storage.warehouse import Warehouse

CONTEXT_COLUMNS = [
    "keydevid",
    "statement_id",
    "statement_order",
    "person_id",
    "speaker_name",
    "speaker_type",
    "text",
    "companyid",
    "symbol",
    "country",
    "industry",
    "datetime_utc",
    "year",
    "quarter",
]


def statement_context(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish current statements, denormalized with their speaker, call, company, country and industry.

    The table is partitioned by year to enable partition pruning; calls without a timestamp
    go to the null partition. Returns the table as read back from the warehouse.
    """
    archive = open_archive(spark, source_dir)
    statements = archive.with_text(
        archive.turns("symbol", "country", "industry")
    ).select(CONTEXT_COLUMNS)
    return Warehouse(spark, warehouse_dir).publish(
        "research/statement_context", statements, partition_by=["year"]
    )


def call_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each call's full transcript, with one ``speaker: text`` entry per statement."""
    archive = open_archive(spark, source_dir)
    speaker = coalesce("speaker_name", lit("Unknown"))
    text = coalesce("text", lit(""))
    return (
        archive.with_text(archive.turns())
        .groupBy("keydevid", "companyid")
        .agg(
            count("*").alias("statements"),
            _concat_in_order(concat(speaker, lit(": "), text)).alias("full_text"),
        )
    )


def call_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each call's statement, participant and word counts, and the executives' share of words."""
    archive = open_archive(spark, source_dir)
    speaker_metrics = (
        archive.with_text(archive.turns())
        .groupBy("keydevid", "speaker_type", "person_id")
        .agg(
            count("*").alias("statements"),
            F.sum(word_count(col("text"))).alias("words"),
        )
    )
    is_executive, is_analyst = (
        col("speaker_type") == role for role in (EXECUTIVES, ANALYSTS)
    )
    call_metrics = speaker_metrics.groupBy("keydevid").agg(
        F.sum("statements").alias("statements"),
        count(when(is_executive, col("person_id"))).alias("executives"),
        count(when(is_analyst, col("person_id"))).alias("analysts"),
        F.sum("words").alias("words"),
        try_divide(total(when(is_executive, col("words"))), F.sum("words")).alias(
            "executive_share"
        ),
    )
    calls = archive.calls.select("keydevid", "companyid").join(
        call_metrics, "keydevid", "left"
    )
    return calls.fillna(0, ["statements", "executives", "analysts", "words"])


def question_answer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each analyst question with the executive statements that directly follow it."""
    archive = open_archive(spark, source_dir)
    qa_turns = archive.with_text(assign_questions(archive.turns()))
    is_answer = col("statement_id") != col("question_id")
    return qa_turns.groupBy("keydevid", "question_id").agg(
        F.max(when(~is_answer, col("person_id"))).alias("analyst_id"),
        count_if(is_answer).alias("answer_statements"),
        min_by("person_id", when(is_answer, col("statement_order"))).alias(
            "responder_id"
        ),
        _concat_in_order(when(is_answer, col("text"))).alias("answer_text"),
    )


def assign_questions(turns: DataFrame) -> DataFrame:
    """Return the questions and their answers, each tagged with its ``question_id``.

    An executive statement answers the closest preceding non-executive statement, provided an
    analyst made it. Statements with a null position are excluded.
    """
    eligible_turns = turns.filter(col("statement_order").isNotNull()).select(
        "companyid",
        "keydevid",
        "statement_order",
        "statement_id",
        "person_id",
        "speaker_type",
    )
    is_executive = col("speaker_type").eqNullSafe(EXECUTIVES)
    analyst_statement_id = when(col("speaker_type") == ANALYSTS, col("statement_id"))
    prompt = when(
        ~is_executive,
        struct("statement_order", analyst_statement_id.alias("question_id")),
    )
    filled_turns = with_running_aggregates(
        eligible_turns, ["keydevid"], ["statement_order"], prompt=running_max(prompt)
    )
    question_id = when(is_executive, col("prompt.question_id")).otherwise(
        analyst_statement_id
    )
    tagged_turns = filled_turns.withColumn("question_id", question_id).drop("prompt")
    return tagged_turns.filter(col("question_id").isNotNull())


def link_statements(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write two additional edge types for traversing a call from speaker to speaker.

    ``SPOKEN_BY`` links a statement to its identified speaker (by canonical ID, if merged), and ``FOLLOWED_BY``
    to the next statement in the call. Only edges between stored nodes are added to the graph, so the nodes
    are loaded first if there are none. Dangling edges, such as those of a company that failed to load, go
    to ``quarantine/links``. Returns both sets as read back from the warehouse, flagged by ``in_graph``.
    """
    archive = open_archive(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    turns = archive.turns()
    node_warehouse = _resolve_node_warehouse(warehouse, archive)
    builders = {
        "SPOKEN_BY": partial(_build_spoken_by_edges, aliases=node_warehouse.aliases()),
        "FOLLOWED_BY": _build_followed_by_edges,
    }

    def publish_edges(kind: str) -> DataFrame:
        candidates = materialize(builders[kind](turns).toDF("src", "dst").distinct())
        warehouse.graph_table(kind).replace(
            between_stored_nodes(node_warehouse, kind, candidates)
        )
        edges = warehouse.graph_table(kind).read()
        quarantined = warehouse.publish(
            f"quarantine/links/{kind}",
            candidates.join(edges, candidates.columns, "left_anti"),
        )
        return edges.withColumn("in_graph", lit(True)).union(
            quarantined.withColumn("in_graph", lit(False))
        )

    return union_with_label(
        dict(zip(builders, map_concurrently(spark, publish_edges, builders)))
    )


def _resolve_node_warehouse(target: Warehouse, archive: Archive) -> Warehouse:
    """Return the first warehouse with the required nodes; if none has them, write them to ``target``."""
    for warehouse in (
        [target, archive.warehouse] if isinstance(archive, StoredArchive) else [target]
    ):
        if warehouse.has_graph(["Participant", "Statement"]):
            return warehouse
    merge_nodes(target, transcript_nodes(archive.loaded_transcripts))
    return target


def _build_spoken_by_edges(turns: DataFrame, aliases: DataFrame | None) -> DataFrame:
    turns_with_speaker = turns.dropna(
        subset=["person_id", "speaker_name", "speaker_type"]
    )
    edges = turns_with_speaker.select("statement_id", "person_id")
    return with_canonical_ids(edges, "person_id", aliases, "statement_id")


def _build_followed_by_edges(turns: DataFrame) -> DataFrame:
    eligible_turns = turns.select(
        "keydevid", "statement_order", "statement_id"
    ).dropna()
    lagged_turns = with_previous(
        eligible_turns, ["keydevid"], ["statement_order"], ["statement_id"]
    )
    return lagged_turns.filter(col("previous").isNotNull()).select(
        "previous.statement_id", "statement_id"
    )


def _concat_in_order(text: Column) -> Column:
    """Concatenate a group's non-null texts with newlines in statement order; null if there are none."""
    position = col("statement_order")
    entry = struct(position.isNull().alias("unplaced"), position, text.alias("line"))
    lines = sort_array(collect_list(when(text.isNotNull(), entry)))["line"]
    return when(count(text) > 0, array_join(lines, "\n"))

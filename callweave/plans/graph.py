"""The property graph: one DataFrame per node label and per edge type.

A node table's first column is its key. An edge table stores its endpoint keys as ``(src, dst)``.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from callweave.operators.joins import get_shuffle_partitions
from callweave.operators.ranking import keep_first
from callweave.operators.stacking import union_with_label
from callweave.plans.calls import with_owner
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    POSITION_COLUMN,
    SPEAKER_ATTRIBUTE_COLUMNS,
    Transcripts,
)

Graph = Mapping[str, DataFrame]


class NodeKind(NamedTuple):
    """Schema of a node label: its key and properties, with their data types."""

    key: str
    key_type: str
    properties: dict[str, str]


class EdgeKind(NamedTuple):
    """Source and destination node labels of an edge type."""

    src: str
    dst: str


NODES = {
    "Company": NodeKind("companyid", "bigint", {"name": "string", "symbol": "string"}),
    "Country": NodeKind("name", "string", {}),
    "Industry": NodeKind("name", "string", {}),
    "ECC": NodeKind(
        "keydevid",
        "bigint",
        {
            "title": "string",
            "time": "timestamp",
            "quarter": "int",
            "year": "int",
            "symbol": "string",
        },
    ),
    "Participant": NodeKind(
        PERSON_ID_COLUMN, "bigint", {"name": "string", "description": "string"}
    ),
    "Statement": NodeKind(
        COMPONENT_ID_COLUMN,
        "bigint",
        {"text": "string", "name": "string", "statement_order": "int"},
    ),
}
EDGES = {
    "IN_COUNTRY": EdgeKind("Company", "Country"),
    "IN_INDUSTRY": EdgeKind("Company", "Industry"),
    "ARRANGED": EdgeKind("Company", "ECC"),
    "PARTICIPATED_IN": EdgeKind("Participant", "ECC"),
    "WAS_GIVEN_AT": EdgeKind("Statement", "ECC"),
}
# Optional edge types, added to a graph on request and never written by a load.
LINKS = {
    "SPOKEN_BY": EdgeKind("Statement", "Participant"),
    "FOLLOWED_BY": EdgeKind("Statement", "Statement"),
}
KINDS = (*NODES, *EDGES)
TRANSCRIPT_KINDS = ("Participant", "Statement", "PARTICIPATED_IN", "WAS_GIVEN_AT")
MASTER_KINDS = tuple(kind for kind in KINDS if kind not in TRANSCRIPT_KINDS)


def get_key_columns(kind: str) -> list[str]:
    """Return the columns that identify a node or an edge."""
    return [NODES[kind].key] if kind in NODES else ["src", "dst"]


def get_column_types(kind: str) -> dict[str, str]:
    """Return the column names and data types of a node or edge table."""
    if kind in NODES:
        key, key_type, properties = NODES[kind]
        return {key: key_type, **properties}
    return {
        endpoint: NODES[label].key_type
        for endpoint, label in get_endpoint_labels(kind).items()
    }


def get_endpoint_labels(kind: str) -> dict[str, str]:
    """Return the ``src`` and ``dst`` node labels of an edge type."""
    return (EDGES | LINKS)[kind]._asdict()


def master_nodes(companies: DataFrame, calls: DataFrame) -> Graph:
    """Return the nodes for companies, countries, industries and calls (``ECC``)."""
    calls_with_symbol = with_owner(calls, companies, "symbol")
    return _apply_column_names(
        Company=companies.select("companyid", "companyname", "symbol"),
        Country=companies.select("country").dropna().distinct(),
        Industry=companies.select("industry").dropna().distinct(),
        ECC=calls_with_symbol.select(
            "keydevid", "title", "datetime_utc", "quarter", "year", "symbol"
        ),
    )


def master_edges(companies: DataFrame, calls: DataFrame) -> Graph:
    """Return the edges from each company to its country, its industry and the calls it owns."""
    return _apply_column_names(
        IN_COUNTRY=companies.select("companyid", "country"),
        IN_INDUSTRY=companies.select("companyid", "industry"),
        ARRANGED=calls.select("companyid", "keydevid"),
    )


def transcript_nodes(transcripts: Transcripts) -> Graph:
    """Return one node per speaker and per statement.

    Conflicts resolve to the highest ``companyid``, as if companies were upserted in ascending id order.
    """
    speakers = keep_first(
        transcripts.participants, [PERSON_ID_COLUMN], [desc("companyid")]
    )
    return {
        "Participant": as_participant_nodes(speakers),
        "Statement": statement_nodes(transcripts, transcripts.passages),
    }


def statement_nodes(transcripts: Transcripts, passages: DataFrame) -> DataFrame:
    """Return one Statement node, including text, per component in a subset of the transcripts' passages."""
    if transcripts.partitions or "componenttext" in passages.columns:
        # Repartition first, or ranking would sort and spill each input split's text just to drop a few duplicates.
        passages = passages.repartition(
            transcripts.partitions or get_shuffle_partitions(passages),
            COMPONENT_ID_COLUMN,
        )
    deduplicated = keep_first(passages, [COMPONENT_ID_COLUMN], [desc("companyid")])
    return as_statement_nodes(transcripts.with_text(deduplicated, by_component=True))


def transcript_edges(transcripts: Transcripts) -> Graph:
    """Return the participant-to-call and statement-to-call edges, once per company that lists the call."""
    return _apply_column_names(
        PARTICIPATED_IN=transcripts.participations.select(PERSON_ID_COLUMN, "keydevid"),
        WAS_GIVEN_AT=transcripts.passages.select(COMPONENT_ID_COLUMN, "keydevid"),
    )


def as_participant_nodes(speakers: DataFrame) -> DataFrame:
    """Rename staged speaker columns to the properties of a Participant node."""
    return speakers.select(PERSON_ID_COLUMN, *SPEAKER_ATTRIBUTE_COLUMNS).toDF(
        *get_column_types("Participant")
    )


def as_statement_nodes(statements: DataFrame, *extra_cols: str) -> DataFrame:
    """Rename staged statement columns to the properties of a Statement node."""
    df = statements.select(
        COMPONENT_ID_COLUMN,
        "componenttext",
        "transcriptpersonname",
        POSITION_COLUMN,
        *extra_cols
    )
    return df.toDF(*get_column_types("Statement"), *extra_cols)


def node_keys(nodes: DataFrame, endpoint: str) -> DataFrame:
    """Select a node table's key, aliased to the given edge ``endpoint`` column for joining."""
    return nodes.select(col(nodes.columns[0]).alias(endpoint))


def flatten(graph: Graph, key_type: str) -> DataFrame:
    """Union nodes and edges into one DataFrame with ``kind``, ``src``, ``dst`` and all property columns.

    For nodes, both ``src`` and ``dst`` contain the node key.
    """
    dfs_by_kind = {}
    for kind, df in graph.items():
        keys = get_key_columns(kind)
        endpoints = (
            col(keys[0]).cast(key_type).alias("src"),
            col(keys[-1]).cast(key_type).alias("dst"),
        )
        properties = [
            column for column in df.columns if column not in keys or column == "name"
        ]
        dfs_by_kind[kind] = df.select(*endpoints, *properties)
    return union_with_label(dfs_by_kind)


def _apply_column_names(**tables: DataFrame) -> Graph:
    return {kind: df.toDF(*get_column_types(kind)) for kind, df in tables.items()}

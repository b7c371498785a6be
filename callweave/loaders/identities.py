"""Merge duplicate speakers in the stored graph and persist the merges so that later loads preserve them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from callweave.loaders.graph import get_incident_edges, merge_nodes
from callweave.operators.joins import look_up
from callweave.operators.ranking import keep_first
from callweave.plans.aliases import resolve_aliases, with_canonical_ids
from callweave.plans.graph import as_participant_nodes
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    SPEAKER_ATTRIBUTE_COLUMNS,
    STATEMENT_ORDER,
    first_appearances,
)
from callweave.session import map_concurrently
from callweave.storage.scratch import materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse

# Edge type -> (speaker column, other endpoint column).
SPEAKER_EDGE_COLUMNS = {"PARTICIPATED_IN": ("src", "dst"), "SPOKEN_BY": ("dst", "src")}


def merge_speakers(
    warehouse: Warehouse, groups: DataFrame, passages: DataFrame
) -> None:
    """Merge each ``person_id`` in ``groups`` into its ``canonical_id``, the lowest id in its group.

    Earlier merges are preserved, and groups they connect are merged transitively. As in a regular load, a
    canonical speaker takes its attributes from its first statement in ``passages`` for the highest company id.
    Only the merged speakers' nodes and edges are written.

    Aliases are stored first, new rows are inserted before old ones are deleted, and old nodes are deleted last.
    This never leaves a dangling edge, and a rerun completes an interrupted merge.
    """
    aliases = _record_merges(warehouse, groups)
    nodes = warehouse.graph_table("Participant")
    old_ids = aliases.select(col("person_id").alias(PERSON_ID_COLUMN))
    members = nodes.lookup(old_ids.union(aliases.select("canonical_id")).distinct())
    merge_nodes(
        warehouse,
        {
            "Participant": materialize(
                _build_canonical_nodes(members, aliases, passages)
            )
        },
    )

    def remap_edges(kind: str) -> None:
        remap_edges_to_canonical_ids(warehouse.graph_table(kind), kind, aliases)

    map_concurrently(
        warehouse.spark,
        remap_edges,
        [kind for kind in SPEAKER_EDGE_COLUMNS if warehouse.has_graph([kind])],
    )
    nodes.delete(old_ids)


def remap_edges_to_canonical_ids(edges: Table, kind: str, aliases: DataFrame) -> None:
    """Remap the ``edges`` of merged speakers to canonical ids, inserting new edges before deleting old ones."""
    speaker_col, other_col = SPEAKER_EDGE_COLUMNS[kind]
    stale_edges = materialize(
        get_incident_edges(edges, kind, {"Participant": aliases.select("person_id")})
    )
    edges.insert_absent(
        with_canonical_ids(stale_edges, speaker_col, aliases, other_col).distinct()
    )
    edges.delete(stale_edges)


def _record_merges(warehouse: Warehouse, groups: DataFrame) -> DataFrame:
    merges = groups.filter("person_id != canonical_id").select(
        "person_id", "canonical_id"
    )
    existing = warehouse.aliases()
    warehouse.participant_merges.replace(
        merges if existing is None else resolve_aliases(existing.union(merges))
    )
    return warehouse.aliases()


def _build_canonical_nodes(
    members: DataFrame, aliases: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return one node for each canonical id of the stored ``members``."""
    # A node whose statements are no longer in the sources keeps its stored attributes.
    existing = members.toDF(PERSON_ID_COLUMN, *SPEAKER_ATTRIBUTE_COLUMNS).withColumn(
        "old_id", col(PERSON_ID_COLUMN)
    )
    candidates = first_appearances(passages).unionByName(
        existing, allowMissingColumns=True
    )
    canonical_ids = with_canonical_ids(
        members.select(PERSON_ID_COLUMN), PERSON_ID_COLUMN, aliases, PERSON_ID_COLUMN
    ).distinct()
    remapped = with_canonical_ids(
        candidates, PERSON_ID_COLUMN, aliases, COMPONENT_ID_COLUMN
    )
    matched = look_up(
        remapped,
        PERSON_ID_COLUMN,
        canonical_ids,
        "left_semi",
        spread_by=COMPONENT_ID_COLUMN,
    )
    top_ranked = keep_first(
        matched, [PERSON_ID_COLUMN], [desc("companyid"), *STATEMENT_ORDER, "old_id"]
    )
    return as_participant_nodes(top_ranked)

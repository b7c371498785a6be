"""Resolution of merged speaker ids to canonical ids.

The alias table maps each merged ``person_id`` to its ``canonical_id``. Transitive aliases are
resolved when they are created, so a single join always finds the final canonical id.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from callweave.operators.connectivity import connected_components
from callweave.operators.joins import look_up
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    Transcripts,
    first_appearances,
    build_participants,
    build_participations,
)
from callweave.storage.scratch import materialize


def resolve_aliases(id_pairs: DataFrame) -> DataFrame:
    """Given pairs of ids for the same person, map each alias to the lowest id in its connected component."""
    components = materialize(connected_components(id_pairs))
    canonical_ids = components.groupBy("component").agg(
        F.min("node").alias("canonical_id")
    )
    resolved = look_up(components, "component", canonical_ids, spread_by="node")
    return resolved.filter("node != canonical_id").select(
        col("node").alias("person_id"), "canonical_id"
    )


def with_canonical_ids(
    df: DataFrame, column: str, aliases: DataFrame | None, spread_by: str
) -> DataFrame:
    """Replace aliases in ``column`` with canonical ids, allowing for skew from speakers such as the operator."""
    if aliases is None:
        return df
    joined = look_up(df, column, aliases, "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("canonical_id", column)).select(
        df.columns
    )


def canonicalize_speakers(
    transcripts: Transcripts, aliases: DataFrame | None
) -> Transcripts:
    """Rebuild participants and participations with canonical ids, leaving statements and their text untouched."""
    if aliases is None:
        return transcripts
    appearances = first_appearances(
        transcripts.passages.drop("componenttext"), "keydevid"
    )
    mapped = materialize(
        with_canonical_ids(appearances, PERSON_ID_COLUMN, aliases, COMPONENT_ID_COLUMN)
    )
    return replace(
        transcripts,
        participations=build_participations(mapped),
        participants=build_participants(mapped),
    )

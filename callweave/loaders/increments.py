"""Incremental load of the calls whose transcript versions have changed.

The warehouse stores a digest of every loaded version, per company and call. This is safer than a
timestamp watermark: versions are published late, out of order and without a timestamp, and their
passages and speaker rows may arrive after them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnotnull, lit, xxhash64

from callweave.loaders.graph import diff_nodes, merge_edges, merge_nodes
from callweave.loaders.manifest import Manifest
from callweave.loaders.run import Run
from callweave.loaders.transcripts import prepare_transcripts_for_write, master_listings
from callweave.operators.joins import look_up, semi_join, anti_join, salted_join
from callweave.operators.ranking import keep_first
from callweave.plans.aliases import with_canonical_ids
from callweave.plans.graph import (
    as_participant_nodes,
    statement_nodes,
    transcript_edges,
)
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    STATEMENT_ORDER,
    Transcripts,
    first_appearances,
    prefilter_sources,
    get_latest_passages,
    published_versions,
    lookup_passage_texts,
    build_transcripts_from_passages,
)
from callweave.session import run_concurrently
from callweave.sources.tables import Sources
from callweave.storage.scratch import Measured, materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse

_CALL_KEY = ["companyid", "keydevid"]
_VERSION_KEY = ["companyid", "transcriptid"]


def load_increment(run: Run, attempt: int = 1) -> Transcripts:
    """Reload the calls with a new, changed or withdrawn version, and return the processed transcripts.

    Versions of failed companies remain pending. Text is read only from new files and from files that
    contain a statement to be loaded.
    """
    warehouse = run.warehouse
    manifest = Manifest(run)
    loaded = run.warehouse.loaded_versions
    versions = materialize(_compute_version_digests(run, manifest))
    if is_initial_load := not loaded.exists():
        # Every version is new on the initial load, so skip change detection and source pruning.
        changed = versions
        affected = versions.select(_VERSION_KEY).distinct()
        transcripts = build_transcripts_from_passages(
            run.sources, get_latest_passages(run.sources, changed), master_listings(run)
        )
    else:
        changed = _find_changed_versions(versions, loaded)
        changed_call_versions = semi_join(
            versions.unionByName(changed),
            changed.select(_CALL_KEY).distinct(),
            _CALL_KEY,
        )
        affected = materialize(changed_call_versions.select(_VERSION_KEY).distinct())
        transcripts = _build_affected_statements(affected, versions, run, manifest)
    accepted = prepare_transcripts_for_write(warehouse, transcripts, attempt)
    failed = materialize(transcripts.failed_companies())
    reloaded = Measured(_exclude_companies(failed, affected))

    def update_speakers() -> None:
        _refresh_speakers(warehouse, reloaded.rows, accepted.passages, failed)

    def update_statements() -> None:
        sources = run.sources if is_initial_load else manifest.sources_of(reloaded.rows)
        nodes = find_changed_statements(
            warehouse.graph_table("Statement"), sources, accepted
        )
        merge_nodes(warehouse, {"Statement": nodes})

    if reloaded.count or is_initial_load:
        run_concurrently(run.spark, update_speakers, update_statements)
        merge_edges(warehouse, transcript_edges(accepted))
        warehouse.open_failures.delete(reloaded.rows.select("companyid").distinct())
        loaded.upsert(_exclude_companies(failed, changed))
    else:
        update_speakers()
    return transcripts


def find_changed_statements(
    target: Table, sources: Sources, transcripts: Transcripts
) -> DataFrame:
    """Return the transcripts' Statement nodes that are new or differ from those in ``target``.

    As in the manifest, texts are compared by digest, so only changed texts are shuffled.
    """
    passages = transcripts.passages
    texts = lookup_passage_texts(sources, passages)
    if not target.exists():
        return statement_nodes(replace(transcripts, texts=texts, extent=None), passages)
    digests = texts.withColumn("componenttext", xxhash64("componenttext"))
    incoming = statement_nodes(
        replace(transcripts, texts=digests, extent=None), passages
    )
    existing = target.candidates(passages.select(COMPONENT_ID_COLUMN)).withColumn(
        "text", xxhash64("text")
    )
    changed = materialize(diff_nodes(incoming, existing, target.key).drop("text"))
    with_text = changed.join(
        lookup_passage_texts(sources, changed).toDF(COMPONENT_ID_COLUMN, "text"),
        COMPONENT_ID_COLUMN,
    )
    return with_text.select(target.schema.names)


def _compute_version_digests(run: Run, manifest: Manifest) -> DataFrame:
    """Return each company, call and version with a ``digest`` of all inputs that affect its load."""
    published = published_versions(run.sources, master_listings(run))
    versions = published.join(manifest.contents(), "transcriptid", "left")
    calls = (
        run.warehouse.graph_table("ECC")
        .read()
        .select("keydevid", lit(True).alias("has_node"))
    )
    joined = look_up(versions, "keydevid", calls, "left", spread_by="transcriptid")
    return joined.select(
        *_CALL_KEY, "transcriptid", xxhash64("content", "has_node").alias("digest")
    )


def _find_changed_versions(versions: DataFrame, loaded: Table) -> DataFrame:
    """Return the new or changed ``versions``, plus withdrawn versions with a null digest."""
    previous = loaded.read().filter(isnotnull("digest"))
    withdrawn = anti_join(previous, versions, loaded.key).withColumn(
        "digest", lit(None)
    )
    return materialize(
        anti_join(versions, previous, versions.columns).unionByName(withdrawn)
    )


def _build_affected_statements(
    affected: DataFrame, versions: DataFrame, run: Run, manifest: Manifest
) -> Transcripts:
    """Build the statements of the ``affected`` versions.

    An affected version may also be listed under other calls, which influence where its passages are
    assigned. Those calls are included in passage selection, but their own versions are not reloaded.
    """
    affected_listings = semi_join(versions, affected, _VERSION_KEY)
    listings = materialize(
        semi_join(versions, affected_listings.select(_CALL_KEY).distinct(), _CALL_KEY)
    )
    passages = get_latest_passages(
        prefilter_sources(manifest.sources_of(listings), listings), listings
    )
    return build_transcripts_from_passages(
        run.sources,
        passages.join(affected, _VERSION_KEY, "left_semi"),
        master_listings(run),
    )


def _refresh_speakers(
    warehouse: Warehouse, reloaded: DataFrame, passages: DataFrame, failed: DataFrame
) -> None:
    """Rebuild the nodes of speakers whose first appearances may have changed, then upsert the appearances.

    This covers past and current speakers of the ``reloaded`` versions. It also covers speakers of failed
    or possibly just recovered companies, because only loaded companies contribute speaker attributes.
    """
    appearances = warehouse.first_appearances
    aliases = warehouse.aliases()

    def lookup_appearances(keys: DataFrame) -> DataFrame:
        stored = appearances.candidates(keys)
        return salted_join(
            stored, keys, keys.columns, "left_semi", spread_by=[COMPONENT_ID_COLUMN]
        )

    incoming = materialize(
        first_appearances(passages, "transcriptid").select(appearances.schema.names)
    )
    candidates = incoming
    if appearances.exists():
        recovered = reloaded.select("companyid").intersect(
            warehouse.failure_ledger.read().select("companyid")
        )
        affected = incoming.union(appearances.lookup(reloaded)).unionByName(
            lookup_appearances(recovered.union(failed))
        )
        person_ids = with_canonical_ids(
            affected.select(PERSON_ID_COLUMN).dropna().distinct(),
            PERSON_ID_COLUMN,
            aliases,
            PERSON_ID_COLUMN,
        )
        if aliases is not None:
            matched_aliases = look_up(
                aliases, "canonical_id", person_ids, "left_semi", spread_by="person_id"
            )
            person_ids = person_ids.union(
                matched_aliases.select("person_id")
            ).distinct()
        candidates = incoming.unionByName(
            lookup_appearances(materialize(person_ids)).join(
                reloaded, _VERSION_KEY, "left_anti"
            )
        )
    eligible = with_canonical_ids(
        _exclude_companies(failed, candidates),
        PERSON_ID_COLUMN,
        aliases,
        COMPONENT_ID_COLUMN,
    )
    deduplicated = keep_first(
        eligible, [PERSON_ID_COLUMN], [desc("companyid"), *STATEMENT_ORDER]
    )
    merge_nodes(
        warehouse, {"Participant": materialize(as_participant_nodes(deduplicated))}
    )
    # A version with no remaining speakers gets a row of nulls, which overwrites its previous rows.
    appearances.upsert(reloaded.join(incoming, _VERSION_KEY, "left"))


def _exclude_companies(companies: DataFrame, df: DataFrame) -> DataFrame:
    return salted_join(
        df, companies, ["companyid"], "left_anti", spread_by=["transcriptid"]
    )

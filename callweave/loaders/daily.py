"""The daily incremental load. Its two steps, masters and transcripts, are each skipped when up to date."""

from pyspark.sql.functions import col

from callweave.loaders.graph import extend_master_graph, store_master_graph
from callweave.loaders.increments import load_increment
from callweave.loaders.masters import highest_id, store_calls, store_companies
from callweave.loaders.receipts import StepState
from callweave.loaders.run import Run
from callweave.plans.graph import MASTER_KINDS, TRANSCRIPT_KINDS
from callweave.session import map_concurrently
from callweave.sources.schemas import (
    MASTER_SOURCES,
    TRANSCRIPT_SOURCES,
    UPSTREAM_SOURCES,
)
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse


def run_incremental_load(run: Run) -> None:
    """Load the changes since the last daily load. The run must not have opened its sources yet.

    Sources are fingerprinted before they are opened, so a file that arrives mid-load is picked up by the next run.
    """
    fingerprints = run.intake.stamps(UPSTREAM_SOURCES)

    def get_step_state(
        step: str, sources: tuple[str, ...], tables: list[Table]
    ) -> StepState:
        return StepState(
            run, step, {source: fingerprints[source] for source in sources}, tables
        )

    master_state = get_step_state(
        "masters", MASTER_SOURCES, _master_tables(run.warehouse)
    )
    if not master_state.current:
        run.sources.check(*UPSTREAM_SOURCES)
        _update_masters(run, graph_is_whole=master_state.intact)
        master_state.sign()
    transcript_inputs = ("transcript_detail", *TRANSCRIPT_SOURCES)
    transcript_state = get_step_state(
        "transcripts", transcript_inputs, _transcript_tables(run.warehouse)
    )
    if not transcript_state.current:
        run.sources.check(*transcript_inputs)
        load_increment(run)
        transcript_state.sign()


def _update_masters(run: Run, graph_is_whole: bool) -> None:
    """Add new companies and calls. Update the graph incrementally if it already has all earlier ones."""
    masters = [run.warehouse.company, run.warehouse.ecc]
    max_ids = map_concurrently(run.spark, highest_id, masters)
    store_companies(run)
    store_calls(run)
    if graph_is_whole:
        # Ids increase monotonically across writes, so the scan skips all earlier files.
        new_rows = (
            master.read().filter(col("id") > max_id)
            for master, max_id in zip(masters, max_ids)
        )
        extend_master_graph(run.warehouse, *new_rows)
    else:
        store_master_graph(run)


def _master_tables(warehouse: Warehouse) -> list[Table]:
    graph_tables = map(warehouse.graph_table, MASTER_KINDS)
    return [
        warehouse.company,
        warehouse.ecc,
        warehouse.excluded_companies,
        *graph_tables,
    ]


def _transcript_tables(warehouse: Warehouse) -> list[Table]:
    return [
        warehouse.company,
        warehouse.failure_ledger,
        warehouse.first_appearances,
        warehouse.loaded_versions,
        warehouse.participant_merges,
        *map(warehouse.graph_table, ["ECC", *TRANSCRIPT_KINDS]),
    ]

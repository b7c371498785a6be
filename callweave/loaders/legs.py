"""Resumable transcript load, batched by ascending company id.

The checkpoint advances only after a batch's edges are written. An interrupted batch is therefore
rerun in full, which is safe because node and edge merges are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from callweave.loaders.graph import merge_edges, merge_nodes
from callweave.loaders.masters import get_or_build_company_master
from callweave.loaders.run import Run
from callweave.loaders.transcripts import prepare_transcripts_for_write, prepare_load
from callweave.plans.graph import transcript_edges, transcript_nodes
from callweave.plans.statements import Transcripts
from callweave.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LoadBatch:
    """A range of companies whose nodes are written and whose edges are still pending."""

    warehouse: Warehouse
    companies: DataFrame
    transcripts: Transcripts

    def finish(self) -> None:
        """Write the edges, and only then advance the checkpoint past these companies."""
        merge_edges(self.warehouse, transcript_edges(self.transcripts))
        last_company = self.companies.agg(F.max("companyid").alias("companyid"))
        self.warehouse.checkpoint.append(last_company.dropna())


def read_checkpoint(warehouse: Warehouse) -> int | None:
    """Return the id of the last fully loaded company, or None if no batch has finished."""
    if not warehouse.checkpoint.exists():
        return None
    return warehouse.checkpoint.read().agg(F.max("companyid")).first()[0]


def is_pending(warehouse: Warehouse, checkpoint: int | None = None) -> Column:
    """Return a predicate for companies after ``checkpoint`` or the stored one. Without either, all match."""
    last_loaded_id = read_checkpoint(warehouse) if checkpoint is None else checkpoint
    return lit(True) if last_loaded_id is None else col("companyid") > last_loaded_id


def begin_load_batch(run: Run, through: int | None = None) -> LoadBatch:
    """Write the nodes of the companies after the checkpoint, up to and including ``through``."""
    checkpoint = read_checkpoint(run.warehouse)
    companies = get_or_build_company_master(run).filter(
        is_pending(run.warehouse, checkpoint)
    )
    if through is not None:
        companies = companies.filter(col("companyid") <= through)
    selective = checkpoint is not None or through is not None
    transcripts = prepare_transcripts_for_write(
        run.warehouse, prepare_load(run, companies, selective=selective)
    )
    merge_nodes(run.warehouse, transcript_nodes(transcripts))
    return LoadBatch(run.warehouse, companies, transcripts)

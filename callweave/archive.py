"""Cleaned input data for audits and analytics, read from a warehouse or derived from the sources."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from callweave.errors import NotLoadedError
from callweave.loaders.transcripts import read_staged
from callweave.plans.calls import (
    call_candidates,
    get_listings_between,
    assign_call_owners,
    with_owner,
)
from callweave.plans.companies import DEFAULT_SINCE, build_companies
from callweave.plans.graph import (
    MASTER_KINDS,
    Graph,
    master_edges,
    master_nodes,
    node_keys,
    transcript_edges,
    transcript_nodes,
)
from callweave.plans.statements import (
    COMPONENT_ID_COLUMN,
    PERSON_ID_COLUMN,
    POSITION_COLUMN,
    Transcripts,
    build_transcripts,
    company_listings,
)
from callweave.session import run_concurrently
from callweave.sources.intake import SourceReader
from callweave.sources.tables import Sources
from callweave.storage.scratch import materialize
from callweave.storage.table import Table
from callweave.storage.warehouse import STAGED_SCHEMAS, Warehouse

# Maps staged statement columns to the names used in analytics.
_ANALYTICS_COLUMN_NAMES = {
    COMPONENT_ID_COLUMN: "statement_id",
    POSITION_COLUMN: "statement_order",
    PERSON_ID_COLUMN: "person_id",
    "transcriptpersonname": "speaker_name",
    "speakertypename": "speaker_type",
}


def open_archive(spark: SparkSession, location: str) -> "Archive":
    """Open a loaded warehouse, or derive the archive on demand if ``location`` is a source."""
    if not location.startswith("jdbc:"):
        warehouse = Warehouse(spark, location)
        if warehouse.company.exists():
            return StoredArchive(warehouse)
    return DerivedArchive(SourceReader(spark, location).sources())


class Archive(ABC):
    """Base class for accessing companies, calls, transcripts and the graph."""

    def __init__(self, companies: DataFrame):
        self.companies = companies

    @property
    @abstractmethod
    def calls(self) -> DataFrame:
        """One row per call."""

    @property
    @abstractmethod
    def transcripts(self) -> Transcripts:
        """The statements and speakers of all companies, including those that fail to load."""

    @property
    @abstractmethod
    def graph(self) -> Graph:
        """All node and edge tables."""

    @cached_property
    def loaded_transcripts(self) -> Transcripts:
        """The statements and speakers used to build the graph, excluding companies that fail to load."""
        return self.transcripts.without(
            materialize(self.transcripts.failed_companies())
        )

    def calls_and_transcripts(self) -> tuple[DataFrame, Transcripts]:
        """Return the calls and transcripts, computing them concurrently."""
        spark = self.companies.sparkSession
        return tuple(
            run_concurrently(spark, lambda: self.calls, lambda: self.transcripts)
        )

    def turns(self, *company_columns: str) -> DataFrame:
        """Return one row per call and statement, with speaker and call columns but no text.

        A joint call appears once, under its owning company, whose ``company_columns`` are added.
        """
        calls, transcripts = self.calls_and_transcripts()
        if company_columns:
            calls = with_owner(calls, self.companies, *company_columns)
        passages = transcripts.passages.select(
            "companyid", "keydevid", *_ANALYTICS_COLUMN_NAMES
        )
        joined = passages.join(calls.drop("title"), ["keydevid", "companyid"])
        return joined.withColumnsRenamed(_ANALYTICS_COLUMN_NAMES)

    def with_text(self, turns: DataFrame) -> DataFrame:
        """Add ``text`` to rows keyed by ``companyid`` and ``statement_id``. Apply any filters first."""
        turns_with_text = self.transcripts.with_text(
            turns.withColumnRenamed("statement_id", COMPONENT_ID_COLUMN)
        )
        return turns_with_text.withColumnsRenamed(
            {COMPONENT_ID_COLUMN: "statement_id", "componenttext": "text"}
        )


class DerivedArchive(Archive):
    """An archive derived from the sources; each property is computed on first access and cached."""

    def __init__(self, sources: Sources, since: date = DEFAULT_SINCE):
        super().__init__(materialize(build_companies(sources, since)))
        self._sources = sources
        self._since = since

    @cached_property
    def calls(self) -> DataFrame:
        listings = get_listings_between(self._sources, self._since)
        return materialize(
            assign_call_owners(call_candidates(listings, self.companies))
        )

    @cached_property
    def transcripts(self) -> Transcripts:
        listings = company_listings(self._sources, self.companies, self._since)
        return build_transcripts(self._sources, listings)

    @cached_property
    def graph(self) -> Graph:
        self.calls_and_transcripts()
        return self.graph_with(self.loaded_transcripts)

    def graph_with(self, transcripts: Transcripts) -> Graph:
        """Build the graph from this archive's companies and calls and the given transcripts."""
        calls = self.calls
        # Every edge's source node exists by construction; only the destination call may be missing.
        valid_edges = {
            kind: edges.join(node_keys(calls, "dst"), "dst", "left_semi")
            .select("src", "dst")
            .distinct()
            for kind, edges in transcript_edges(transcripts).items()
        }
        return {
            **master_nodes(self.companies, calls),
            **transcript_nodes(transcripts),
            **master_edges(self.companies, calls),
            **valid_edges,
        }


class StoredArchive(Archive):
    """An archive read from a warehouse, so analytics jobs do not recompute the load."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.company.read().drop("id"))
        self.warehouse = warehouse

    @cached_property
    def calls(self) -> DataFrame:
        _require_loaded(self.warehouse.ecc)
        return self.warehouse.ecc.read().drop("id")

    @cached_property
    def transcripts(self) -> Transcripts:
        _require_loaded(*map(self.warehouse.staged, STAGED_SCHEMAS))
        return read_staged(self.warehouse)

    @cached_property
    def graph(self) -> Graph:
        _require_loaded(*map(self.warehouse.graph_table, MASTER_KINDS))
        return self.warehouse.graph()


def _require_loaded(*tables: Table) -> None:
    if missing_paths := [table.path for table in tables if not table.exists()]:
        raise NotLoadedError(f"not written yet: {', '.join(missing_paths)}")

"""The warehouse layout: the output tables, their paths and their schemas."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callweave.plans.graph import (
    KINDS,
    LINKS,
    NODES,
    Graph,
    get_column_types,
    get_key_columns,
)
from callweave.storage import files
from callweave.storage.formats import GZIP_JSON_LINES, JSON_LINES, TEXT_PARQUET
from callweave.storage.keyed import BucketedFormat, Clustered
from callweave.storage.scratch import scratch_path
from callweave.storage.table import Table

log = logging.getLogger(__name__)

COMPANY_SCHEMA = """
    id bigint, companyid bigint, companyname string, symbol string, country string, industry string
"""
CALL_SCHEMA = """
    keydevid bigint, companyid bigint, title string, quarter int, year int, datetime_utc timestamp
"""
BAD_ID_SCHEMA = """
    companyid bigint, transcriptid bigint, c_transcriptcomponentid bigint, table_name string,
    column_name string, raw_value string
"""
STAGED_SCHEMAS = {
    "statements": """
        companyid bigint, keydevid bigint, transcriptid bigint, c_componentorder int,
        c_transcriptcomponentid bigint, c_transcriptid bigint, c_transcriptpersonid bigint,
        transcriptpersonname string, speakertypename string, componenttext string, rn int
    """,
    "participations": """
        companyid bigint, c_transcriptpersonid bigint, keydevid bigint,
        transcriptpersonname string, speakertypename string
    """,
    "participants": """
        companyid bigint, c_transcriptpersonid bigint, transcriptpersonname string,
        speakertypename string, keydevid bigint
    """,
}


class Warehouse:
    """All stored tables under one root folder. Without a root, they are written to scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the full path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType | str, key: Sequence[str] = (), **options
    ) -> Table:
        """Return the table stored under ``name``."""
        return Table(self.spark, self.path(name), schema, key, **options)

    def clustered(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> Table:
        """Return a table clustered by ``key`` for efficient point lookups and deletes."""
        return self.table(name, schema, key, file_format=Clustered.by(key))

    def publish(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name, df.schema, **options)
        table.replace(df)
        return table.read()

    def report(self, name: str, df: DataFrame) -> None:
        """Write a small report under ``reports/`` and log its rows."""
        for row in self.publish(f"reports/{name}", df).collect():
            log.info("%s: %s", name, row.asDict())

    def new_model_path(self, name: str) -> str:
        """Return the folder for the next version of a model. Earlier versions are retained."""
        folder = self.path(f"models/{name}")
        versions = [
            int(entry)
            for entry in files.list_names(self.spark, folder)
            if entry.isdecimal()
        ]
        return f"{folder}/{max(versions, default=0) + 1}"

    @property
    def company(self) -> Table:
        """The company master table."""
        return self.clustered("staged/company", COMPANY_SCHEMA, ["companyid"])

    @property
    def ecc(self) -> Table:
        """The earnings conference call master table."""
        return self.clustered("staged/ecc", f"id bigint, {CALL_SCHEMA}", ["keydevid"])

    @property
    def excluded_companies(self) -> Table:
        """Permanently deleted companies, which loads must not reinsert into the master table."""
        return self.table("control/excluded_companies", "companyid bigint")

    @property
    def failure_ledger(self) -> Table:
        """Companies whose transcripts failed to load, per attempt."""
        return self.table("control/failed_companies", "companyid bigint, attempt int")

    @property
    def open_failures(self) -> Table:
        """Companies with unresolved load failures, and their retry counts."""
        return self.table(
            "control/open_failures", "companyid bigint, retries int", ["companyid"]
        )

    @property
    def bad_ids(self) -> Table:
        """Invalid source ids that caused a company's load to fail, per attempt."""
        return self.table("quarantine/bad_ids", f"{BAD_ID_SCHEMA}, attempt int")

    @property
    def staged_bad_ids(self) -> Table:
        """Invalid source ids that appear in the staged files only as nulls or missing rows."""
        return self.table("staged/bad_ids", BAD_ID_SCHEMA)

    @property
    def participant_merges(self) -> Table:
        """The mapping from each merged speaker id to its final canonical id."""
        return self.table(
            "control/participant_merges", "person_id bigint, canonical_id bigint"
        )

    def aliases(self) -> DataFrame | None:
        """Return the rows of ``participant_merges``; None if speakers have never been merged."""
        return (
            self.participant_merges.read() if self.participant_merges.exists() else None
        )

    @property
    def waiting_edges(self) -> Table:
        """Pending ``WAS_GIVEN_AT`` edges for feed statements whose call node does not exist yet."""
        return self.clustered(
            "control/waiting_edges", "src bigint, dst bigint", ["src", "dst"]
        )

    @property
    def checkpoint(self) -> Table:
        """The highest company id up to which all transcripts are loaded."""
        return self.table("control/checkpoint", "companyid bigint")

    @property
    def loaded_versions(self) -> Table:
        """Transcript versions loaded incrementally into the graph, with a digest of each."""
        schema = "companyid bigint, keydevid bigint, transcriptid bigint, digest bigint"
        return self.table(
            "control/loaded_versions", schema, ["transcriptid", "companyid", "keydevid"]
        )

    @property
    def first_appearances(self) -> Table:
        """Each speaker's first current statement in each incrementally loaded version."""
        schema = """
            transcriptid bigint, companyid bigint, c_transcriptcomponentid bigint,
            c_transcriptpersonid bigint, transcriptpersonname string, speakertypename string
        """
        return self.clustered(
            "control/first_appearances", schema, ["transcriptid", "companyid"]
        )

    def staged(self, name: str, *, gzip: bool = False) -> Table:
        """Return one of the three JSON Lines staging tables. ``gzip`` affects only writes."""
        file_format = GZIP_JSON_LINES if gzip else JSON_LINES
        return self.table(
            f"staged/{name}", STAGED_SCHEMAS[name], file_format=file_format
        )

    @property
    def parsed_statements(self) -> Table:
        """A Parquet copy of the staged statements, stored in their folder so it is invalidated with them."""
        staged = self.staged("statements")
        path = f"{[staged.path, *staged.folders()][-1]}/_parquet"
        return Table(self.spark, path, staged.schema, file_format=TEXT_PARQUET)

    def graph_table(self, kind: str, num_buckets: int | None = None) -> Table:
        """Return the table for a node label or an edge type.

        The text-heavy Statement table is bucketed; ``num_buckets`` applies to its first write.
        """
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in get_column_types(kind).items()
        )
        layer = "nodes" if kind in NODES else "edges"
        key = get_key_columns(kind)
        file_format = (
            BucketedFormat.by(key, buckets=num_buckets)
            if kind == "Statement"
            else Clustered.by(key)
        )
        return self.table(f"graph/{layer}/{kind}", schema, key, file_format=file_format)

    def has_graph(self, kinds: Iterable[str]) -> bool:
        """Return whether all of the given node and edge tables exist."""
        return all(self.graph_table(kind).exists() for kind in kinds)

    def graph(self, kinds: Iterable[str] = KINDS) -> Graph:
        """Return a snapshot of the stored graph, optionally limited to the given ``kinds``."""
        return {kind: self.graph_table(kind).read() for kind in kinds}

    def links(self) -> Graph:
        """Return the optional edge tables that exist."""
        return self.graph(kind for kind in LINKS if self.has_graph([kind]))

    def create_views(self) -> None:
        """Register snapshots of the tables as temporary views for ``spark.sql``.

        Staged tables keep their names; graph tables are named ``node_<label>`` and ``edge_<type>``.
        """
        tables = {"company": self.company, "ecc": self.ecc}
        tables.update({name: self.staged(name) for name in STAGED_SCHEMAS})
        if self.parsed_statements.exists():
            tables["statements"] = self.parsed_statements
        for kind in KINDS:
            tables[f"node_{kind}" if kind in NODES else f"edge_{kind}"] = (
                self.graph_table(kind)
            )
        for name, table in tables.items():
            table.read().createOrReplaceTempView(name.lower())

"""Run context shared by all load steps."""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from callweave.plans.companies import DEFAULT_SINCE
from callweave.sources.intake import SourceReader
from callweave.sources.tables import Sources
from callweave.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """The sources, target warehouse and earliest call date of a load."""

    spark: SparkSession
    intake: SourceReader
    sources: Sources
    warehouse: Warehouse
    since: date = DEFAULT_SINCE

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        since: date = DEFAULT_SINCE,
    ) -> "Run":
        """Create a run that loads from ``source_dir`` into ``warehouse_dir``, or scratch space if omitted.

        Invalid source ids are read as null and quarantined in ``quarantine/source_ids/<table>``.
        """
        warehouse = Warehouse(spark, warehouse_dir)

        def quarantine_bad_ids(table: str, bad_ids: DataFrame) -> None:
            warehouse.table(
                f"quarantine/source_ids/{table}", bad_ids.schema
            ).insert_absent(bad_ids)

        reader = SourceReader(spark, source_dir, quarantine_bad_ids)
        return cls(spark, reader, reader.sources(), warehouse, since)

    def as_of(self, cutoff: datetime) -> "Run":
        """Return a point-in-time copy of this run, limited to what was published before ``cutoff``."""
        return replace(self, sources=self.sources.published_before(cutoff))

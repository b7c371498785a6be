"""Access to the input tables by name."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callweave.session import map_concurrently
from callweave.sources import jdbc
from callweave.sources.schemas import SCHEMAS, conform_to_schema


def table_path(location: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory within a source folder."""
    return f"{location.rstrip('/')}/{table}.parquet"


def quarantine_path(location: str) -> str:
    """Return the path within a source folder for rows rejected during ingestion."""
    return f"{location.rstrip('/')}/quarantine"


def read_raw(
    spark: SparkSession,
    location: str,
    table: str,
    *,
    table_names: Mapping[str, str] | None = None,
    connections: int = jdbc.DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a raw table from a folder of ``<name>.parquet`` datasets or from a ``jdbc:`` URL.

    ``table_names`` maps logical table names to source names, optionally schema-qualified, where they
    differ. JDBC reads use at most ``connections`` connections per table.
    """
    source_name = (table_names or {}).get(table, table)
    if location.startswith("jdbc:"):
        return jdbc.read_table(
            spark, location, source_name, list(SCHEMAS[table]), connections
        )
    return spark.read.parquet(table_path(location, source_name))


class Sources:
    """The input tables, each loaded lazily and validated against its declared schema.

    ``bad_ids`` returns a table's invalid id values, if any. These values are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        bad_ids: Callable[[str], DataFrame | None] = lambda table: None,
    ):
        self.spark = spark
        self.bad_ids = bad_ids
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str, **options) -> "Sources":
        """Create sources from a folder or a ``jdbc:`` URL, passing ``options`` to ``read_raw``."""
        return cls(spark, partial(read_raw, spark, location, **options))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._open_table(table), table)
        return self._opened[table]

    def check(self, *tables: str) -> "Sources":
        """Open and validate the tables concurrently, so that a job fails fast on a schema mismatch."""
        map_concurrently(
            self.spark, self.__getitem__, [t for t in tables if t not in self._opened]
        )
        return self

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            self.bad_ids,
        )

    def publications(self) -> DataFrame:
        """Return transcript versions with their publication timestamp, which not every source provides."""
        return conform_to_schema(self["transcript"], "transcript", complete=True)

    def published_before(self, cutoff: datetime) -> "Sources":
        """Return a point-in-time view of the sources that lists only versions published before ``cutoff``."""
        published_df = self.publications().filter(col("created_utc") < lit(cutoff))
        listings_df = self["transcript_detail"].join(
            published_df, "transcriptid", "left_semi"
        )
        return self.replacing(transcript_detail=listings_df)

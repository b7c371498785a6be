"""Manifest of the passage and speaker source files, so that change detection reads only new files.

The manifest stores partial digests per file, version and block of adjacent passage ids. They combine into
the same version digest regardless of file layout, so rewriting or compacting files does not trigger a
reload. A file is considered unchanged as long as its path, size and modification time are the same.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, lit, shiftright, xxhash64

from callweave.loaders.run import Run
from callweave.operators.bloom import prefilter_by_keys
from callweave.operators.joins import look_up
from callweave.session import run_concurrently
from callweave.sources.intake import SOURCE_FILE_COLUMN
from callweave.sources.schemas import SCHEMAS
from callweave.sources.tables import Sources
from callweave.storage.scratch import Measured

_PASSAGES = "transcript_component"
_SPEAKERS = "component_person"
_BLOCK_BITS = 6


class Manifest:
    """The manifest of a run's sources. Instantiating it refreshes the stored manifest."""

    def __init__(self, run: Run):
        self._run = run
        self._passages, self._speakers = run_concurrently(
            run.spark,
            lambda: self._refreshed(_PASSAGES, _passage_digests),
            lambda: self._refreshed(_SPEAKERS, _speaker_digests),
        )

    def contents(self) -> DataFrame:
        """Return each ``transcriptid`` with a ``content`` digest of its passages and their speakers.

        The digest covers the speaker rows of every block that the version overlaps. A late-arriving row may
        therefore also trigger a harmless reload of an adjacent version.
        """
        speaker_digests = self._speakers.groupBy("block").agg(
            F.sum("digest").alias("speakers")
        )
        passage_digests = self._passages.groupBy("transcriptid", "block").agg(
            bit_xor("digest").alias("passages")
        )
        joined = look_up(
            passage_digests, "block", speaker_digests, spread_by="transcriptid"
        )
        content_digest = bit_xor(xxhash64("passages", "speakers"))
        return joined.groupBy("transcriptid").agg(content_digest.alias("content"))

    def sources_of(self, versions: DataFrame) -> Sources:
        """Return the sources pruned to the files with passages or speaker rows of these ``versions``."""
        passages = _filter_parts_by_ids(self._passages, versions.select("transcriptid"))
        parts_by_table = {
            _PASSAGES: passages,
            _SPEAKERS: _filter_parts_by_ids(self._speakers, passages.select("block")),
        }
        pruned = {
            table: self._run.intake.rows_in(table, parts)
            for table, parts in parts_by_table.items()
        }
        return self._run.sources.replacing(**pruned)

    def _refreshed(
        self, table: str, compute_digests: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add digests for a table's new files and delete those of removed files. Both steps are idempotent."""
        reader = self._run.intake
        manifest_table = self._run.warehouse.clustered(
            f"control/manifest/{table}",
            compute_digests(reader.rows(table)).schema,
            [SOURCE_FILE_COLUMN],
        )
        current_files = reader.listing(table).withColumn("change", lit(1))
        tracked_files = (
            manifest_table.read()
            .select(SOURCE_FILE_COLUMN)
            .distinct()
            .withColumn("change", lit(-1))
        )
        file_diff = (
            current_files.union(tracked_files)
            .groupBy(SOURCE_FILE_COLUMN)
            .agg(F.sum("change").alias("change"))
        )
        changes = Measured(
            file_diff.filter("change != 0"), new=count_if(col("change") > 0)
        )
        if changes.count > changes.measures["new"]:
            manifest_table.delete(changes.rows.filter("change < 0"))
        if changes.measures["new"]:
            new_files = changes.rows.filter("change > 0").select(SOURCE_FILE_COLUMN)
            digests = compute_digests(reader.rows_in(table, new_files))
            manifest_table.append(
                look_up(
                    digests,
                    SOURCE_FILE_COLUMN,
                    new_files,
                    "left_semi",
                    spread_by="block",
                )
            )
        return manifest_table.read()


def _filter_parts_by_ids(parts: DataFrame, ids: DataFrame) -> DataFrame:
    return prefilter_by_keys(parts, ids).join(ids.distinct(), ids.columns, "left_semi")


def _block() -> Column:
    return shiftright("transcriptcomponentid", _BLOCK_BITS).alias("block")


def _passage_digests(passages: DataFrame) -> DataFrame:
    digest = bit_xor(xxhash64(*SCHEMAS[_PASSAGES]))
    return passages.groupBy(SOURCE_FILE_COLUMN, "transcriptid", _block()).agg(
        digest.alias("digest")
    )


def _speaker_digests(speakers: DataFrame) -> DataFrame:
    # Sum the hashes: speaker rows may be duplicated, and equal hashes would cancel out under XOR.
    digest = F.sum(xxhash64(*SCHEMAS[_SPEAKERS]).cast("decimal(20)"))
    return speakers.groupBy(SOURCE_FILE_COLUMN, _block()).agg(digest.alias("digest"))

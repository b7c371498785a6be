"""Join strategy selection for joining per-document metadata back to document text."""

from pyspark.sql import DataFrame

from callweave.operators.joins import get_shuffle_partitions
from callweave.storage.scratch import Measured

# A task's hash table cannot spill to disk, so it must stay below this size.
MAX_HASH_TABLE_BYTES = 64 << 20

_BYTES_PER_ENTRY = 160


def prepare_text_join(metadata: Measured, payload_bytes: int = 0) -> DataFrame:
    """Add a join hint to ``metadata``, which has one row per document and ``payload_bytes`` of total payload.

    A shuffle hash join avoids sorting the texts. If the estimated hash table per task is too large, fall
    back to a sort-merge join, which can spill. Both strategies produce the same rows.
    """
    task_bytes = (
        metadata.count * _BYTES_PER_ENTRY + payload_bytes
    ) / get_shuffle_partitions(metadata.rows)
    return metadata.rows.hint(
        "shuffle_hash" if task_bytes <= MAX_HASH_TABLE_BYTES else "merge"
    )

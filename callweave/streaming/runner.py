"""Run streaming queries that write micro-batches to a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from callweave.operators.joins import semi_join
from callweave.operators.ranking import Order, keep_first
from callweave.storage.scratch import materialize, temporary_scratch
from callweave.storage.table import Table
from callweave.storage.warehouse import Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` on each new micro-batch of ``stream``, resuming from the checkpoint.

    The query stops once all available data is processed, unless ``every`` sets a trigger interval.
    Spark replays the last batch after a crash, so ``process_batch`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(warehouse.spark):
            # Re-read the rows in the batch session to get size statistics and adaptive query execution.
            process_batch(materialize(batch_df, warehouse.spark))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(run_batch)
        .option(
            "checkpointLocation", warehouse.path(f"streams/progress/{checkpoint_name}")
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_top_ranked(
    table: Table, updates: DataFrame, order: Order, ranked_by: Sequence[str]
) -> None:
    """Upsert each row of ``updates`` unless a stored row with the same key outranks it in ``order``.

    ``updates`` must have one row per key. Only the key and ``ranked_by`` columns are read from the
    table. Rows are ranked by value rather than arrival time, so late data and replayed batches are safe.
    """
    if table.exists():
        updates = materialize(updates.select(table.schema.names))
        compare_cols = [*table.key, *ranked_by]
        candidates = updates.union(table.lookup(updates)).select(compare_cols)
        updates = semi_join(
            updates, keep_first(candidates, table.key, order), compare_cols
        )
    table.upsert(updates)

"""Write a stream to a warehouse with exactly-once semantics.

Late records are always accepted, so a watermark could never evict state and Spark's state store would grow
without bound. Instead, the jobs keep their state in the partitioned tables that they maintain. Each
micro-batch is aggregated independently and then merged into only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mainwatch.session import short_lived_scratch
from mainwatch.sources.warehouse import Transaction, Warehouse

BatchJob = Callable[[Transaction, DataFrame], None]


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: BatchJob,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``job`` on each micro-batch, triggering every ``interval`` or with ``availableNow`` if none is given.

    The checkpoint is stored in the warehouse under ``name``, so a restarted stream resumes where it left off.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_batch_idempotently(
            warehouse, name, job, batch_df, batch_id
        )
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(warehouse.root / f"_streams/{name}"))
        .trigger(**trigger)
        .start()
    )


def apply_batch_idempotently(
    warehouse: Warehouse, name: str, job: BatchJob, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a batch atomically with its ID, so that it is skipped if Spark replays it after a crash."""
    note_key = f"streams/{name}/batch"
    last_batch_id = warehouse.snapshot().notes.get(note_key, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"Stream {name} is back at batch {batch_id} after {last_batch_id}: its checkpoint was lost"
        )
    if batch_id > last_batch_id:
        with short_lived_scratch(warehouse.spark), warehouse.transaction() as tx:
            job(tx, batch_df)
            tx.notes[note_key] = batch_id

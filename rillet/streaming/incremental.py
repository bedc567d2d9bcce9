"""Micro-batch plumbing: run a transform on what arrived since the last batch.

``incremental_run`` wraps ``foreachBatch``: the batch is persisted once so
that several outputs reuse one read and parse, and released afterwards.
Outputs are written to ``<folder>/batch_id=N``; replaying a batch after a
failure (``foreachBatch`` is at-least-once) finds its committed output and
leaves it, so each batch has one copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.streaming.offsets import first_deliveries
from rillet.streaming.tables import batch_of, claim, committed

BatchFn = Callable[[DataFrame, int], None]


def write_batch(df: DataFrame, folder: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output to its own folder ``<folder>/batch_id=N``.

    A replayed batch whose output was already committed is not written again
    (the same input gives the same output). Only an uncommitted folder left by
    a failed attempt of this batch is replaced.
    """
    path = f"{folder.rstrip('/')}/batch_id={batch_id}"
    claim(df.sparkSession, folder)
    if committed(df.sparkSession, path):
        return
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def incremental_run(stream: DataFrame, process: BatchFn, checkpoint: str,
                    trigger: dict | None = None, name: str | None = None,
                    skip_empty: bool = True, once: bool = False) -> StreamingQuery:
    """Start a query that calls ``process(batch_df, batch_id)`` for each micro-batch.

    With ``once``, redelivered records are left out: each record comes in the first
    batch that has it, however late its copies are (see ``offsets``).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "4 seconds"}`` or ``{"availableNow": True}``).
    Empty batches are skipped.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if skip_empty and batch.isEmpty():
                return
            with batch_of(batch.sparkSession, checkpoint):
                if not once:
                    process(batch, batch_id)
                    return
                fresh = first_deliveries(batch, batch_id, f"{checkpoint.rstrip('/')}/seen-offsets").persist()
                try:
                    process(fresh, batch_id)
                finally:
                    fresh.unpersist()
        finally:
            batch.unpersist()

    w = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def stream_tee(stream: DataFrame, branches: list[BatchFn], checkpoint: str,
               trigger: dict | None = None, once: bool = False) -> StreamingQuery:
    """One read of the stream feeding several outputs (e.g. console and a topic)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        for b in branches:
            b(batch, batch_id)
    return incremental_run(stream, process, checkpoint, trigger, once=once)


def run_until_caught_up(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def console_preview(n: int = 20) -> BatchFn:
    """A branch that shows up to ``n`` rows of each batch on the console (no order)."""
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.show(n, truncate=False)
    return show

"""Streaming sinks: exactly-once appends and replay-safe keyed upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append the stream's rows to the Parquet table at ``table``.

    The file sink records each committed micro-batch in the table's
    metadata log, and batch readers only see committed files, so a restart
    from ``checkpoint`` neither loses nor repeats rows. With
    ``available_now`` the query processes everything landed so far, in
    bounded micro-batches, and stops.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def upsert_batches(
    stream: DataFrame,
    merge: Callable[[DataFrame, int], object],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Hand every micro-batch and its batch id to ``merge``.

    ``merge`` must be idempotent per batch id: after a failure the last
    batch is replayed with the same id.
    """
    writer = (
        stream.writeStream.foreachBatch(merge)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

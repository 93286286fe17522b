"""Helpers for writing streaming micro-batches to the warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources import scratch


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and exits, resuming from the checkpoint on the next start.

    ``max_bytes`` splits a backlog of landing files into batches of roughly that size.
    ``state_partitions`` is the state store partition count for streaming aggregations and is fixed
    on the first run. Each partition writes a file per batch, so raise it only for aggregations
    with millions of groups.
    """

    checkpoint: str
    interval: str | None = None
    max_bytes: int | None = None
    state_partitions: int = 8

    def of(self, name: str) -> "Progress":
        """Return a copy with a separate checkpoint subdirectory for the named stream."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def for_each_load(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    progress: Progress,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its warehouse load name.

    The name is stable when Spark retries an interrupted batch. It includes the checkpoint's query
    ID, so batches from a new checkpoint aren't mistaken for ones already processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch.scope(spark):
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": progress.interval}
        if progress.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", progress.checkpoint)
        .trigger(**trigger)
        .start()
    )

"""Run a batch job on every micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.sources.store import Store


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    job: Callable[[Store, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `job` on each micro-batch, resuming from the store's checkpoint `name`.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Otherwise it processes the available
    data and terminates. Spark replays the last batch after a failure, so the job receives a store that tags writes
    with the query and batch IDs and skips any that were already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query ID is stored in the checkpoint. A new checkpoint resets batch IDs but gets a new query ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        job(
            Store(spark, store.root, store.base, tag=f"{query_id}-{batch_id}"), batch_df
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.checkpoint_folder(name)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()

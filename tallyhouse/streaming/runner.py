"""Run a streaming job continuously or until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.upserts import KeyedTable, RunningTotals

# Spark sets this property to the query ID, which is stable across restarts from one checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def write_batches_to_table(
    stream_df: DataFrame,
    target: KeyedTable | RunningTotals,
    batch_handler: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a job that passes each batch and its ID to `batch_handler` as `target`'s only writer.

    The table detects replayed batches by ID. Batch IDs restart with a new checkpoint, so the query
    fails if the table was written using a different checkpoint.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        target.store.claim(target.table, f"stream-{query_id}")
        batch_handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)


def start(
    job: DataStreamWriter, checkpoint_dir: str, trigger_interval: str = "0 seconds"
) -> StreamingQuery:
    """Start the job, resuming from the checkpoint if one exists."""
    return (
        job.option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=trigger_interval)
        .start()
    )


def drain(job: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    query = (
        job.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

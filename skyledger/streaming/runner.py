"""Runner for streaming jobs that write to warehouse tables with `foreachBatch`."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (`rows`) and the callback (`store`) that writes each micro-batch.

    Spark may replay the last micro-batch after a restart. `store` therefore receives an idempotency token for
    the batch, which lets a table detect a write that it has already committed.

    If `cached` is set, each micro-batch is cached during the write. Disable it for rows far larger than their files.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    checkpoint: str
    cached: bool = True

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with `availableNow` if none is given."""
        return (
            self.rows.writeStream.foreachBatch(self._store_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batches from a new checkpoint are never mistaken for replays.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            if self.cached:
                # Most jobs reuse the batch, some concurrently, so materialise the cache first with a count.
                batch.persist().count()
            self.store(batch, f"stream {query_id} batch {batch_id}")
        finally:
            batch.unpersist()

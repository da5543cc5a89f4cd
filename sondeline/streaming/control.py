"""Utilities for starting streaming queries and running several of them as one service."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sondeline.functions.times import format_interval
from sondeline.session import overriding
from sondeline.sources.tables import Sink

BatchHandler = Callable[[DataFrame, str], None]

_POLL_SECONDS = 0.05

_STATE_SETTINGS = {
    # Merge sessions within each partition before the shuffle, which is keyed only by sensor.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query.

    If ``every`` is None, the query processes the available data and stops. If zero, batches run back to back.
    """

    checkpoint: str
    every: timedelta | None = None

    def below(self, name: str) -> "StreamSettings":
        """Return a copy of the settings that checkpoints to the ``name`` subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with the DataFrame and ID of each micro-batch.

        A batch replayed after a crash keeps its ID. Batch numbers restart with each new checkpoint,
        so the batch ID also includes the query ID that Spark stores in the checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_number:010d}")

        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        if self.every is None:
            return writer.trigger(availableNow=True).foreachBatch(process_batch).start()
        return (
            writer.trigger(processingTime=format_interval(self.every))
            .foreachBatch(process_batch)
            .start()
        )

    def start_appending(self, stream: DataFrame, table: Sink) -> StreamingQuery:
        """Start a query that appends each row of a stream to the table exactly once."""

        def append_batch(batch_df: DataFrame, batch_id: str) -> None:
            if table.has(batch_id):
                # Spark commits state while evaluating a batch, so a replayed batch must still be evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(batch_df, batch_id)

        table.create()
        with overriding(stream.sparkSession, _STATE_SETTINGS):
            return self.start(stream, append_batch)


@contextmanager
def running(*starters: Callable[[], StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start the queries and stop them all when the ``with`` block exits, even on error."""
    with ExitStack() as stack:
        queries = []
        for start in starters:
            queries.append(start())
            stack.callback(queries[-1].stop)
        yield queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    while queries:
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]

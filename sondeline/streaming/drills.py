"""Fault injection for recovery drills, which verify that a restart neither loses nor duplicates data."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sondeline.streaming.control import BatchHandler, StreamSettings


class CrashingSettings(StreamSettings):
    """Settings that fail the query after a batch is processed but before Spark commits it."""

    _CAUSE = "crash of a recovery drill"

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        def handle_then_crash(batch_df: DataFrame, batch_id: str) -> None:
            handler(batch_df, batch_id)
            raise RuntimeError(self._CAUSE)

        return super().start(stream, handle_then_crash, mode)

    def await_crash(self, query: StreamingQuery) -> None:
        """Wait for the query to fail with the injected error. Re-raise any other failure."""
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if self._CAUSE not in str(exc):
                raise

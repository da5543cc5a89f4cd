"""Replay a stored range of topic messages to running queries to simulate live traffic."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondeline.functions.times import EPOCH, MICROSECOND
from sondeline.sources.topic import FolderTopic

DEFAULT_BATCHES = 3


def replay_messages(
    messages: DataFrame,
    num_batches: int,
    topic: FolderTopic,
    queries: Sequence[StreamingQuery],
) -> None:
    """Replay messages to the queries consuming the topic, in ``num_batches`` equal arrival-time intervals.

    Each interval is processed before the next is published, so it becomes one micro-batch.
    """
    for _ in topic.deliver_in_parts(
        messages, compute_arrival_boundaries(messages, num_batches)
    ):
        for query in queries:
            query.processAllAvailable()


def compute_arrival_boundaries(
    messages: DataFrame, num_intervals: int
) -> list[datetime]:
    """Return the timestamps that split the arrival-time range into ``num_intervals`` equal intervals."""
    arrival_micros = F.unix_micros("broker_time")
    start, end = (
        bound or 0
        for bound in messages.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    return [
        EPOCH + (start + (end - start) * i // num_intervals) * MICROSECOND
        for i in range(1, num_intervals)
    ]

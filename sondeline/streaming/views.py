"""Streaming materialized views: sensor state, the live view, windows and running totals.

Each batch is pre-aggregated before it is merged with stored data. Writes are tagged with the batch ID,
so replaying a batch after a crash is idempotent.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondeline import schemas
from sondeline.functions.status import status_aggregates
from sondeline.functions.times import MINUTE, SECOND, floor_time, shift_time
from sondeline.functions.totals import (
    count_of,
    max_of,
    mean_from_parts,
    mean_parts,
    merge_exprs,
    min_of,
    aggregate_exprs,
)
from sondeline.operators import codec
from sondeline.operators.selection import (
    DEFAULT_RANGE_MINUTES,
    filter_not_null,
    filter_identified_readings,
)
from sondeline.operators.trends import with_warning_share
from sondeline.operators.windows import (
    WINDOW_FIELDS,
    merge_parts,
    finalize_window_metrics,
    compute_window_partials,
)
from sondeline.session import cached
from sondeline.sources.folders import create_empty_df
from sondeline.sources.tables import RECENT_VERSIONS, SnapshotTable
from sondeline.sources.timetable import TimeTable
from sondeline.streaming.control import StreamSettings

_MESSAGE_ORDER = ("timestamp", *schemas.TOPIC_POSITION.names)


class SensorStates:
    """One row per sensor: its latest reading by event time, earliest timestamp and message count."""

    def __init__(self, spark: SparkSession, path: str):
        other_fields = (name for name in codec.FIELDS if name not in _MESSAGE_ORDER)
        self._totals = {
            "newest": max_of(F.struct(*_MESSAGE_ORDER, *other_fields)),
            "first_at": min_of("timestamp"),
            "messages": count_of(),
        }
        schema = self._summarize(create_empty_df(spark, schemas.MESSAGE)).schema
        self._table = SnapshotTable(spark, path, schema, RECENT_VERSIONS)

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that updates the table."""
        return settings.start(messages, self.upsert)

    def upsert(self, messages: DataFrame, batch_id: str) -> None:
        """Upsert one micro-batch. Late readings are always accepted but never overwrite newer ones."""
        if batch_id not in self._table.labels():
            combined = self._table.read().unionByName(self._summarize(messages))
            self._table.publish(
                combined.groupBy("sensor_id").agg(*merge_exprs(self._totals)), batch_id
            )

    def read(self) -> DataFrame:
        """Return the current state of all sensors."""
        return self._table.read().select(
            *(f"newest.{name}" for name in codec.FIELDS), "first_at", "messages"
        )

    def _summarize(self, messages: DataFrame) -> DataFrame:
        return (
            filter_identified_readings(codec.decode(messages))
            .groupBy("sensor_id")
            .agg(*aggregate_exprs(self._totals))
        )


class TrailingView:
    """Per-sensor battery metrics and latest status, starting ``lookback`` before the latest arrival time.

    Cutoffs are whole seconds and never decrease, so the state only needs aggregates per sensor and
    second, and expired seconds can be evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookback: timedelta = DEFAULT_RANGE_MINUTES * MINUTE,
    ):
        self._span = lookback
        self._totals = {
            "readings": count_of(),
            **mean_parts("battery_mean", F.col("battery_level")),
            "battery_min": min_of("battery_level"),
            "battery_max": max_of("battery_level"),
            "newest": max_of(F.struct(*_MESSAGE_ORDER, "status")),
        }
        partials = self._per_second(create_empty_df(spark, schemas.MESSAGE)).withColumn(
            "cutoff", F.col("second")
        )
        self._seconds = SnapshotTable(
            spark, f"{path}/seconds", partials.schema, RECENT_VERSIONS
        )
        self._view = SnapshotTable(
            spark, f"{path}/view", self._render(partials).schema, RECENT_VERSIONS
        )

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that refreshes the view after each micro-batch."""
        return settings.start(messages, self.refresh)

    def refresh(self, messages: DataFrame, batch_id: str) -> None:
        """Process one micro-batch and publish the view."""
        if batch_id not in self._seconds.labels():
            stored = self._seconds.read()
            cutoff = self._next_cutoff(stored, messages)
            combined = filter_not_null(stored, "sensor_id").unionByName(
                self._per_second(messages), allowMissingColumns=True
            )
            # A sentinel row with a null sensor_id preserves the cutoff even when all readings have expired.
            sentinel = messages.sparkSession.range(1, numPartitions=1).select()
            retained = combined.filter(F.col("second") >= cutoff).unionByName(
                sentinel, allowMissingColumns=True
            )
            self._seconds.publish(retained.withColumn("cutoff", cutoff), batch_id)
        self._view.publish(self._render(self._seconds.read()), batch_id)

    def read(self) -> DataFrame:
        """Return the most recently published view."""
        return self._view.read()

    def _per_second(self, messages: DataFrame) -> DataFrame:
        readings = filter_identified_readings(
            codec.decode(
                messages, ["timestamp", "sensor_id", "battery_level", "status"]
            )
        )
        second = floor_time("timestamp", SECOND).alias("second")
        return readings.groupBy(second, "sensor_id").agg(*aggregate_exprs(self._totals))

    def _next_cutoff(self, stored: DataFrame, messages: DataFrame) -> Column:
        """Return the cutoff after this batch as a literal."""
        cutoffs = stored.select("cutoff").union(
            messages.select(shift_time("broker_time", -self._span))
        )
        return F.timestamp_seconds(
            F.lit(cutoffs.agg(F.max(F.unix_seconds("cutoff"))).first()[0])
        )

    def _render(self, partials: DataFrame) -> DataFrame:
        return (
            filter_not_null(partials, "sensor_id")
            .groupBy("sensor_id", "cutoff")
            .agg(*merge_exprs(self._totals))
            .select(
                "sensor_id",
                "cutoff",
                "readings",
                mean_from_parts("battery_mean"),
                "battery_min",
                "battery_max",
                F.col("newest.timestamp").alias("latest_at"),
                F.col("newest.status").alias("latest_status"),
            )
        )


class UpdatingWindows:
    """Tumbling windows (one minute by default) that are visible immediately and updated by arbitrarily late data.

    The ingest service delays each window by the allowed lateness and drops later readings. Here, each batch
    appends partial sums and counts that are merged into the affected hourly partitions, so no data is lost.
    """

    def __init__(self, spark: SparkSession, path: str, width: timedelta = MINUTE):
        self._width = width
        schema = compute_window_partials(
            create_empty_df(spark, schemas.READING), width
        ).schema
        self._parts = TimeTable(spark, path, schema, "window_start", merge=merge_parts)

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that updates the windows."""
        return settings.start(messages, self.revise)

    def revise(self, messages: DataFrame, batch_id: str) -> None:
        """Append the partial window aggregates for one micro-batch."""
        self._parts.append(
            compute_window_partials(codec.decode(messages, WINDOW_FIELDS), self._width),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return window metrics for all readings processed so far."""
        return finalize_window_metrics(self._parts.read())

    def read_since(self, start_time: datetime) -> DataFrame:
        """Return windows starting at or after ``start_time``, pruning earlier hourly partitions."""
        return finalize_window_metrics(self._parts.read_since(start_time))


class WarningTotals:
    """Running reading, warning and malfunction counts for each sensor, with its share of all warnings."""

    def __init__(self, spark: SparkSession, path: str):
        schema = with_warning_share(
            self._count(create_empty_df(spark, schemas.MESSAGE))
        ).schema
        self._table = SnapshotTable(spark, path, schema, RECENT_VERSIONS)

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Publish the complete totals after each micro-batch. Aggregation state is stored in the checkpoint."""
        return settings.start(self._count(messages), self._publish, mode="complete")

    def read(self) -> DataFrame:
        """Return the most recently published totals."""
        return self._table.read()

    def _publish(self, counts: DataFrame, batch_id: str) -> None:
        with cached(counts):
            self._table.publish(with_warning_share(counts), batch_id)

    @staticmethod
    def _count(messages: DataFrame) -> DataFrame:
        readings = filter_not_null(
            codec.decode(messages, ["sensor_id", "status"]), "sensor_id"
        )
        return readings.groupBy("sensor_id").agg(*aggregate_exprs(status_aggregates()))

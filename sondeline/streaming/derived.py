"""Derived streams: archived readings, deduplicated readings, sliding windows and sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondeline import schemas
from sondeline.functions.times import MINUTE, to_micros, shift_time
from sondeline.operators import codec
from sondeline.operators.health import GAP_THRESHOLD
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.operators.windows import (
    sessionize_readings,
    merge_panes,
    aggregate_panes,
    panes_to_sliding_windows,
)
from sondeline.session import cached
from sondeline.sources.folders import create_empty_df
from sondeline.sources.tables import RECENT_VERSIONS, SnapshotTable
from sondeline.sources.timetable import TimeTable
from sondeline.streaming.control import StreamSettings
from sondeline.streaming.ingest import LATENESS, with_lateness


def parse_archived_readings(lines: DataFrame) -> DataFrame:
    """Parse archived payloads, accepting whole-second timestamps and dropping readings without a timestamp."""
    return filter_not_null(codec.decode(lines, whole_seconds=True), "timestamp")


def start_deduplication(
    messages: DataFrame, table: TimeTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that appends each distinct reading once, however late it or its duplicates arrive.

    The target table serves as the deduplication state. Duplicates share a timestamp, so each batch is compared
    only with the hourly partitions it overlaps.
    """

    def append_new_readings(readings: DataFrame, batch_id: str) -> None:
        with cached(readings.distinct()) as deduplicated:
            table.append_missing(deduplicated, codec.FIELDS, batch_id)

    return settings.start(
        filter_identified_readings(codec.decode(messages)).select(*codec.FIELDS),
        append_new_readings,
    )


class SlidingWindowMetrics:
    """Per-sensor metrics over windows of length ``width`` that advance by ``slide``, written as they close.

    A window closes once the latest event time across all sensors is ``lateness`` past its end. Pane aggregates are
    retained until the last window covering them closes, so a late reading counts in all of its open windows.
    """

    _FIELDS = (
        "timestamp",
        "sensor_id",
        "temperature",
        "co2_level",
        "battery_level",
        "status",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width: timedelta = 10 * MINUTE,
        slide: timedelta = MINUTE,
        lateness: timedelta = LATENESS,
    ):
        self._width = width
        self._slide = slide
        self._lateness = lateness
        panes = self._summarize(create_empty_df(spark, schemas.MESSAGE))
        self._panes = SnapshotTable(
            spark, f"{path}/panes", panes.schema, RECENT_VERSIONS
        )
        self._windows = TimeTable(
            spark,
            f"{path}/rows",
            panes_to_sliding_windows(panes, width, slide).schema,
            "window_end",
        )

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that writes windows as they close."""
        self._windows.create()
        return settings.start(messages, self.advance)

    def advance(self, messages: DataFrame, batch_id: str) -> None:
        """Process one micro-batch, skipping it if ``batch_id`` is already committed."""
        if batch_id in self._panes.labels():
            return
        stored = self._panes.read()
        with cached(
            merge_panes(stored.unionByName(self._summarize(messages)))
        ) as panes:
            prev_watermark = self._closed_until(stored)
            watermark = self._closed_until(panes)
            end = F.col("window_end")
            is_closing = (prev_watermark.isNull() | (end > prev_watermark)) & (
                end <= watermark
            )
            # Write the windows first, so a replay after a crash between the writes starts from the same panes.
            self._windows.append(
                panes_to_sliding_windows(panes, self._width, self._slide).filter(
                    is_closing
                ),
                batch_id,
            )
            self._panes.publish(
                panes.filter(shift_time("pane", self._width) > watermark), batch_id
            )

    def read(self) -> DataFrame:
        """Return the closed windows."""
        return self._windows.read()

    def _summarize(self, messages: DataFrame) -> DataFrame:
        return aggregate_panes(
            filter_identified_readings(codec.decode(messages, self._FIELDS)),
            self._width,
            self._slide,
        )

    def _closed_until(self, panes: DataFrame) -> Column:
        """Return the watermark as a literal, or null if there are no readings.

        The latest pane is always retained, so the watermark never decreases.
        """
        max_event_micros = panes.agg(F.max(F.unix_micros("last_at"))).first()[0]
        return F.timestamp_micros(
            F.lit(max_event_micros).cast("long") - to_micros(self._lateness)
        )


def detect_closed_sessions(
    messages: DataFrame,
    gap_duration: timedelta = GAP_THRESHOLD,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Emit each sensor session once readings from other sensors advance the watermark past its end."""
    readings = filter_identified_readings(
        codec.decode(messages, ["timestamp", "sensor_id", "battery_level", "status"])
    )
    return with_lateness(
        readings, lateness, lambda df: sessionize_readings(df, gap_duration)
    )

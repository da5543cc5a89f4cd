"""Match malfunctions with the warnings that shortly preceded them.

A stream self-join would pair every warning of a hot sensor with every nearby malfunction in a single
task. Instead, events are logged to a table and each batch is matched using running aggregates.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from sondeline import schemas
from sondeline.functions.status import MALFUNCTION, WARNING, has_status
from sondeline.functions.times import MICROSECOND, MINUTE, floor_time, shift_time
from sondeline.functions.totals import count_of, max_of, min_of
from sondeline.operators import codec
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.primitives.joins import LookupTable
from sondeline.primitives.ranges import with_trailing_aggregates
from sondeline.session import cached
from sondeline.sources.timetable import TimeTable
from sondeline.streaming.control import StreamSettings

ESCALATION = schemas.schema(
    sensor_id=LongType(),
    malfunction_at=TimestampType(),
    warnings=LongType(),
    first_warning_at=TimestampType(),
    last_warning_at=TimestampType(),
)

# Events are bucketed into panes the length of the lookback window.
_LOGGED_EVENT = schemas.schema(schemas.STATUS_EVENT, pane=TimestampType())


def match_escalations(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return malfunctions that have a strictly earlier warning from the same sensor within ``lookback``.

    ``events`` must be deduplicated and contain only warnings and malfunctions.
    """
    is_malfunction = has_status(MALFUNCTION)
    # Shift warnings forward by one microsecond to turn "strictly earlier" into an inclusive range.
    shifted_time = F.when(is_malfunction, F.col("timestamp")).otherwise(
        shift_time("timestamp", MICROSECOND)
    )
    aggregates = {
        "warnings": count_of(),
        "first_warning_at": min_of("timestamp"),
        "last_warning_at": max_of("timestamp"),
    }
    matched = with_trailing_aggregates(
        events.withColumn("moved", shifted_time),
        ["sensor_id"],
        "moved",
        lookback - MICROSECOND,
        aggregates,
        is_malfunction,
    )
    return filter_not_null(matched, "warnings").withColumnRenamed(
        "timestamp", "malfunction_at"
    )


class Escalations:
    """Matches malfunctions with recent preceding warnings, regardless of arrival order or lateness.

    Each batch reads only the hourly log partitions around its events and recomputes only nearby malfunctions.
    A match's warning count never decreases, so the version with the highest count is the latest.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookback: timedelta = 2 * MINUTE
    ):
        self._within = lookback
        self._log = TimeTable(spark, f"{path}/events", _LOGGED_EVENT, "pane")
        self._matches = TimeTable(
            spark,
            f"{path}/matches",
            ESCALATION,
            "malfunction_at",
            merge=_get_latest_matches,
        )

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that updates the matches."""
        return settings.start(messages, self.match)

    def match(self, messages: DataFrame, batch_id: str) -> None:
        """Process one micro-batch. Resent events may be logged twice but are deduplicated before matching."""
        fields = schemas.STATUS_EVENT.names
        alert_events = filter_identified_readings(
            codec.decode(messages, fields)
        ).filter(has_status(WARNING, MALFUNCTION))
        with cached(
            alert_events.select(
                *fields, floor_time("timestamp", self._within).alias("pane")
            )
        ) as new_events:
            self._log.append(new_events, batch_id)
            with cached(
                self._logged_near(new_events).select(fields).distinct()
            ) as events:
                self._matches.append(match_escalations(events, self._within), batch_id)

    def read(self) -> DataFrame:
        """Return one row per malfunction preceded by at least one warning."""
        return self._matches.read()

    def read_since(self, start_time: datetime) -> DataFrame:
        """Return matches for malfunctions at or after ``start_time``, pruning earlier hourly partitions."""
        return self._matches.read_since(start_time)

    def _logged_near(self, new_events: DataFrame) -> DataFrame:
        """Return the logged malfunctions that ``new_events`` may affect, along with their candidate warnings."""
        # A new event affects malfunctions in its own pane and the next. Matching also needs the previous pane.
        pane_starts = F.array(
            *(shift_time("pane", offset * self._within) for offset in (-1, 0, 1))
        )
        candidate_panes = new_events.select(
            "sensor_id", F.posexplode(pane_starts).alias("step", "pane")
        )
        logged_events = self._log.read_periods_of(candidate_panes)
        panes = candidate_panes.groupBy("sensor_id", "pane").agg(
            (F.max("step") > 0).alias("affected")
        )
        return (
            LookupTable(panes, ["sensor_id", "pane"])
            .join(logged_events)
            .filter(has_status(WARNING) | F.col("affected"))
        )


def _get_latest_matches(matches: DataFrame) -> DataFrame:
    latest_match = F.max_by(F.struct(*ESCALATION.names), "warnings").alias("current")
    return (
        matches.groupBy("sensor_id", "malfunction_at")
        .agg(latest_match)
        .select("current.*")
    )

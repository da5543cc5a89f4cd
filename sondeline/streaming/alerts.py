"""Streaming alerts for sensor status changes and CO2 anomalies.

Streaming state keyed by sensor would send all messages for a hot sensor to a single task. These jobs
store their state in tables instead, and process each micro-batch with operators that handle key skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from sondeline import schemas
from sondeline.functions.display import format_alert
from sondeline.functions.numeric import is_finite, is_non_constant
from sondeline.functions.status import NORMAL
from sondeline.functions.totals import min_of
from sondeline.operators import codec
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.primitives.joins import LookupTable
from sondeline.primitives.ordered import RunningAggregate, with_running_aggregates
from sondeline.session import cached, materialize
from sondeline.sources.tables import RECENT_VERSIONS, Sink, SnapshotTable
from sondeline.streaming.control import StreamSettings

STATUS_CHANGE = schemas.schema(
    schemas.TOPIC_POSITION,
    sensor_id=LongType(),
    timestamp=TimestampType(),
    **dict.fromkeys(("old_status", "new_status", "alert"), StringType()),
)
BASELINE_ALERT = schemas.schema(
    schemas.TOPIC_POSITION,
    schemas.STATUS_EVENT,
    **dict.fromkeys(
        ("co2_level", "baseline_mean", "baseline_stddev", "z"), DoubleType()
    ),
)

_ARRIVED_EVENT = schemas.schema(
    schemas.TOPIC_POSITION, schemas.STATUS_EVENT, broker_time=TimestampType()
)


class StatusChanges:
    """Appends a row to ``alerts`` whenever a sensor changes status. The initial status is normal.

    Readings are processed in arrival order, and a reading is ignored unless it is newer than all previous
    readings for its sensor. The current status is therefore that of the latest reading so far, with ties
    broken by earliest arrival. This is a running aggregate, so no sequential scan is needed.
    """

    def __init__(self, spark: SparkSession, state_path: str, alerts: Sink):
        self._accepted = SnapshotTable(
            spark, state_path, _ARRIVED_EVENT, RECENT_VERSIONS
        )
        self._alerts = alerts

    def follow(self, messages: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a streaming query that reports status changes."""
        self._alerts.create()
        return settings.start(messages, self.report)

    def report(self, messages: DataFrame, batch_id: str) -> None:
        """Report status changes in one batch, ordered after all earlier batches regardless of arrival time."""
        if batch_id in self._accepted.labels():
            return
        with cached(
            filter_identified_readings(
                codec.decode(messages, schemas.STATUS_EVENT.names)
            )
        ) as new_readings:
            state = self._accepted.read().withColumn("is_new", F.lit(False))
            self._advance(
                state.unionByName(new_readings.withColumn("is_new", F.lit(True))),
                batch_id,
            )

    def _advance(self, readings: DataFrame, batch_id: str) -> None:
        """Append the changes before saving each sensor's last accepted reading, so a crash loses no alerts."""
        order_cols = ["is_new", *schemas.ARRIVAL_ORDER]
        sort_key = F.struct(
            (-F.unix_micros("timestamp")).alias("age"), *order_cols, "status"
        )
        previous_accepted = RunningAggregate(min_of(sort_key), inclusive=False)
        old_status = F.coalesce("in_force.status", F.lit(NORMAL))
        changes = (
            with_running_aggregates(
                readings, ["sensor_id"], order_cols, in_force=previous_accepted
            )
            .filter(
                F.col("is_new")
                & (F.isnull("in_force") | (sort_key < F.col("in_force")))
            )
            .filter(F.col("status") != old_status)
            .withColumns(
                {"old_status": old_status, "alert": format_alert("sensor_id", "status")}
            )
            .withColumnRenamed("status", "new_status")
        )
        self._alerts.append(changes, batch_id)
        last_accepted = F.min_by(F.struct(*_ARRIVED_EVENT.names), sort_key).alias(
            "last"
        )
        self._accepted.publish(
            readings.groupBy("sensor_id").agg(last_accepted).select("last.*"), batch_id
        )


def compute_co2_baselines(history: DataFrame, min_samples: int = 30) -> DataFrame:
    """Compute the CO2 mean and standard deviation per sensor, skipping sensors with too few or constant values."""
    return (
        filter_not_null(history, "sensor_id")
        .filter(is_finite("co2_level"))
        .groupBy("sensor_id")
        .agg(
            F.avg("co2_level").alias("baseline_mean"),
            F.stddev_samp("co2_level").alias("baseline_stddev"),
            ((F.count("*") >= min_samples) & is_non_constant("co2_level")).alias(
                "usable"
            ),
        )
        .filter("usable")
        .drop("usable")
    )


def start_baseline_alerts(
    messages: DataFrame,
    baselines: DataFrame,
    alerts: Sink,
    settings: StreamSettings,
    z_threshold: float = 3.0,
) -> StreamingQuery:
    """Start a query that appends readings whose absolute CO2 z-score exceeds ``z_threshold``.

    The baselines are computed once, when the query starts.
    """
    alerts.create()
    lookup = LookupTable(materialize(baselines), ["sensor_id"])
    z_score = F.try_divide(
        F.col("co2_level") - F.col("baseline_mean"), "baseline_stddev"
    )

    def append_anomalies(readings: DataFrame, batch_id: str) -> None:
        with cached(readings):
            alerts.append(
                lookup.join(readings)
                .withColumn("z", z_score)
                .filter(F.abs("z") > z_threshold),
                batch_id,
            )

    return settings.start(
        filter_identified_readings(
            codec.decode(messages, [*schemas.STATUS_EVENT.names, "co2_level"])
        ),
        append_anomalies,
    )

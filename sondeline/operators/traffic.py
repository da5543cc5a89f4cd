"""Topic traffic metrics: throughput, latency, late data and high-volume sensors."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    floor_time,
    micros_to_units,
    to_micros,
    micros_between,
    shift_time,
)
from sondeline.functions.totals import count_of, max_of
from sondeline.operators import codec
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.primitives.ordered import RunningAggregate, with_running_aggregates
from sondeline.session import materialize

# Default allowed-lateness thresholds to compare, in minutes.
LATENESS_THRESHOLDS_MINUTES = (0, 1, 2, 5, 10, 20, 40, 60)


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Compute volume, offset range, and median and maximum delay per topic partition and arrival minute.

    The median is exact. For an even count, it is the lower of the two middle delays.
    """
    group_cols = ["topic_partition", "minute_start"]
    message_metrics = codec.decode(
        messages.withColumn("bytes", F.octet_length("value")), ["timestamp"]
    ).select(
        *schemas.TOPIC_POSITION.names,
        floor_time("broker_time", MINUTE).alias("minute_start"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"),
        micros_between("timestamp", "broker_time").alias("delay"),
    )
    delay = F.col("delay")
    delay_count = count_of(F.isnotnull("delay"))
    with_counts = with_running_aggregates(
        materialize(message_metrics),
        group_cols,
        ["delay", "topic_offset"],
        up_to=RunningAggregate(delay_count),
        after=RunningAggregate(delay_count, ahead=True, inclusive=False),
    )
    median = F.min(F.when(F.col("up_to") >= F.coalesce("after", F.lit(0)), delay))
    return with_counts.groupBy(group_cols).agg(
        F.count("*").alias("messages"),
        F.sum("bytes").alias("total_bytes"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(delay.isNull()).alias("untimed"),
        micros_to_units(median, SECOND).alias("median_delay_seconds"),
        micros_to_units(F.max(delay), SECOND).alias("max_delay_seconds"),
    )


def compute_lateness_by_sensor(
    messages: DataFrame,
    allowed_lateness: timedelta,
    window_duration: timedelta = MINUTE,
) -> DataFrame:
    """Measure how far each sensor's readings lag the maximum event time seen when they arrive.

    A reading is ``late`` if its lag exceeds ``allowed_lateness``, and ``droppable`` if the watermark has
    reached the end of its window, so a stream may already have closed that window.
    """
    lag = micros_between("timestamp", "front")
    closes_at = shift_time(
        floor_time("timestamp", window_duration), window_duration + allowed_lateness
    )
    return (
        _with_max_event_time(messages)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lag > to_micros(allowed_lateness)).alias("late"),
            F.count_if(closes_at <= F.col("front")).alias("droppable"),
            micros_to_units(F.max(lag), SECOND).alias("max_lag_seconds"),
        )
    )


def estimate_loss_by_lateness(
    messages: DataFrame,
    thresholds: Sequence[int] = LATENESS_THRESHOLDS_MINUTES,
    window_duration: timedelta = MINUTE,
) -> DataFrame:
    """Count the readings a windowed stream may drop, and the sensors affected, per lateness threshold in minutes."""
    window_end_lag = micros_between(
        shift_time(floor_time("timestamp", window_duration), window_duration), "front"
    )
    losses = (
        F.struct(
            F.lit(threshold).alias("lateness_minutes"),
            F.count_if(window_end_lag >= to_micros(threshold * MINUTE)).alias(
                "droppable"
            ),
        )
        for threshold in thresholds
    )
    return (
        _with_max_event_time(messages)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), F.array(*losses).alias("losses"))
        .select("sensor_id", "readings", F.inline("losses"))
        .groupBy("lateness_minutes")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("droppable").alias("droppable"),
            F.count(F.when(F.col("droppable") > 0, F.col("sensor_id"))).alias(
                "affected_sensors"
            ),
        )
        .withColumn("droppable_share", F.col("droppable") / F.col("readings"))
    )


def estimate_clock_offsets(
    messages: DataFrame,
    tolerance: timedelta = 10 * SECOND,
    reset_threshold: timedelta = DAY,
) -> DataFrame:
    """Estimate each sensor's clock offset from the broker in seconds, and flag ``fast`` or ``slow`` clocks.

    Networks and buffers only add delay, so the lowest-latency messages give the best estimate. The offset is the
    99th percentile of event time minus broker time, rounded to 0.1 seconds, which is robust to rare bad timestamps.
    Timestamps more than ``reset_threshold`` from broker time are treated as clock resets and counted separately.
    """
    time_diff = micros_between("broker_time", "timestamp")
    was_reset = F.abs(time_diff) > to_micros(reset_threshold)
    offset = F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY rounded_lead)")
    clock_status = (
        F.when(F.abs(offset) <= to_micros(tolerance), "in_sync")
        .when(offset > 0, "fast")
        .when(offset < 0, "slow")
    )
    return (
        filter_identified_readings(codec.decode(messages, ["timestamp", "sensor_id"]))
        # The percentile keeps a count per distinct value, so round to bound the cardinality.
        .withColumn("rounded_lead", F.when(~was_reset, F.round(time_diff, -5)))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(was_reset).alias("reset_messages"),
            micros_to_units(offset, SECOND).alias("offset_seconds"),
            clock_status.alias("clock"),
        )
    )


def find_flooding_sensors(messages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the sensors that sent at least ``min_share`` of the ``total`` messages with a sensor id.

    Counts are exact. Parsing dominates the cost and counts are aggregated map-side, so a sketch would
    save little.
    """
    senders = filter_not_null(codec.decode(messages, ["sensor_id"]), "sensor_id")
    counts = materialize(
        senders.groupBy("sensor_id").agg(F.count("*").alias("messages"))
    )
    with_total = counts.withColumn("total", counts.agg(F.sum("messages")).scalar())
    return with_total.filter(F.col("messages") / F.col("total") >= min_share)


def _with_max_event_time(messages: DataFrame) -> DataFrame:
    """Return the timestamped readings with ``front``, the running maximum event time in arrival order."""
    readings = materialize(
        filter_not_null(codec.decode(messages, ["timestamp", "sensor_id"]), "timestamp")
    )
    # Break broker-time ties by event time so that simultaneous arrivals do not make each other appear late.
    arrival_order = ["broker_time", "timestamp", *schemas.TOPIC_POSITION.names]
    return with_running_aggregates(
        readings, [], arrival_order, front=RunningAggregate(max_of("timestamp"))
    )

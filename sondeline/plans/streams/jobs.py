"""Jobs that run a streaming query over the stored messages and return its output."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sondeline import schemas
from sondeline.plans.moments import INTERRUPTION
from sondeline.session import new_run_dir
from sondeline.sources.dataset import read_messages, read_readings, stream_messages
from sondeline.sources.timetable import TimeTable
from sondeline.sources.topic import FolderTopic
from sondeline.streaming import alerts, derived, views
from sondeline.streaming.control import StreamSettings, running
from sondeline.streaming.deliveries import DEFAULT_BATCHES, replay_messages
from sondeline.streaming.escalations import Escalations


def live_feed_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Refresh the trailing ten-minute view after each micro-batch and return its final state.

    The view is updated incrementally instead of being recomputed from the history. A sensor is removed once
    all of its readings have expired.
    """
    output = output or new_run_dir(spark)
    view = views.TrailingView(spark, output)
    _run_stream_in_batches(view.follow, read_messages(spark, data_dir), batches, output)
    return view.read()


def stream_warning_share(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Publish each sensor's running totals and warning share after each micro-batch and return the final values.

    The aggregation ignores event time, so it includes late readings and those without a timestamp.
    """
    output = output or new_run_dir(spark)
    totals = views.WarningTotals(spark, f"{output}/totals")
    _run_stream_in_batches(
        totals.follow, read_messages(spark, data_dir), batches, output
    )
    return totals.read()


def stream_revised_windows(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain one-minute windows that are updated when late readings arrive.

    This suits consumers that prefer complete results to immutable ones. A sensor that buffers readings for
    longer than the watermark delay is missing from the service's window table but is included here.
    """
    output = output or new_run_dir(spark)
    windows = views.UpdatingWindows(spark, f"{output}/windows")
    _run_stream_in_batches(
        windows.follow, read_messages(spark, data_dir), batches, output
    )
    return windows.read()


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Alert once when a sensor's status changes, rather than on every faulty reading.

    Stale and duplicate readings are ignored to prevent flapping. A return to normal is also reported,
    without an alert message.
    """
    output = output or new_run_dir(spark)
    table = TimeTable(spark, f"{output}/alerts", alerts.STATUS_CHANGE)
    changes = alerts.StatusChanges(spark, f"{output}/statuses", table)
    _run_stream_in_batches(
        changes.follow, read_messages(spark, data_dir), batches, output
    )
    return table.read()


def stream_sensor_state(
    spark: SparkSession,
    data_dir: str,
    interruption: datetime = INTERRUPTION,
    output: str | None = None,
) -> DataFrame:
    """Maintain each sensor's latest state across a stream restart and return one row per sensor.

    The table provides each sensor's latest reading without scanning the history. A late message is counted,
    but never overwrites a newer reading.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    states = views.SensorStates(spark, f"{output}/states")
    for _ in topic.deliver_in_parts(read_messages(spark, data_dir), [interruption]):
        states.follow(
            topic.stream(), StreamSettings(f"{output}/checkpoint")
        ).awaitTermination()
    return states.read()


def stream_drop_resends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream so that each reading is stored once, even when devices resend messages.

    Readings are compared by their decoded fields, so duplicates are detected regardless of topic position,
    JSON formatting or arrival delay.
    """
    output = output or new_run_dir(spark)
    table = TimeTable(spark, f"{output}/rows", schemas.READING)
    settings = StreamSettings(f"{output}/checkpoint")
    derived.start_deduplication(
        stream_messages(spark, data_dir), table, settings
    ).awaitTermination()
    return table.read()


def stream_sliding_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-sensor metrics for ten-minute windows that slide every minute, as each window closes.

    Sliding windows produce smoother series than one-minute tumbling windows, at the same output rate.
    """
    output = output or new_run_dir(spark)
    metrics = derived.SlidingWindowMetrics(spark, output)
    metrics.follow(
        stream_messages(spark, data_dir), StreamSettings(f"{output}/checkpoint")
    ).awaitTermination()
    return metrics.read()


def stream_silent_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the closed activity session each time a sensor stops sending.

    Events from other sensors advance the watermark, so a session closes without waiting for the inactive
    sensor to resume.
    """
    return _write_stream_to_table(
        derived.detect_closed_sessions(stream_messages(spark, data_dir)),
        "silent_at",
        output,
    )


def stream_warning_escalations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each malfunction in the stream to the warnings from the preceding two minutes.

    This shows which failures were preceded by a warning, regardless of message arrival order or delay.
    """
    output = output or new_run_dir(spark)
    escalations = Escalations(spark, output)
    escalations.follow(
        stream_messages(spark, data_dir), StreamSettings(f"{output}/checkpoint")
    ).awaitTermination()
    return escalations.read()


def stream_baseline_alerts(
    spark: SparkSession, data_dir: str, limit: float = 3.0, output: str | None = None
) -> DataFrame:
    """Flag CO2 readings in the stream that are outliers relative to their sensor's historical baseline.

    Typical levels vary by location, so each reading is evaluated by its per-sensor z-score rather than against
    a fixed CO2 threshold.
    """
    output = output or new_run_dir(spark)
    table = TimeTable(spark, f"{output}/alerts", alerts.BASELINE_ALERT)
    messages = stream_messages(spark, data_dir)
    baselines = alerts.compute_co2_baselines(read_readings(spark, data_dir))
    settings = StreamSettings(f"{output}/checkpoint")
    alerts.start_baseline_alerts(
        messages, baselines, table, settings, limit
    ).awaitTermination()
    return table.read()


def _write_stream_to_table(
    stream: DataFrame, time_col: str, output: str | None
) -> DataFrame:
    output = output or new_run_dir(stream.sparkSession)
    table = TimeTable(stream.sparkSession, f"{output}/rows", stream.schema, time_col)
    StreamSettings(f"{output}/checkpoint").start_appending(
        stream, table
    ).awaitTermination()
    return table.read()


def _run_stream_in_batches(
    start_query: Callable[[DataFrame, StreamSettings], StreamingQuery],
    messages: DataFrame,
    batches: int,
    output: str,
) -> None:
    topic = FolderTopic(messages.sparkSession, f"{output}/topic")
    settings = StreamSettings(f"{output}/checkpoint", every=timedelta(0))
    with running(lambda: start_query(topic.stream(), settings)) as queries:
        replay_messages(messages, batches, topic, queries)

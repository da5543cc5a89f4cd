"""Live view jobs: reading queries, chart data, and replay of logged requests."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeline.dashboard import DashboardStore
from sondeline.functions.display import DISPLAY_ZONE, format_local_time
from sondeline.functions.times import MINUTE
from sondeline.operators import charts, latest, replay, selection
from sondeline.operators.selection import DEFAULT_RANGE_MINUTES, Selection
from sondeline.plans.moments import AS_OF, REFRESH_TIMES
from sondeline.session import new_run_dir
from sondeline.sources.dataset import (
    read_colors,
    read_messages,
    read_readings,
    read_requests,
)
from sondeline.sources.topic import FolderTopic
from sondeline.streaming import ingest
from sondeline.streaming.control import StreamSettings


def live_feed_all_sensors(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_RANGE_MINUTES,
    sensor_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish all live view panels once and return the summary: battery stats, latest reading and alert.

    The other panels (tiles, batteries, lines, map, heatmap and status timeline) are written as tables under
    ``output``. All panels cover the same trailing time range, filtered to ``sensor_id`` if given.
    """
    dashboard = DashboardStore(spark, output or new_run_dir(spark))
    dashboard.refresh_live(
        read_readings(spark, data_dir), Selection(as_of, minutes, sensor_id)
    )
    return dashboard.read("summary")


def live_feed_sensor_tiles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_RANGE_MINUTES,
) -> DataFrame:
    """Return the five tile metrics and the alert for each sensor in the time range.

    All metrics come from the sensor's latest reading. Missing values are not forward-filled, so a tile never
    shows a stale value as current.
    """
    return latest.build_sensor_tiles(
        Selection(as_of, minutes).of_readings(read_readings(spark, data_dir))
    )


def live_feed_fleet_tiles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    min_minutes: int = 1,
    max_minutes: int = 60,
) -> DataFrame:
    """Return the three fleet-wide battery metrics for each selectable time range.

    The metrics aggregate all readings in the range, not just the latest per sensor. The live view publishes the
    selected range's metrics as its ``fleet_tiles`` panel.
    """
    return latest.fleet_tiles(
        read_readings(spark, data_dir), as_of, range(min_minutes, max_minutes + 1)
    )


def live_sensor_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream readings into an empty store and return the sensor list published at each dashboard refresh.

    Refreshes are incremental, and a sensor stays listed after it stops reporting.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    dashboard = DashboardStore(spark, f"{output}/board")
    tables = ingest.parquet_tables(spark, output)
    settings = StreamSettings(f"{output}/checkpoint")
    dashboard.refresh_sensors(tables.readings)
    snapshots = []
    for refresh, _ in enumerate(
        topic.deliver_in_parts(read_messages(spark, data_dir), REFRESH_TIMES), 1
    ):
        ingest.start_readings(
            topic.stream(), tables.readings, tables.quarantine, settings
        ).awaitTermination()
        dashboard.refresh_sensors(tables.readings)
        snapshots.append(
            dashboard.read("sensors").select(F.lit(refresh).alias("refresh"), "*")
        )
    first_refresh = F.min("refresh").over(Window.partitionBy("sensor_id"))
    return reduce(DataFrame.union, snapshots).withColumn(
        "is_new", F.col("refresh") == first_refresh
    )


def sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct sensors in the stored readings, numbered for the sensor dropdown.

    Sensors are ordered by id. Readings without a sensor id produce a single null entry at the end.
    """
    return selection.list_sensors(read_readings(spark, data_dir))


def recent_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: int = 60
) -> DataFrame:
    """Return all readings in a trailing time range, numbered in time order.

    These are the raw rows behind the live view. The range has no upper bound, so it includes future-dated
    readings from devices with fast clocks.
    """
    return selection.with_time_position(
        Selection(as_of, minutes).of_readings(read_readings(spark, data_dir))
    )


def recent_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = 60,
    sensor_id: int | None = None,
) -> DataFrame:
    """Return one sensor's readings in a trailing time range, numbered in time order.

    These are the raw rows behind the live view when a sensor is selected. Defaults to the busiest sensor.
    """
    readings = selection.filter_not_null(read_readings(spark, data_dir), "sensor_id")
    selected_id = (
        selection.find_busiest_sensor(readings) if sensor_id is None else sensor_id
    )
    return selection.with_time_position(
        Selection(as_of, minutes, selected_id).of_readings(readings)
    )


def latest_per_sensor(
    spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return the latest reading for each sensor, with its timestamp formatted in the given time zone.

    Readings are compared by event time, so a late-arriving reading does not replace a more recent one.
    """
    latest_readings = latest.get_latest_per_sensor(read_readings(spark, data_dir))
    return latest_readings.withColumn(
        "local_time", format_local_time("timestamp", zone)
    )


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert and its start time for each sensor whose latest reading is a warning or malfunction.

    The live view only alerts on the latest reading across the whole fleet, which hides faults on all other
    sensors.
    """
    return latest.get_current_alerts(read_readings(spark, data_dir))


def battery_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute battery statistics per sensor and for the whole fleet.

    The sum, mean, min and max cover all readings. Use the latest level to plan battery replacements.
    """
    return latest.compute_battery_stats(read_readings(spark, data_dir))


def reading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot readings into long-format time series of temperature, humidity, pressure and CO2.

    Charting tools expect one row per reading and measure. Non-finite values become null, which renders as a
    gap in the line.
    """
    return charts.reading_lines(read_readings(spark, data_dir))


def sensor_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings as map points with their CO2 level, hover values and sensor color.

    Readings without a sensor id or location are dropped. Sensors without an assigned color default to black.
    """
    return charts.with_color(
        charts.map_points(read_readings(spark, data_dir)), read_colors(spark, data_dir)
    )


def status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's status over time, with a numeric severity.

    The severity (0 for normal, 1 for warning, 2 for malfunction) sets the marker size in the timeline
    chart.
    """
    return charts.status_points(read_readings(spark, data_dir))


def co2_heatmap(
    spark: SparkSession, data_dir: str, bucket: timedelta = 5 * MINUTE
) -> DataFrame:
    """Aggregate CO2 by time bucket and sensor.

    Each row is a heatmap cell. The sum sets the cell color, and the mean allows comparing sensors that report
    at different rates.
    """
    return charts.build_co2_heatmap(read_readings(spark, data_dir), bucket)


def downsample_chart_series(
    spark: SparkSession, data_dir: str, bucket: timedelta = 10 * MINUTE
) -> DataFrame:
    """Downsample the line chart series to four points per time bucket, preserving spikes.

    A browser cannot render every reading, and averaging would flatten the peaks that users look for.
    """
    return charts.downsample_lines(read_readings(spark, data_dir), bucket)


def sample_chart_points(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of readings, stratified by sensor and status.

    This keeps scatter charts small and rare faults visible. Each sampled row is weighted by the number of
    readings it represents.
    """
    return charts.sample_points(read_readings(spark, data_dir), per_stratum, seed)


def replay_live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute battery statistics for each logged request's time range and sensor.

    Reconstructs what the live view showed each user, processing the whole log at once instead of running one
    query per request.
    """
    return replay.replay_battery_stats(
        read_requests(spark, data_dir), read_readings(spark, data_dir)
    )


def replay_request_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading as of each logged request, and the alert it raised.

    Use this after an incident to determine which users were shown an alert.
    """
    return replay.replay_alerts(
        read_requests(spark, data_dir), read_readings(spark, data_dir)
    )


def dashboard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dashboard requests per minute and the readings covered by their time ranges.

    Every refresh refetches its full range, so the store must be sized for this load.
    """
    return replay.compute_load_per_minute(
        read_requests(spark, data_dir), read_readings(spark, data_dir)
    )

"""Trend view jobs and statistics over the full history of windowed aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sondeline.dashboard import DashboardStore
from sondeline.functions.display import DISPLAY_ZONE
from sondeline.operators import charts, replay, trends
from sondeline.operators.selection import (
    DEFAULT_RANGE_MINUTES,
    Selection,
    with_window_step,
)
from sondeline.plans.moments import AS_OF
from sondeline.session import new_run_dir
from sondeline.sources.dataset import read_colors, read_requests, read_windows


def trend_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = DEFAULT_RANGE_MINUTES,
    sensor_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish all trend view panels once and return the per-sensor statistics and warning shares.

    The time series of window means and their correlation matrix are written as tables under ``output``. All
    panels cover the same trailing time range, filtered to ``sensor_id`` if given.
    """
    dashboard = DashboardStore(spark, output or new_run_dir(spark))
    dashboard.refresh_trends(
        read_windows(spark, data_dir), Selection(as_of, minutes, sensor_id)
    )
    return dashboard.read("statistics").drop("malfunction_count")


def recent_windows(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    minutes: int = 60,
    sensor_id: int | None = None,
) -> DataFrame:
    """Return the windows in a trailing time range, numbered by end time.

    These are the raw rows behind the trend view. Windows with the same end time share a step number.
    """
    return with_window_step(
        Selection(as_of, minutes, sensor_id).of_windows(read_windows(spark, data_dir))
    )


def window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot windows into long-format time series of mean temperature, humidity and CO2.

    Charting tools expect one row per window and measure. Each point is plotted at its window's end
    time.
    """
    return charts.window_lines(read_windows(spark, data_dir))


def fill_minute_gaps(
    spark: SparkSession, data_dir: str, longest_gap: int = 5
) -> DataFrame:
    """Interpolate short gaps in the per-minute trend series.

    Missing windows would otherwise break the chart lines. Interpolated points are flagged, and gaps longer
    than ``longest_gap`` minutes are left unfilled.
    """
    return charts.interpolate_minutes(read_windows(spark, data_dir), longest_gap)


def warning_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's share of all warnings, with its rank and chart color.

    This is the data for the warnings pie chart over the full history. It shows whether a few sensors cause
    most of the warnings.
    """
    return charts.with_color(
        trends.rank_by_warnings(read_windows(spark, data_dir)),
        read_colors(spark, data_dir),
    )


def sensor_stats_by_local_day(
    spark: SparkSession, data_dir: str, zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Compute per-sensor statistics for each calendar day in the given time zone.

    Day boundaries use local time rather than UTC. As in the trend view, means are unweighted averages of the
    window means.
    """
    return trends.compute_daily_sensor_statistics(read_windows(spark, data_dir), zone)


def measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide correlation matrix of the four window means.

    Each pair uses only the windows where both means are finite. Correlation is undefined for a constant measure.
    """
    return trends.compute_correlation_matrix(read_windows(spark, data_dir))


def correlation_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the four window means for each sensor.

    Fleet-wide correlations mostly reflect differences between climates. Per-sensor correlations show how a
    single sensor's measures vary together.
    """
    return trends.compute_sensor_correlations(read_windows(spark, data_dir))


def top_co2_sensors(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` sensors by peak one-minute CO2 level for each hour.

    The result includes the minute of each peak and identifies the locations to ventilate first.
    """
    return trends.rank_hourly_co2_peaks(read_windows(spark, data_dir), count)


def replay_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend statistics for each logged request's time range and sensor.

    Reconstructs the windows behind each user's trend view, processing the whole log at once instead of running
    one query per request.
    """
    return replay.replay_trend_stats(
        read_requests(spark, data_dir), read_windows(spark, data_dir)
    )

"""Windowed aggregations per sensor. The same functions support batch data and watermarked streams."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null
from sondeline.functions.status import (
    MALFUNCTION,
    WARNING,
    alert_counts,
    has_status,
    status_count,
    status_aggregates,
)
from sondeline.functions.times import (
    MICROSECOND,
    MINUTE,
    floor_time,
    format_interval,
    to_micros,
)
from sondeline.functions.totals import (
    MergeableAggregates,
    count_of,
    max_of,
    mean_from_parts,
    mean_parts,
    merge_exprs,
    min_of,
    aggregate_exprs,
)
from sondeline.operators.selection import filter_not_null

# Reading fields required for window aggregation.
WINDOW_FIELDS = ("timestamp", "sensor_id", *schemas.WINDOW_MEANS.values(), "status")


def aggregate_tumbling_windows(
    readings: DataFrame, window_duration: timedelta = MINUTE
) -> DataFrame:
    """Compute the four means and two alert counts per window and sensor, including null sensor ids.

    Windows are epoch-aligned and end-exclusive. Readings with a null timestamp are dropped.
    """
    means = [
        F.avg(finite_or_null(measure)).alias(name)
        for name, measure in schemas.WINDOW_MEANS.items()
    ]
    return _aggregate_by_window(
        readings,
        F.window("timestamp", format_interval(window_duration)),
        *means,
        *alert_counts(),
    )


def compute_window_partials(
    readings: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Compute partial sums and counts per ``window_start`` and sensor for incremental aggregation."""
    windowed = filter_not_null(readings, "timestamp").withColumn(
        "window_start", floor_time("timestamp", window_duration)
    )
    return windowed.groupBy("window_start", "sensor_id").agg(
        *aggregate_exprs(_tumbling_aggregates())
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`compute_window_partials` into one row per window and sensor."""
    return parts.groupBy("window_start", "sensor_id").agg(
        *merge_exprs(_tumbling_aggregates())
    )


def finalize_window_metrics(merged: DataFrame) -> DataFrame:
    """Return the reading count, means and alert counts from merged partial aggregates."""
    means = map(mean_from_parts, schemas.WINDOW_MEANS)
    return merged.select(
        "window_start", "sensor_id", "readings", *means, *schemas.WINDOW_COUNTS
    )


def aggregate_sliding_windows(
    readings: DataFrame, window_duration: timedelta, slide: timedelta
) -> DataFrame:
    """Compute per-sensor metrics over sliding windows of ``window_duration`` that start every ``slide``.

    Readings are pre-aggregated into panes, so only the pane aggregates are replicated across overlapping windows.
    """
    return panes_to_sliding_windows(
        aggregate_panes(readings, window_duration, slide), window_duration, slide
    )


def aggregate_panes(
    readings: DataFrame, window_duration: timedelta, slide: timedelta
) -> DataFrame:
    """Pre-aggregate by sensor and ``pane``, the start of an interval of length ``gcd(window_duration, slide)``."""
    pane = floor_time(
        "timestamp",
        math.gcd(to_micros(window_duration), to_micros(slide)) * MICROSECOND,
    ).alias("pane")
    return (
        filter_not_null(readings, "timestamp")
        .groupBy(pane, "sensor_id")
        .agg(*aggregate_exprs(_sliding_aggregates()))
    )


def merge_panes(panes: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_panes` into one row per pane and sensor."""
    return panes.groupBy("pane", "sensor_id").agg(*merge_exprs(_sliding_aggregates()))


def panes_to_sliding_windows(
    panes: DataFrame, window_duration: timedelta, slide: timedelta
) -> DataFrame:
    """Compute metrics for every sliding window that contains a pane from :func:`aggregate_panes`."""
    window = F.window("pane", format_interval(window_duration), format_interval(slide))
    windows = _aggregate_by_window(panes, window, *merge_exprs(_sliding_aggregates()))
    metrics = (
        "readings",
        *map(mean_from_parts, ("avg_temp", "avg_co2")),
        "max_co2",
        "min_battery",
        "warning_count",
    )
    return windows.select("window_start", "window_end", "sensor_id", *metrics)


def sessionize_readings(readings: DataFrame, gap_duration: timedelta) -> DataFrame:
    """Group each sensor's readings into sessions whose consecutive readings are at most ``gap_duration`` apart."""
    sessions = readings.groupBy(
        "sensor_id", F.session_window("timestamp", format_interval(gap_duration))
    ).agg(
        F.max("timestamp").alias("last_at"),
        F.count("*").alias("readings"),
        status_count(MALFUNCTION),
        F.min(finite_or_null("battery_level")).alias("min_battery"),
    )
    return sessions.select(
        "sensor_id",
        F.col("session_window.start").alias("started_at"),
        "last_at",
        F.col("session_window.end").alias("silent_at"),
        "readings",
        "malfunction_count",
        "min_battery",
    )


def _aggregate_by_window(
    readings: DataFrame, window: Column, *agg_exprs: Column
) -> DataFrame:
    bounds = (
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    )
    return (
        readings.groupBy(window, "sensor_id")
        .agg(*agg_exprs)
        .select(*bounds, "*")
        .drop("window")
    )


def _tumbling_aggregates() -> MergeableAggregates:
    aggregates = status_aggregates()
    for name, measure in schemas.WINDOW_MEANS.items():
        aggregates |= mean_parts(name, finite_or_null(measure))
    return aggregates


def _sliding_aggregates() -> MergeableAggregates:
    return {
        "readings": count_of(),
        **mean_parts("avg_temp", finite_or_null("temperature")),
        **mean_parts("avg_co2", finite_or_null("co2_level")),
        "max_co2": max_of(finite_or_null("co2_level")),
        "min_battery": min_of(finite_or_null("battery_level")),
        "warning_count": count_of(has_status(WARNING)),
        "last_at": max_of("timestamp"),
    }

"""Replay a log of dashboard requests in one batch, each with its own time range and sensor filter.

A request covers rows from its cutoff to ``requested_at`` inclusive, for its sensor or for all sensors
if none is specified. Each row is therefore aggregated in two scopes: per sensor and fleet-wide.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null
from sondeline.functions.status import WARNING, has_status
from sondeline.functions.times import MINUTE, SECOND, floor_time
from sondeline.functions.totals import (
    MergeableAggregates,
    count_of,
    max_of,
    mean_from_parts,
    mean_parts,
    min_of,
    or_zero,
    sum_of,
)
from sondeline.operators.latest import describe_latest_reading, reading_sort_key
from sondeline.primitives.ranges import range_totals, totals_so_far

_SCOPE_KEYS = ("selected_sensor", "whole_fleet")


def replay_battery_stats(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each request's cutoff with the reading count, warning count and battery statistics for its range."""
    level = finite_or_null("battery_level")
    aggregates = {
        "readings": count_of(),
        "warnings": count_of(has_status(WARNING)),
        **mean_parts("battery_mean", level),
        "battery_min": min_of(level),
        "battery_max": max_of(level),
    }
    events = readings.select("timestamp", "sensor_id", "status", "battery_level")
    return _aggregate_request_ranges(requests, events, "timestamp", aggregates).select(
        "request_id",
        "cutoff",
        or_zero("readings"),
        or_zero("warnings"),
        mean_from_parts("battery_mean"),
        "battery_min",
        "battery_max",
    )


def replay_trend_stats(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the count, unweighted means and alert counts of the windows that end in each request's range."""
    aggregates = {
        "windows": count_of(),
        **{name: sum_of(name) for name in schemas.WINDOW_COUNTS},
    }
    for name in schemas.WINDOW_MEANS:
        aggregates |= mean_parts(name, finite_or_null(name))
    return _aggregate_request_ranges(
        requests, windows, "window_end", aggregates
    ).select(
        "request_id",
        or_zero("windows"),
        *map(mean_from_parts, schemas.WINDOW_MEANS),
        *map(or_zero, schemas.WINDOW_COUNTS),
    )


def replay_alerts(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest reading in each request's range and its alert, or nulls if the range is empty."""
    events = _explode_scopes(readings.select("timestamp", "sensor_id", "id", "status"))
    latest_as_of_request = totals_so_far(
        _requests_to_probes(requests, "timestamp"),
        events,
        _SCOPE_KEYS,
        "timestamp",
        {"newest": max_of(reading_sort_key())},
    )
    latest_in_range = F.when(
        F.col("newest.timestamp") >= F.col("cutoff"), F.col("newest")
    )
    return latest_as_of_request.select(
        "request_id",
        latest_in_range["id"].alias("reading_id"),
        *describe_latest_reading(latest_in_range),
    )


def compute_load_per_minute(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count requests by type and the readings served, for each minute that has requests."""
    events = readings.select("timestamp", "sensor_id")
    reading_count = F.coalesce("readings", F.lit(0))
    return (
        _aggregate_request_ranges(
            requests, events, "timestamp", {"readings": count_of()}
        )
        .groupBy(floor_time("timestamp", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if("whole_fleet").alias("fleet_requests"),
            F.count_if(reading_count == 0).alias("empty_requests"),
            F.sum(reading_count).alias("readings_served"),
            F.max(reading_count).alias("largest_answer"),
        )
    )


def _aggregate_request_ranges(
    requests: DataFrame,
    events: DataFrame,
    time_column: str,
    aggregates: MergeableAggregates,
) -> DataFrame:
    return range_totals(
        _requests_to_probes(requests, time_column),
        _explode_scopes(events),
        _SCOPE_KEYS,
        time_column,
        "cutoff",
        aggregates,
    )


def _requests_to_probes(requests: DataFrame, time_column: str) -> DataFrame:
    range_seconds = F.col("range_minutes").cast("long") * (MINUTE // SECOND)
    return requests.select(
        "request_id",
        F.isnull("sensor_id").alias("whole_fleet"),
        F.coalesce("sensor_id", F.lit(0)).alias("selected_sensor"),
        F.timestamp_seconds(F.unix_seconds("requested_at") - range_seconds).alias(
            "cutoff"
        ),
        F.col("requested_at").alias(time_column),
    )


def _explode_scopes(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("whole_fleet", F.explode(F.lit([True, False])))
        .withColumn(
            "selected_sensor",
            F.when(F.col("whole_fleet"), 0).otherwise(F.col("sensor_id")),
        )
        .filter(F.isnotnull("selected_sensor"))
    )

"""Spatial analysis of sensors and warnings: grid cells, nearest neighbors, zones and incidents."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null, is_finite
from sondeline.functions.status import WARNING, has_status, status_count
from sondeline.functions.times import HOUR, MINUTE, floor_time
from sondeline.operators.latest import newest
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.linkage import LinkThreshold, single_linkage
from sondeline.primitives.nearest import nearest_neighbors
from sondeline.session import materialize

# Map coordinates range from 0 to this value on both axes.
MAP_SIZE = 100.0


def summarize_by_grid_cell(readings: DataFrame, cell_size: float = 5.0) -> DataFrame:
    """Aggregate air quality by hour and square grid cell. Points on the map's upper bounds go in the last cells."""
    last_cell = math.ceil(MAP_SIZE / cell_size) - 1
    x, y = map(F.col, schemas.LOCATION)
    cell_x, cell_y = (
        F.least(F.floor(axis / cell_size), F.lit(last_cell)).cast("int")
        for axis in (x, y)
    )
    return (
        filter_not_null(readings, "timestamp")
        .filter(x.between(0, MAP_SIZE) & y.between(0, MAP_SIZE))
        .withColumns(
            {
                "hour_start": floor_time("timestamp", HOUR),
                "cell_x": cell_x,
                "cell_y": cell_y,
            }
        )
        .groupBy("hour_start", "cell_x", "cell_y")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            status_count(WARNING),
            F.avg(finite_or_null("temperature")).alias("avg_temp"),
            F.avg(finite_or_null("co2_level")).alias("avg_co2"),
            F.max(finite_or_null("co2_level")).alias("max_co2"),
        )
    )


def compare_with_neighbors(
    readings: DataFrame, num_neighbors: int = 3, tolerance: float = 4.0
) -> DataFrame:
    """Pair each sensor with its nearest neighbors and flag mean temperature differences above ``tolerance``."""
    valid_readings = readings.filter(is_finite("temperature"))
    sensors = _aggregate_sensor_points(
        valid_readings, F.avg("temperature").alias("temp_mean")
    )
    pairs = nearest_neighbors(sensors, num_neighbors)
    return pairs.select(
        F.col("id").alias("sensor_id"),
        "position",
        F.col("neighbor.id").alias("neighbor_id"),
        "distance",
        "temp_mean",
        F.col("neighbor.temp_mean").alias("neighbor_temp_mean"),
        (F.abs(F.col("temp_mean") - F.col("neighbor.temp_mean")) > tolerance).alias(
            "deviates"
        ),
    )


def assign_zones(readings: DataFrame, radius: float = 1.0) -> DataFrame:
    """Assign each sensor to a zone by single-linkage clustering, linking sensors at most ``radius`` apart."""
    sensors = single_linkage(_aggregate_sensor_points(readings), LinkThreshold(radius))
    zones = sensors.groupBy("cluster").agg(
        F.min("id").alias("zone_id"), F.count("*").alias("zone_sensors")
    )
    assignments = join_lookup(sensors, zones, ["cluster"]).select(
        "id", "x", "y", "zone_id", "zone_sensors"
    )
    return assignments.withColumnsRenamed(
        {"id": "sensor_id", "x": "location_x", "y": "location_y"}
    )


def detect_incidents(
    readings: DataFrame, radius: float = 1.0, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Return one row per single-linkage cluster of warnings, linking those within ``radius`` and ``max_gap``."""
    warnings = (
        filter_identified_readings(readings)
        .filter(has_status(WARNING) & is_finite(*schemas.LOCATION))
        .select("id", "sensor_id", "timestamp", "co2_level", *schemas.LOCATION)
        .withColumnsRenamed({"location_x": "x", "location_y": "y"})
    )
    return (
        single_linkage(warnings, LinkThreshold(radius, max_gap), time="timestamp")
        .groupBy("cluster")
        .agg(
            F.min("id").alias("incident_id"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("warnings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.max(finite_or_null("co2_level")).alias("max_co2"),
        )
        .drop("cluster")
    )


def _aggregate_sensor_points(readings: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one point per sensor at its latest valid location, with any additional aggregates of its readings."""
    latest_location = newest(*schemas.LOCATION)
    return materialize(
        filter_identified_readings(readings)
        .filter(is_finite(*schemas.LOCATION))
        .groupBy("sensor_id")
        .agg(
            latest_location["location_x"].alias("x"),
            latest_location["location_y"].alias("y"),
            *agg_exprs
        )
        .withColumnRenamed("sensor_id", "id")
    )

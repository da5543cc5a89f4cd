"""Current sensor state: latest readings, battery statistics and active alerts.

The latest row is found by aggregation, which combines map-side, rather than by sorting each sensor's readings.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.functions.display import (
    DISPLAY_ZONE,
    format_alert,
    format_decimal,
    format_local_time,
)
from sondeline.functions.numeric import finite_or_null, is_finite
from sondeline.functions.status import MALFUNCTION, WARNING, has_status
from sondeline.functions.times import MINUTE, micros_to_units, to_utc, micros_between
from sondeline.functions.totals import (
    count_of,
    max_of,
    mean_from_parts,
    mean_parts,
    merge_exprs,
    min_of,
    sum_of,
    aggregate_exprs,
)
from sondeline.operators.selection import (
    READING_ORDER,
    Selection,
    filter_identified_readings,
)
from sondeline.primitives.joins import join_lookup

# Maps each tile in the single-sensor view to its measure and number of decimal places.
TILES = {
    "temperature_text": ("temperature", 1),
    "humidity_text": ("humidity", 1),
    "pressure_text": ("pressure", 2),
    "co2_text": ("co2_level", 0),
    "battery_text": ("battery_level", 1),
}


def newest(*columns: str, order: Sequence[str] = READING_ORDER) -> Column:
    """Build an aggregate expression that returns a struct of ``columns`` from the group's last row by ``order``."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def reading_sort_key() -> Column:
    """Return a fleet-wide sort key that also carries the status. The latest reading has the largest key."""
    return F.struct("timestamp", "sensor_id", "id", "status")


def describe_latest_reading(reading: Column) -> list[Column]:
    """Return the live view columns for a struct produced by :func:`reading_sort_key`."""
    return [
        reading["timestamp"].alias("latest_at"),
        reading["sensor_id"].alias("latest_sensor_id"),
        reading["status"].alias("latest_status"),
        format_alert(reading["sensor_id"], reading["status"]).alias("alert"),
    ]


def get_latest_per_sensor(readings: DataFrame) -> DataFrame:
    """Return each sensor's latest reading as stored, without forward-filling nulls from older readings."""
    per_sensor = (
        filter_identified_readings(readings)
        .groupBy("sensor_id")
        .agg(newest(*readings.columns).alias("reading"))
    )
    return per_sensor.select("reading.*")


def build_live_summary(
    readings: DataFrame, as_of: datetime, time_zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Return one row with overall battery statistics and the latest reading's alert, or no rows for empty input."""
    level = finite_or_null("battery_level")
    summary = readings.agg(
        F.count("*").alias("readings"),
        F.avg(level).alias("battery_mean"),
        F.min(level).alias("battery_min"),
        F.max(level).alias("battery_max"),
        *describe_latest_reading(F.max(reading_sort_key())),
    )
    updated_at = format_local_time(F.lit(to_utc(as_of)), time_zone)
    return summary.filter(F.col("readings") > 0).withColumn("updated_at", updated_at)


def build_sensor_tiles(readings: DataFrame) -> DataFrame:
    """Format each sensor's latest reading as five tile values and an alert."""
    tile_inputs = readings.select(
        "sensor_id",
        *READING_ORDER,
        "status",
        *(measure for measure, _ in TILES.values()),
    )
    return get_latest_per_sensor(tile_inputs).select(
        "sensor_id",
        F.col("timestamp").alias("latest_at"),
        "status",
        *(
            format_decimal(measure, decimals).alias(tile)
            for tile, (measure, decimals) in TILES.items()
        ),
        format_alert("sensor_id", "status").alias("alert"),
    )


def fleet_tiles(
    readings: DataFrame, as_of: datetime, ranges: Sequence[int]
) -> DataFrame:
    """Format the mean, minimum and maximum battery level for each non-empty trailing range, given in minutes.

    Readings are pre-aggregated by age in minutes, so a single scan covers any number of ranges.
    """
    level = finite_or_null("battery_level")
    aggregates = {
        **mean_parts("mean", level),
        "min": min_of(level),
        "max": max_of(level),
    }
    age = F.ceil(
        micros_to_units(
            micros_between("timestamp", F.lit(Selection(as_of, 0).cutoff)), MINUTE
        )
    )
    stats = {"mean": mean_from_parts("mean"), "min": "min", "max": "max"}
    formatted_stats = (
        format_decimal(stat, 1).alias(f"battery_{name}_text")
        for name, stat in stats.items()
    )
    return (
        Selection(as_of, max(ranges))
        .of_readings(readings)
        .groupBy(F.greatest(age, F.lit(min(ranges))).alias("age"))
        .agg(*aggregate_exprs(aggregates))
        .withColumn("range_minutes", F.explode(F.lit(sorted(set(ranges)))))
        .filter(F.col("age") <= F.col("range_minutes"))
        .groupBy("range_minutes")
        .agg(*merge_exprs(aggregates))
        .select("range_minutes", *formatted_stats)
    )


def compute_battery_stats(readings: DataFrame) -> DataFrame:
    """Compute statistics over finite battery levels, per sensor and fleet-wide, as indicated by ``scope``."""
    level = F.col("battery_level")
    aggregates = {
        "readings": count_of(),
        "battery_sum": sum_of(level),
        "battery_min": min_of(level),
        "battery_max": max_of(level),
        "latest": max_of(
            F.when(F.isnotnull("timestamp"), F.struct(*READING_ORDER, level))
        ),
    }
    scope = F.when(F.grouping("sensor_id") == 1, "fleet").otherwise("sensor")
    return (
        readings.filter(is_finite(level))
        .groupBy("sensor_id")
        .agg(*aggregate_exprs(aggregates))
        .rollup("sensor_id")
        .agg(scope.alias("scope"), *merge_exprs(aggregates))
        .filter((F.col("scope") == "fleet") | F.isnotnull("sensor_id"))
        .select(
            "scope",
            "sensor_id",
            "readings",
            "battery_sum",
            (F.col("battery_sum") / F.col("readings")).alias("battery_mean"),
            "battery_min",
            "battery_max",
            F.col("latest.battery_level").alias("battery_latest"),
        )
    )


def get_current_alerts(readings: DataFrame) -> DataFrame:
    """Return an alert for each sensor whose latest status is warning or malfunction, with how long it has lasted."""
    readings = filter_identified_readings(readings).select(
        "sensor_id", *READING_ORDER, "status"
    )
    sort_key = F.struct(*READING_ORDER)
    is_alert = has_status(WARNING, MALFUNCTION)
    # Take the latest reading per status, grouping non-alert statuses together. The most recent gives the
    # current status, and the second most recent is the last reading before that status began.
    latest_per_status = (
        readings.groupBy("sensor_id", F.when(is_alert, F.col("status")).alias("status"))
        .agg(F.max(sort_key).alias("place"))
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "status")), asc=False).alias(
                "last"
            )
        )
    )
    active_alerts = latest_per_status.select(
        "sensor_id",
        F.get("last", 0)["status"].alias("status"),
        F.get("last", 1)["place"].alias("began_after"),
    ).filter(is_alert)
    return (
        join_lookup(readings.filter(is_alert), active_alerts, ["sensor_id", "status"])
        .filter(F.isnull("began_after") | (sort_key > F.col("began_after")))
        .groupBy("sensor_id", "status")
        .agg(
            format_alert("sensor_id", "status").alias("alert"),
            F.max("timestamp").alias("latest_at"),
            F.min("timestamp").alias("since"),
            F.count("*").alias("readings"),
        )
    )

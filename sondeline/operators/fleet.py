"""Fleet-wide reports: exact rollups and approximate aggregates from bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, TimestampType

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null
from sondeline.functions.status import is_battery_low, status_aggregates
from sondeline.functions.times import DAY, HOUR, floor_time
from sondeline.functions.totals import (
    count_of,
    mean_from_parts,
    mean_parts,
    merge_exprs,
    aggregate_exprs,
)
from sondeline.operators.selection import filter_not_null

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

SENSOR_SKETCH_SCHEMA = schemas.schema(
    hour_start=TimestampType(),
    windows=LongType(),
    active_sensors=BinaryType(),
    warned_sensors=BinaryType(),
)

# A sketch keeps the 2**14 lowest hashes: exact up to that many sensors, 0.8% standard error beyond.
_SKETCH_BITS = 14


def hourly_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate fleet metrics by hour and device type, with subtotals for each dimension and a grand total.

    Readings are pre-aggregated to one row per hour, device type and sensor, so only those rows are expanded
    across the four grouping sets.
    """
    hour = "hour_start"
    device = "device_type"
    sensor = "sensor_id"
    aggregates = {
        **status_aggregates(),
        "low_batteries": count_of(is_battery_low()),
        **mean_parts("avg_temp", finite_or_null("temperature")),
        **mean_parts("avg_co2", finite_or_null("co2_level")),
    }
    grouping_level = F.lit(["hour_device", "hour", "device", "total"])[
        F.grouping(hour) * 2 + F.grouping(device)
    ]
    per_sensor = (
        filter_not_null(readings, "timestamp")
        .groupBy(floor_time("timestamp", HOUR).alias(hour), device, sensor)
        .agg(*aggregate_exprs(aggregates))
        .groupingSets(
            [[hour, device, sensor], [hour, sensor], [device, sensor], [sensor]],
            hour,
            device,
            sensor,
        )
        .agg(grouping_level.alias("level"), *merge_exprs(aggregates))
    )
    per_group = per_sensor.groupBy("level", hour, device).agg(
        F.count(sensor).alias("sensors"),
        F.count_if(F.isnotnull(sensor) & (F.col("low_batteries") > 0)).alias(
            "low_battery_sensors"
        ),
        *merge_exprs(aggregates),
    )
    count_columns = (
        "readings",
        "sensors",
        "low_battery_sensors",
        *schemas.WINDOW_COUNTS,
    )
    return per_group.select(
        "level",
        hour,
        device,
        *count_columns,
        *map(mean_from_parts, ("avg_temp", "avg_co2")),
    )


def hourly_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate quantiles of the ``n`` finite values per hour and measure, with rank error at most ``n / accuracy``."""

    def estimate_quantiles(measure: str) -> Column:
        quantiles = F.percentile_approx(
            finite_or_null(measure), list(QUANTILES.values()), accuracy
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(measure)).alias("n"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )

    return (
        filter_not_null(readings, "timestamp")
        .groupBy(floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(F.array(*map(estimate_quantiles, schemas.MEASURES)).alias("estimates"))
        .select("hour_start", F.inline("estimates"))
        .filter(F.col("n") > 0)
    )


def hourly_sensor_sketches(windows: DataFrame) -> DataFrame:
    """Build hourly theta sketches of active sensors and of sensors with warnings.

    Unlike HyperLogLog, theta sketch estimates depend only on the set of sensors, not on row order.
    """
    warned_sensor_id = F.when(F.col("warning_count") > 0, F.col("sensor_id"))
    return (
        filter_not_null(windows, "sensor_id")
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("windows"),
            F.theta_sketch_agg("sensor_id", _SKETCH_BITS).alias("active_sensors"),
            F.theta_sketch_agg(warned_sensor_id, _SKETCH_BITS).alias("warned_sensors"),
        )
    )


def estimate_sensors_per_period(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct active and warned sensors per hour, per day and overall."""
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("active_sensors", "warned_sensors")
    )
    return (
        sketches.withColumn("day_start", floor_time("hour_start", DAY))
        .rollup("day_start", "hour_start")
        .agg(
            F.lit(["hour", "day", "total"])[F.bit_count(F.grouping_id())].alias(
                "level"
            ),
            F.coalesce("hour_start", "day_start").alias("period_start"),
            F.sum("windows").alias("windows"),
            *estimates,
        )
        .drop("day_start", "hour_start")
    )

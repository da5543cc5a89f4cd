"""Prepare chart data from readings and window aggregates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.display import DEFAULT_COLOR
from sondeline.functions.numeric import finite_or_null, is_finite
from sondeline.functions.status import severity
from sondeline.functions.times import (
    MINUTE,
    floor_time,
    micros_to_units,
    to_micros,
    micros_between,
)
from sondeline.operators.selection import (
    READING_ORDER,
    filter_not_null,
    filter_identified_readings,
)
from sondeline.primitives.joins import LookupTable
from sondeline.primitives.lookback import with_lookback_columns
from sondeline.primitives.ordered import top_n_per_group


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metrics into ``metric`` and ``value`` columns. Non-finite values become null and plot as gaps."""
    return df.unpivot(list(id_cols), list(metrics), "metric", "value").withColumn(
        "value", finite_or_null("value")
    )


def reading_lines(readings: DataFrame) -> DataFrame:
    """Return each sensor's temperature, humidity, pressure and CO2 time series."""
    return unpivot_metrics(
        filter_identified_readings(readings),
        ["id", "timestamp", "sensor_id"],
        schemas.AIR_MEASURES,
    )


def window_lines(windows: DataFrame) -> DataFrame:
    """Return each sensor's mean temperature, humidity and CO2 time series, timestamped by window end."""
    return unpivot_metrics(
        filter_not_null(windows, "sensor_id"),
        ["window_end", "sensor_id"],
        schemas.CLIMATE_MEANS,
    )


def map_points(readings: DataFrame) -> DataFrame:
    """Return readings that have a sensor id and finite coordinates, with their CO2 level and tooltip values."""
    display_cols = ("co2_level", "temperature", "humidity", "battery_level")
    geolocated = filter_not_null(readings, "sensor_id").filter(
        is_finite(*schemas.LOCATION)
    )
    return geolocated.select(
        "id",
        "sensor_id",
        *schemas.LOCATION,
        *(finite_or_null(name).alias(name) for name in display_cols),
    )


def with_color(
    df: DataFrame, colors: DataFrame, default: str = DEFAULT_COLOR
) -> DataFrame:
    """Add each sensor's ``color`` from the lookup table, falling back to ``default``."""
    joined = LookupTable(colors, ["sensor_id"]).join(df, "left")
    return joined.select(
        *df.columns, F.coalesce("color", F.lit(default)).alias("color")
    )


def status_points(readings: DataFrame) -> DataFrame:
    """Return each reading's timestamp and status with a numeric ``severity``."""
    display_cols = ("id", "timestamp", "sensor_id", "status")
    return filter_identified_readings(readings).select(
        *display_cols, severity("status").alias("severity")
    )


def build_co2_heatmap(
    readings: DataFrame, bucket_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the reading count, CO2 sum and CO2 mean per time bucket and sensor."""
    return (
        filter_identified_readings(readings)
        .filter(is_finite("co2_level"))
        .groupBy(
            floor_time("timestamp", bucket_size).alias("bucket_start"), "sensor_id"
        )
        .agg(
            F.count("*").alias("readings"),
            F.sum("co2_level").alias("co2_sum"),
            F.avg("co2_level").alias("co2_mean"),
        )
    )


def downsample_lines(
    readings: DataFrame, bucket_size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Downsample to the first, last, minimum and maximum points per sensor, metric and time bucket.

    These four points render the same chart as the full series, including spikes (M4; Jugel et al., VLDB 2014).
    """

    def aggregate_m4(metric: str) -> Column:
        value = F.col(metric).alias("value")
        is_valid = is_finite(metric)
        time_ordered_point = F.when(is_valid, F.struct(*READING_ORDER, value))
        min_point = F.min(F.when(is_valid, F.struct(value, "timestamp")))
        max_point = F.min(
            F.when(is_valid, F.struct((-F.col(metric)).alias("depth"), "timestamp"))
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            "bucket_start",
            F.count_if(is_valid).alias("points"),
            F.min(time_ordered_point)["value"].alias("first_value"),
            F.max(time_ordered_point)["value"].alias("last_value"),
            min_point["value"].alias("min_value"),
            min_point["timestamp"].alias("min_at"),
            (-max_point["depth"]).alias("max_value"),
            max_point["timestamp"].alias("max_at"),
        )

    return (
        filter_identified_readings(readings)
        .withColumn("bucket_start", floor_time("timestamp", bucket_size))
        .groupBy("sensor_id", "bucket_start")
        .agg(F.array(*map(aggregate_m4, schemas.AIR_MEASURES)).alias("outlines"))
        .select("sensor_id", F.inline("outlines"))
        .filter(F.col("points") > 0)
    )


def sample_points(
    readings: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` readings per sensor and status, with a sampling ``weight``.

    Selects the rows with the lowest id hashes, so each stratum is sampled uniformly regardless of row order.
    """
    stratum_cols = ["sensor_id", "status"]
    points = filter_identified_readings(readings).select(
        "id", *stratum_cols, "timestamp", "co2_level"
    )
    stratum_sizes = points.groupBy(stratum_cols).agg(F.count("*").alias("stratum_rows"))
    sampled = top_n_per_group(
        points, stratum_cols, [F.xxhash64(F.lit(seed), "id"), "id"], per_stratum
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    return sampled.join(stratum_sizes, stratum_cols).select(
        *points.columns, "stratum_rows", weight.alias("weight")
    )


def interpolate_minutes(windows: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Resample each series to one value per minute, linearly interpolating gaps of up to ``max_gap_minutes``.

    Interpolated rows are flagged as ``filled``.
    """
    series_key = ["sensor_id", "metric"]
    minute_means = (
        filter_not_null(windows, "sensor_id")
        .groupBy("sensor_id", floor_time("window_start", MINUTE).alias("minute_start"))
        .agg(
            *(F.avg(finite_or_null(name)).alias(name) for name in schemas.CLIMATE_MEANS)
        )
    )
    observed = filter_not_null(
        unpivot_metrics(
            minute_means, ["sensor_id", "minute_start"], schemas.CLIMATE_MEANS
        ),
        "value",
    )

    def build_lag_deltas(window: WindowSpec) -> dict[str, Column]:
        elapsed_minutes = micros_to_units(
            micros_between(F.lag("minute_start").over(window), "minute_start"), MINUTE
        )
        return {
            "steps": F.when(
                elapsed_minutes <= max_gap_minutes + 1, elapsed_minutes.cast("long")
            ).otherwise(1),
            "rise": F.col("value") - F.lag("value").over(window),
        }

    minutes_back = F.col("back")
    interpolated_value = F.col("value") - F.col("rise") * minutes_back / F.col("steps")
    return (
        with_lookback_columns(
            observed,
            series_key,
            "minute_start",
            (max_gap_minutes + 1) * MINUTE,
            build_lag_deltas,
        )
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .select(
            *series_key,
            F.timestamp_micros(
                F.unix_micros("minute_start") - minutes_back * to_micros(MINUTE)
            ).alias("minute_start"),
            F.when(minutes_back > 0, interpolated_value)
            .otherwise(F.col("value"))
            .alias("value"),
            (minutes_back > 0).alias("filled"),
        )
    )

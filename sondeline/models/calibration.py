"""Per-sensor least-squares models for battery drain, humidity response and climate anomaly detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import (
    clamp,
    is_finite,
    safe_corr,
    sum_of_squares,
    stable_mean,
    is_non_constant,
)
from sondeline.functions.status import LOW_BATTERY_THRESHOLD, NORMAL, has_status
from sondeline.functions.times import (
    DAY,
    HOUR,
    micros_to_units,
    to_micros,
    micros_between,
)
from sondeline.operators.health import SWAP_RISE_THRESHOLD, get_valid_battery_levels
from sondeline.operators.selection import READING_ORDER, filter_not_null
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.ordered import with_previous
from sondeline.session import materialize

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# Below this rate, in percentage points per hour, a battery is treated as not draining.
_MIN_DRAIN = 0.01
# If the correlation matrix determinant is at or below this value, the metrics are too collinear to model.
_MIN_DETERMINANT = 1e-6


def estimate_battery_drain(
    readings: DataFrame,
    swap_rise_threshold: float = SWAP_RISE_THRESHOLD,
    max_gap: timedelta = DAY,
    min_timestamps: int = 10,
    low_battery_threshold: float = LOW_BATTERY_THRESHOLD,
) -> DataFrame:
    """Fit a linear trend to each sensor's battery level since the last swap and estimate the hours until it is low.

    An increase above ``swap_rise_threshold`` counts as a swap. A gap longer than ``max_gap`` may hide a swap,
    so it also starts a new segment.
    """
    level = F.col("battery_level")
    sort_key = F.struct(*READING_ORDER)
    battery_readings = get_valid_battery_levels(readings)
    is_segment_start = (
        F.isnull("previous_timestamp")
        | (level - F.col("previous_battery_level") > swap_rise_threshold)
        | (micros_between("previous_timestamp", "timestamp") > to_micros(max_gap))
    )
    latest_segment_starts = (
        with_previous(
            battery_readings,
            ["sensor_id"],
            READING_ORDER,
            ["timestamp", "battery_level"],
        )
        .filter(is_segment_start)
        .groupBy("sensor_id")
        .agg(F.max(sort_key).alias("start"))
    )
    drain_rate = F.when(
        is_non_constant(level), -F.regr_slope(level, "hours")
    ).otherwise(0.0)
    margin = F.col("fitted_level") - low_battery_threshold
    is_draining = F.col("drain_per_hour") >= _MIN_DRAIN
    return (
        join_lookup(battery_readings, latest_segment_starts, ["sensor_id"])
        .filter(sort_key >= F.col("start"))
        .withColumn(
            "hours",
            micros_to_units(micros_between("start.timestamp", "timestamp"), HOUR),
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("timestamp").alias("since"),
            F.max("timestamp").alias("last_at"),
            drain_rate.alias("drain_per_hour"),
            (F.avg(level) - drain_rate * (F.max("hours") - F.avg("hours"))).alias(
                "fitted_level"
            ),
            F.count_distinct("timestamp").alias("times"),
        )
        .filter(F.col("times") >= min_timestamps)
        .withColumn(
            "hours_left",
            F.when(margin <= 0, 0.0).when(
                is_draining, F.try_divide(margin, "drain_per_hour")
            ),
        )
        .drop("times")
    )


def fit_humidity_regressions(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Regress humidity on temperature over each sensor's normal readings and report the goodness of fit."""
    humidity = F.col("humidity")
    centered_temp = F.col("temperature") - 20
    slope = F.when(
        is_non_constant(humidity), F.regr_slope(humidity, centered_temp)
    ).otherwise(0.0)
    residual_variance = clamp(
        F.var_pop(humidity) - slope * F.covar_pop(humidity, centered_temp), low=0.0
    )
    return (
        filter_not_null(readings, "sensor_id")
        .filter(has_status(NORMAL) & is_finite("temperature", "humidity"))
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            slope.alias("slope"),
            (F.avg(humidity) - slope * F.avg(centered_temp)).alias("humidity_at_20"),
            F.when(is_non_constant(humidity), F.sqrt(residual_variance))
            .otherwise(0.0)
            .alias("rmse"),
            F.pow(safe_corr(humidity, centered_temp), 2).alias("r2"),
            is_non_constant("temperature").alias("fittable"),
        )
        .filter(F.col("fittable") & (F.col("readings") >= min_readings))
        .drop("fittable")
    )


def compute_anomaly_scores(
    windows: DataFrame, min_points: int = 30, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each sensor and minute by its squared Mahalanobis distance from the sensor's mean climate."""
    metrics = schemas.CLIMATE_MEANS
    points = materialize(
        filter_not_null(windows, "sensor_id")
        .filter(is_finite(*metrics))
        .groupBy("sensor_id", "window_start")
        .agg(*(stable_mean(name).alias(name) for name in metrics))
    )
    # r[i] is the correlation of the two metrics other than i, which gives the inverse matrix a cyclic form.
    cyclic_indices = [(i, (i + 1) % 3, (i + 2) % 3) for i in range(3)]
    r = [F.col("r")[i] for i in range(3)]
    determinant = 1 + 2 * r[0] * r[1] * r[2] - sum_of_squares(*r)
    models = (
        points.groupBy("sensor_id")
        .agg(
            F.count("*").alias("points"),
            F.array(*map(F.avg, metrics)).alias("mean"),
            F.array(*map(F.stddev_samp, metrics)).alias("spread"),
            F.array(
                *(safe_corr(metrics[j], metrics[k]) for _, j, k in cyclic_indices)
            ).alias("r"),
        )
        .filter((F.col("points") >= min_points) & (determinant > _MIN_DETERMINANT))
    )
    z = [
        (F.col(name) - F.col("mean")[i]) / F.col("spread")[i]
        for i, name in enumerate(metrics)
    ]
    quadratic_form = sum(
        z[i] * z[i] * (1 - r[i] * r[i]) + 2 * z[j] * z[k] * (r[j] * r[k] - r[i])
        for i, j, k in cyclic_indices
    )
    return (
        join_lookup(points, models, ["sensor_id"], "left")
        .select(
            "sensor_id", "window_start", (quadratic_form / determinant).alias("score")
        )
        .withColumn("anomalous", F.col("score") > threshold)
    )

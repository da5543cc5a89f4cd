"""Sensor health over time: reporting gaps, alert episodes, availability, faulty probes, battery swaps and location changes."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null, is_finite
from sondeline.functions.status import (
    LOW_BATTERY_THRESHOLD,
    MALFUNCTION,
    NORMAL,
    WARNING,
    has_status,
)
from sondeline.functions.times import (
    MINUTE,
    SECOND,
    floor_time,
    micros_to_units,
    to_utc,
    to_micros,
    micros_between,
)
from sondeline.functions.totals import (
    count_of,
    max_of,
    mean_from_parts,
    mean_parts,
    min_of,
)
from sondeline.operators.selection import READING_ORDER, filter_identified_readings
from sondeline.primitives.ordered import (
    RunningAggregate,
    row_number,
    with_previous_sliced,
    with_previous,
    with_running_sliced,
)
from sondeline.primitives.ranges import with_trailing_aggregates
from sondeline.primitives.runs import find_runs
from sondeline.primitives.slices import Slices
from sondeline.primitives.smoothing import exponential_smoothing
from sondeline.session import materialize

# An interval longer than this with no readings from a sensor counts as a reporting gap.
GAP_THRESHOLD = 2 * MINUTE

# A battery level increase of more than this many percentage points indicates a battery swap.
SWAP_RISE_THRESHOLD = 20.0

# Maximum physically plausible change in each measure between two readings, even during a warning.
SPIKE_THRESHOLDS = {
    "temperature": 30.0,
    "humidity": 30.0,
    "pressure": 50.0,
    "co2_level": 380.0,
    "battery_level": 20.0,
}
_PERCENTAGE_COLUMNS = ("humidity", "battery_level")

# After a reset, a device clock restarts in the year 2000 or earlier.
MIN_VALID_TIMESTAMP = datetime(2001, 1, 1, tzinfo=UTC)

_SENSOR_KEY = ("sensor_id",)


def find_reporting_gaps(
    readings: DataFrame, as_of: datetime, gap_threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Find each sensor's reporting gaps longer than ``gap_threshold``. Ongoing gaps have a null ``gap_end``."""
    # Buckets are as wide as the threshold, so no gap fits inside one and only their first and last timestamps matter.
    buckets = materialize(
        filter_identified_readings(readings)
        .groupBy("sensor_id", floor_time("timestamp", gap_threshold).alias("bucket"))
        .agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))
    )
    closed_gaps = with_previous(buckets, _SENSOR_KEY, ["bucket"], ["last_at"]).select(
        "sensor_id",
        F.col("previous_last_at").alias("gap_start"),
        F.col("first_at").alias("gap_end"),
    )
    open_gaps = buckets.groupBy("sensor_id").agg(F.max("last_at").alias("gap_start"))
    gap_micros = micros_between(
        "gap_start", F.coalesce("gap_end", F.lit(to_utc(as_of)))
    )
    return (
        closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
        .filter(gap_micros > to_micros(gap_threshold))
        .withColumn("gap_seconds", micros_to_units(gap_micros, SECOND))
    )


def find_alert_episodes(readings: DataFrame) -> DataFrame:
    """Find each sensor's runs of consecutive warnings or malfunctions, with the reading that ended each run."""
    statuses = filter_identified_readings(readings).select(
        "sensor_id", *READING_ORDER, "status"
    )
    slices = Slices(statuses, _SENSOR_KEY, READING_ORDER)
    is_alert = F.col("value.status").isin(WARNING, MALFUNCTION)
    runs = find_runs(
        slices.distribute(slices.assign(statuses)),
        slices,
        [F.struct("status")],
        wanted=is_alert,
    )
    return with_running_sliced(materialize(runs), slices, episode=row_number()).select(
        "sensor_id",
        "episode",
        "value.status",
        F.col("timestamp").alias("started_at"),
        "last_at",
        F.col("length").alias("readings"),
        F.col("next_at").alias("ended_at"),
        F.col("next_value.status").alias("next_status"),
    )


def compute_reliability(
    readings: DataFrame, gap_threshold: timedelta = GAP_THRESHOLD
) -> DataFrame:
    """Compute uptime, downtime, non-reporting time, failure count and availability per sensor.

    A reading's status applies until the sensor's next reading, for at most ``gap_threshold``.
    """
    statuses = filter_identified_readings(readings).select(
        "sensor_id", *READING_ORDER, "status"
    )
    interval = F.coalesce(micros_between("previous_timestamp", "timestamp"), F.lit(0))
    status_duration = F.least(interval, F.lit(to_micros(gap_threshold)))
    was_down = F.col("previous_status").eqNullSafe(MALFUNCTION)
    uptime = F.sum(F.when(was_down, 0).otherwise(status_duration))
    failures = F.count_if(has_status(MALFUNCTION) & ~was_down)
    return (
        with_previous(statuses, _SENSOR_KEY, READING_ORDER, ["timestamp", "status"])
        .groupBy("sensor_id")
        .agg(
            micros_to_units(uptime, SECOND).alias("up_seconds"),
            micros_to_units(F.sum(status_duration) - uptime, SECOND).alias(
                "down_seconds"
            ),
            micros_to_units(F.sum(interval) - F.sum(status_duration), SECOND).alias(
                "silent_seconds"
            ),
            failures.alias("failures"),
            F.try_divide(uptime, F.sum(interval)).alias("availability"),
            F.try_divide(micros_to_units(uptime, SECOND), failures).alias(
                "seconds_between_failures"
            ),
        )
    )


def detect_jumps(
    readings: DataFrame,
    min_temp_rise: float = 5.0,
    min_co2_rise: float = 200.0,
    max_gap: timedelta = GAP_THRESHOLD,
) -> DataFrame:
    """Find readings whose temperature and CO2 both rose by at least the given amounts since the previous reading."""
    lag_columns = (*READING_ORDER, "temperature", "co2_level")
    valid_readings = filter_identified_readings(readings).filter(
        is_finite("temperature", "co2_level")
    )
    return (
        with_previous(valid_readings, _SENSOR_KEY, READING_ORDER, lag_columns)
        .filter(micros_between("previous_timestamp", "timestamp") <= to_micros(max_gap))
        .select(
            "id",
            "sensor_id",
            "timestamp",
            "status",
            "previous_id",
            (F.col("temperature") - F.col("previous_temperature")).alias("temp_rise"),
            (F.col("co2_level") - F.col("previous_co2_level")).alias("co2_rise"),
            has_status(NORMAL).alias("unreported"),
        )
        .filter(
            (F.col("temp_rise") >= min_temp_rise) & (F.col("co2_rise") >= min_co2_rise)
        )
    )


def detect_outliers(
    readings: DataFrame,
    thresholds: Mapping[str, float] = SPIKE_THRESHOLDS,
    max_gap: timedelta = GAP_THRESHOLD,
) -> DataFrame:
    """Find values above or below both neighbors by more than the threshold, and percentages outside 0 to 100.

    A value's neighbors are the previous and next finite values of its measure, ordered by timestamp and id, if they
    are within ``max_gap``. ``expected`` is their mean. Exact duplicates are dropped first, keeping the lowest id,
    because a duplicate would act as a matching neighbor and mask the spike.
    """

    def check_measure(measure: str, threshold: float) -> Column:
        value = finite_or_null(measure)
        before, after = (
            F.when(
                F.abs(micros_between("timestamp", f"{side}.timestamp"))
                <= to_micros(max_gap),
                F.col(side)[measure],
            )
            for side in (f"{measure}_before", f"{measure}_after")
        )
        is_spike = (value - before > threshold) & (value - after > threshold) | (
            before - value > threshold
        ) & (after - value > threshold)
        is_out_of_range = ~value.between(0, 100) & (measure in _PERCENTAGE_COLUMNS)
        expected = F.coalesce((before + after) / 2, before, after)
        outlier = F.struct(
            F.lit(measure).alias("metric"),
            value.alias("value"),
            expected.alias("expected"),
        )
        return F.when(is_spike | is_out_of_range, outlier)

    neighbors = {}
    for measure in thresholds:
        point = F.when(is_finite(measure), F.struct(*READING_ORDER, measure))
        neighbors[f"{measure}_before"] = RunningAggregate(
            max_of(point), inclusive=False
        )
        neighbors[f"{measure}_after"] = RunningAggregate(
            min_of(point), ahead=True, inclusive=False
        )
    readings = filter_identified_readings(readings)
    deduplicated = readings.groupBy(schemas.READING.names).agg(F.min("id").alias("id"))
    slices = Slices(readings, _SENSOR_KEY, READING_ORDER)
    return (
        with_running_sliced(
            deduplicated.select("sensor_id", *READING_ORDER, *thresholds),
            slices,
            **neighbors,
        )
        .select(
            "id",
            "sensor_id",
            "timestamp",
            F.inline(F.array(*starmap(check_measure, thresholds.items()))),
        )
        .filter(F.isnotnull("metric"))
    )


def detect_battery_swaps(
    readings: DataFrame,
    rise_threshold: float = SWAP_RISE_THRESHOLD,
    min_timestamp: datetime = MIN_VALID_TIMESTAMP,
) -> DataFrame:
    """Find the first reading after each battery swap, with the previous level and whether it was low (``ran_flat``).

    Levels outside 0 to 100 are ignored as invalid. Readings before ``min_timestamp`` are also ignored: they come
    from a clock that was reset, so they cannot be ordered against the others.
    """
    level = F.col("battery_level")
    old_level = F.col("previous_battery_level")
    valid_readings = filter_identified_readings(readings).filter(
        level.between(0, 100) & (F.col("timestamp") >= to_utc(min_timestamp))
    )
    levels = valid_readings.select("sensor_id", *READING_ORDER, level)
    return (
        with_previous(
            levels, _SENSOR_KEY, READING_ORDER, ["timestamp", "battery_level"]
        )
        .filter(level - old_level > rise_threshold)
        .select(
            "id",
            "sensor_id",
            F.col("previous_timestamp").alias("last_old_at"),
            F.col("timestamp").alias("first_new_at"),
            old_level.alias("old_level"),
            level.alias("new_level"),
            (old_level < LOW_BATTERY_THRESHOLD).alias("ran_flat"),
        )
    )


def get_valid_battery_levels(readings: DataFrame) -> DataFrame:
    """Return each sensor's battery level history, excluding out-of-range values and 0, where levels are clamped."""
    level = F.col("battery_level")
    return (
        filter_identified_readings(readings)
        .filter((level > 0) & (level <= 100))
        .select("sensor_id", *READING_ORDER, level)
    )


def detect_stuck_values(readings: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find runs of at least ``min_readings`` readings in which a probe reported an identical value.

    Replayed duplicates do not extend a run, and missing values and reporting gaps do not end one.
    """
    deduplicated, slices = _deduplicate_by_timestamp(
        filter_identified_readings(readings)
    )
    measure_columns = [finite_or_null(measure) for measure in schemas.AIR_MEASURES]
    runs = find_runs(deduplicated, slices, measure_columns, min_length=min_readings)
    return runs.select(
        "sensor_id",
        F.lit(list(schemas.AIR_MEASURES))[F.col("track")].alias("metric"),
        F.col("timestamp").alias("started_at"),
        "last_at",
        F.col("value").alias("stuck_value"),
        F.col("length").alias("readings"),
    )


def build_location_history(readings: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) location history per sensor. The current version has a null ``valid_to``."""
    deduplicated, slices = _deduplicate_by_timestamp(
        filter_identified_readings(readings).filter(is_finite(*schemas.LOCATION))
    )
    runs = find_runs(deduplicated, slices, [F.struct(*schemas.LOCATION)])
    return with_running_sliced(materialize(runs), slices, version=row_number()).select(
        "sensor_id",
        F.col("version").cast("int"),
        "value.*",
        F.col("timestamp").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("length").alias("readings"),
    )


def compute_rolling_means(
    readings: DataFrame, window_duration: timedelta = 10 * MINUTE
) -> DataFrame:
    """For each reading, compute its sensor's reading count, mean temperature and mean CO2 over a trailing window."""
    output_columns = ("id", "sensor_id", "timestamp")
    measurements = filter_identified_readings(readings).select(
        *output_columns, "temperature", "co2_level"
    )
    aggregates = {
        "readings": count_of(),
        **mean_parts("temp_mean", finite_or_null("temperature")),
        **mean_parts("co2_mean", finite_or_null("co2_level")),
    }
    windowed = with_trailing_aggregates(
        measurements, _SENSOR_KEY, "timestamp", window_duration, aggregates
    )
    return windowed.select(
        *output_columns, "readings", *map(mean_from_parts, ("temp_mean", "co2_mean"))
    )


def smoothed_co2(readings: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Return each CO2 reading with its sensor's exponentially ``smoothed`` level, ignoring the time between readings."""
    co2_readings = filter_identified_readings(readings).select(
        "id", "sensor_id", "timestamp", "co2_level"
    )
    return exponential_smoothing(
        co2_readings.filter(is_finite("co2_level")),
        _SENSOR_KEY,
        READING_ORDER,
        "co2_level",
        alpha,
    )


def _deduplicate_by_timestamp(readings: DataFrame) -> tuple[DataFrame, Slices]:
    """Return the last stored reading per sensor and timestamp, along with the slices that partition the result."""
    slices = Slices(
        readings.withColumn("last_first", F.bitwise_not("id")),
        _SENSOR_KEY,
        ["timestamp", "last_first"],
    )
    is_duplicate = F.col("timestamp").eqNullSafe(F.col("previous_timestamp"))
    return with_previous_sliced(slices, ["timestamp"]).filter(~is_duplicate), slices

"""Jobs that analyze each sensor's readings as a time series."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sondeline.functions.times import MINUTE
from sondeline.operators import health
from sondeline.plans.moments import AS_OF
from sondeline.sources.dataset import read_readings


def reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    silence: timedelta = health.GAP_THRESHOLD,
) -> DataFrame:
    """Find each sensor's reporting gaps, including ongoing ones.

    An offline sensor sends no data and therefore raises no alert. An ongoing gap has no end time and is
    measured up to ``as_of``.
    """
    return health.find_reporting_gaps(read_readings(spark, data_dir), as_of, silence)


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning and malfunction episodes with their duration and outcome.

    A persistent fault repeats its status in every reading. Collapsing these into one row per episode makes
    faults easier for operators to review and count.
    """
    return health.find_alert_episodes(read_readings(spark, data_dir))


def sensor_reliability(
    spark: SparkSession, data_dir: str, silence: timedelta = health.GAP_THRESHOLD
) -> DataFrame:
    """Compute each sensor's time-weighted availability and mean time between failures.

    Ratios of reading counts would favor sensors that stop reporting when they fail. Instead, each status is
    weighted by its duration, and reporting gaps count as downtime.
    """
    return health.compute_reliability(read_readings(spark, data_dir), silence)


def measure_jumps(
    spark: SparkSession, data_dir: str, temp_rise: float = 5.0, co2_rise: float = 200.0
) -> DataFrame:
    """Detect sudden simultaneous increases in temperature and CO2, and flag whether the device reported them.

    These jumps normally trigger a warning, so a jump with a normal status indicates an unreported
    event.
    """
    return health.detect_jumps(read_readings(spark, data_dir), temp_rise, co2_rise)


def stuck_probes(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Find runs of consecutive readings in which a probe reported exactly the same value.

    Real measurements are noisy. A stuck probe looks healthy in charts and never raises a warning.
    """
    return health.detect_stuck_values(read_readings(spark, data_dir), min_readings)


def rolling_sensor_means(
    spark: SparkSession, data_dir: str, span: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return every reading with its sensor's rolling statistics.

    The reading count, mean temperature and mean CO2 over the trailing ``span`` provide a baseline for
    evaluating each reading.
    """
    return health.compute_rolling_means(read_readings(spark, data_dir), span)


def smooth_co2(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Apply exponential smoothing to each sensor's CO2 series to separate the trend from the noise.

    The smoothing factor ``alpha`` is the weight given to each new reading.
    """
    return health.smoothed_co2(read_readings(spark, data_dir), alpha)


def probe_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers that deviate sharply from both adjacent readings, and estimate replacements from those.

    These outliers are valid numbers, so they pass ingestion checks and distort means and charts.
    """
    return health.detect_outliers(read_readings(spark, data_dir))


def battery_swaps(
    spark: SparkSession, data_dir: str, rise: float = health.SWAP_RISE_THRESHOLD
) -> DataFrame:
    """Derive a maintenance log of battery swaps from the readings, flagging swaps that happened too late.

    A swap is detected when the battery level increases by more than ``rise`` points between consecutive readings.
    """
    return health.detect_battery_swaps(read_readings(spark, data_dir), rise)

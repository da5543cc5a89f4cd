"""Jobs for fleet-wide and spatial reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sondeline.functions.times import MINUTE
from sondeline.operators import fleet, spatial
from sondeline.session import new_run_dir
from sondeline.sources.dataset import read_readings, read_windows
from sondeline.sources.tables import DatePartitionedTable


def fleet_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet metrics by hour and device type, with subtotals and a grand total.

    Counts readings, sensors, low batteries and alerts. Sensor counts are distinct within each subtotal, so
    they cannot be derived by summing the detail rows.
    """
    return fleet.hourly_rollup(read_readings(spark, data_dir))


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the hourly median and tail quantiles of every measure.

    Outliers distort means and extremes but barely affect quantiles. Each estimate is an observed value with a
    relative rank error of at most ``1 / accuracy``.
    """
    return fleet.hourly_quantiles(read_readings(spark, data_dir), accuracy)


def approx_active_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly sensor sketches and use them to estimate how many sensors reported and raised warnings.

    Distinct counts are not additive, but sketches are mergeable, so the daily and overall estimates need no
    second scan of the windows.
    """
    sketches = DatePartitionedTable(
        spark,
        f"{output or new_run_dir(spark)}/sketches",
        fleet.SENSOR_SKETCH_SCHEMA,
        "hour_start",
    )
    sketches.replace_days(fleet.hourly_sensor_sketches(read_windows(spark, data_dir)))
    return fleet.estimate_sensors_per_period(sketches.read())


def map_grid_summary(
    spark: SparkSession, data_dir: str, cell_size: float = 5.0
) -> DataFrame:
    """Aggregate air quality by grid cell and hour, for fleets that are too large to plot point by point.

    All readings within the map bounds are weighted equally in their cell.
    """
    return spatial.summarize_by_grid_cell(read_readings(spark, data_dir), cell_size)


def neighbor_deviation(
    spark: SparkSession, data_dir: str, neighbors: int = 3, tolerance: float = 4.0
) -> DataFrame:
    """Compare each sensor's mean temperature with those of its nearest neighbors to detect biased thermometers.

    Nearby sensors see similar conditions, so a sensor whose mean differs from all of its neighbors' by more
    than ``tolerance`` degrees needs calibration.
    """
    return spatial.compare_with_neighbors(
        read_readings(spark, data_dir), neighbors, tolerance
    )


def sensor_zones(spark: SparkSession, data_dir: str, radius: float = 1.0) -> DataFrame:
    """Group sensors into zones using single-linkage clustering.

    Sensors at most ``radius`` apart share a zone, so the fleet's sites are inferred from coordinates alone.
    The zone id is the lowest sensor id in the zone.
    """
    return spatial.assign_zones(read_readings(spark, data_dir), radius)


def warning_incidents(
    spark: SparkSession, data_dir: str, radius: float = 1.0, gap: timedelta = MINUTE
) -> DataFrame:
    """Cluster warnings into incidents by location and time, so that one event raises one alert.

    Warnings within ``radius`` and ``gap`` of each other are linked, and each connected component is an incident.
    """
    return spatial.detect_incidents(read_readings(spark, data_dir), radius, gap)

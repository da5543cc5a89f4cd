"""Deduplication, conflict resolution and reconciliation for the readings and windows tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null, finite_columns
from sondeline.functions.status import MALFUNCTION, WARNING, has_status
from sondeline.functions.times import (
    MINUTE,
    floor_time,
    micros_to_units,
    micros_between,
    shift_time,
)
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.primitives.ordered import with_previous
from sondeline.session import materialize

WINDOW_KEY = ("window_start", "sensor_id")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings that differ only by id, keeping the lowest id and counting the rows in ``copies``.

    Readings with a null sensor id or timestamp cannot be identified as duplicates, so all of them are kept.
    """
    has_null_key = F.isnull("sensor_id") | F.isnull("timestamp")
    return (
        readings.groupBy(*schemas.READING.names, F.when(has_null_key, F.col("id")))
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select(*schemas.STORED_READING.names, "copies")
    )


def deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Keep the highest-severity row per minute and sensor, with counts of stored rows and distinct ``versions``.

    The table does not record which version was written first. Non-finite means are replaced with null.
    """
    severity_key = F.struct(
        *reversed(schemas.WINDOW_COUNTS), *schemas.WINDOW_MEANS, "window_end"
    )
    return (
        windows.withColumns(finite_columns(*schemas.WINDOW_MEANS))
        .groupBy(schemas.WINDOW.names)
        .count()
        .groupBy(*WINDOW_KEY)
        .agg(
            F.max(severity_key).alias("kept"),
            F.sum("count").alias("stored_rows"),
            F.count("*").alias("versions"),
        )
        .select("*", "kept.*")
        .select(*schemas.WINDOW.names, "stored_rows", "versions")
    )


def compare_tables(
    readings: DataFrame, windows: DataFrame, co2_tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each sensor and minute in either table, returning both sides' metrics and the first matching ``finding``."""
    join_keys = ["sensor_id", "window_start"]
    reading_stats = (
        filter_identified_readings(readings)
        .groupBy("sensor_id", floor_time("timestamp", MINUTE).alias("window_start"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(has_status(WARNING, MALFUNCTION)).alias("reading_alerts"),
            F.avg(finite_or_null("co2_level")).alias("reading_co2"),
        )
    )
    window_stats = (
        filter_not_null(windows, "sensor_id")
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("stored_rows"),
            F.max(
                F.col("warning_count").cast("long") + F.col("malfunction_count")
            ).alias("stored_alerts"),
            F.max(finite_or_null("avg_co2")).alias("stored_co2"),
        )
    )
    reading_co2 = F.col("reading_co2")
    stored_co2 = F.col("stored_co2")
    exceeds_tolerance = F.abs(reading_co2 - stored_co2) > co2_tolerance * F.abs(
        reading_co2
    )
    finding = (
        F.when(F.col("stored_rows") == 0, "window_missing")
        .when(F.col("readings") == 0, "readings_missing")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(F.col("reading_alerts") != F.col("stored_alerts"), "alerts_differ")
        .when(
            (reading_co2.isNull() != stored_co2.isNull()) | exceeds_tolerance,
            "co2_differs",
        )
        .otherwise("agrees")
    )
    row_count_columns = ["readings", "stored_rows"]
    return (
        reading_stats.join(window_stats, join_keys, "full")
        .fillna(0, row_count_columns)
        .select(
            *join_keys,
            *row_count_columns,
            "reading_alerts",
            "stored_alerts",
            reading_co2,
            stored_co2,
            finding.alias("finding")
        )
    )


def find_outages(windows: DataFrame) -> DataFrame:
    """Find gaps of whole minutes in which no sensor has a window, with the row counts of the adjacent minutes."""
    minute_counts = windows.groupBy(
        floor_time("window_start", MINUTE).alias("minute")
    ).count()
    start = shift_time("previous_minute", MINUTE)
    end = F.col("minute")
    return (
        with_previous(materialize(minute_counts), [], ["minute"], ["minute", "count"])
        .filter(start < end)
        .select(
            start.alias("outage_start"),
            end.alias("outage_end"),
            micros_to_units(micros_between(start, end), MINUTE)
            .cast("long")
            .alias("minutes"),
            F.col("previous_count").alias("windows_before"),
            F.col("count").alias("windows_after"),
        )
    )


def count_rows_and_alerts(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Count each table's rows and alerts for every sensor in either table, including the null sensor id."""
    reading_counts = readings.select(
        "sensor_id",
        F.lit(1).alias("readings"),
        F.isnull("timestamp").cast("int").alias("untimed_readings"),
        has_status(WARNING).cast("int").alias("reading_warnings"),
        has_status(MALFUNCTION).cast("int").alias("reading_malfunctions"),
    )
    window_counts = windows.select(
        "sensor_id",
        F.lit(1).alias("windows"),
        F.col("warning_count").alias("window_warnings"),
        F.col("malfunction_count").alias("window_malfunctions"),
    )
    row_count_columns = ("readings", "untimed_readings", "windows")
    alert_columns = (
        "reading_warnings",
        "reading_malfunctions",
        "window_warnings",
        "window_malfunctions",
    )
    return (
        reading_counts.unionByName(window_counts, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in row_count_columns + alert_columns
            )
        )
    )

"""Retention jobs that keep history small and fast to query: daily archiving and hourly rollups of expired data."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.times import HOUR, to_utc
from sondeline.operators.windows import (
    merge_parts,
    finalize_window_metrics,
    compute_window_partials,
)
from sondeline.sources.folders import create_empty_df
from sondeline.sources.tables import BatchTable, DatePartitionedTable
from sondeline.sources.timetable import TimeTable

_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%f"


def refresh_from_latest_day(archive: DatePartitionedTable, readings: DataFrame) -> None:
    """Refresh the archive from its latest date partition onward, since that partition may be incomplete.

    Earlier partitions are left unchanged.
    """
    if days := archive.days():
        archive.replace_days(
            readings.filter(
                F.col("timestamp") >= datetime.combine(days[-1], time.min, UTC)
            )
        )


def build_archive_manifest(archive: DatePartitionedTable) -> DataFrame:
    """Return the row count, distinct sensor count, and id and timestamp ranges for each archived day."""
    return (
        archive.read_with_date()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


class HourlySummaries:
    """Hourly rollups of expired readings. Stores partial sums and counts, so an hour can expire over several runs."""

    def __init__(self, spark: SparkSession, path: str):
        self._parts = BatchTable(
            spark,
            path,
            compute_window_partials(
                create_empty_df(spark, schemas.READING), HOUR
            ).schema,
        )

    def expire(self, readings: TimeTable, cutoff: datetime) -> None:
        """Roll up readings older than the cutoff, and delete them only after the rollup is written.

        Each batch is named after the version of the readings table it was computed from. If that version is
        still current, a previous run stopped between the two steps, and its pending delete is completed first.
        """
        for batch_id in self._parts.batches():
            version, _, batch_cutoff = batch_id.partition("-until-")
            if int(version) == readings.version():
                readings.drop_before(
                    datetime.strptime(batch_cutoff, _CUTOFF_FORMAT).replace(tzinfo=UTC)
                )
        readings.compact()
        cutoff = to_utc(cutoff)
        expired = readings.read().filter(F.col("timestamp") < cutoff)
        if not expired.isEmpty():
            self._parts.append(
                compute_window_partials(expired, HOUR),
                f"{readings.version()}-until-{cutoff:{_CUTOFF_FORMAT}}",
            )
            readings.drop_before(cutoff)

    def read(self) -> DataFrame:
        """Return the count, four means and alert counts of the expired readings per hour and sensor."""
        return finalize_window_metrics(
            merge_parts(self._parts.read())
        ).withColumnRenamed("window_start", "hour_start")

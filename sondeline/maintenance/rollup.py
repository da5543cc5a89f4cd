"""Incremental daily rollup per sensor that merges new readings without rescanning the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import finite_or_null
from sondeline.functions.status import status_aggregates
from sondeline.functions.times import DAY, floor_time, utc_date
from sondeline.functions.totals import (
    count_of,
    max_of,
    mean_from_parts,
    mean_parts,
    merge_exprs,
    min_of,
    aggregate_exprs,
)
from sondeline.operators.selection import filter_identified_readings
from sondeline.session import cached
from sondeline.sources.folders import create_empty_df
from sondeline.sources.timetable import TimeTable


class DailyRollup:
    """Counts and temperature statistics per UTC day and sensor. Stores sums so that readings are weighted equally."""

    FIELDS = ("timestamp", "sensor_id", "temperature", "status")
    _KEY = ("day", "sensor_id")

    def __init__(self, spark: SparkSession, path: str):
        temperature = finite_or_null("temperature")
        self._totals = {
            **status_aggregates(),
            "temp_min": min_of(temperature),
            **mean_parts("temp_mean", temperature),
            "temp_max": max_of(temperature),
            "from_history": count_of(F.col("is_history")),
        }
        schema = self._summarize(
            create_empty_df(spark, schemas.READING), is_history=True
        ).schema
        self._table = TimeTable(spark, path, schema, "day", DAY, merge=self._combine)

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has already been merged."""
        return self._table.has(batch_id)

    def merge(self, readings: DataFrame, batch_id: str) -> None:
        """Merge the readings unless the batch was already merged. Only affected date partitions are rewritten."""
        if not self.has(batch_id):
            with cached(
                self._summarize(readings, is_history=self._table.version() == 0)
            ) as summary:
                self._table.load(summary, batch_id)

    def read(self) -> DataFrame:
        """Return the rollup with an ``action`` column showing how each row changed since the initial load."""
        temperature_stats = ("temp_min", mean_from_parts("temp_mean"), "temp_max")
        history_count = F.col("from_history")
        action = (
            F.when(history_count == 0, "inserted")
            .when(history_count == F.col("readings"), "kept")
            .otherwise("updated")
        )
        key_cols = (utc_date("day").alias("event_date"), "sensor_id")
        return self._table.read().select(
            *key_cols, *status_aggregates(), *temperature_stats, action.alias("action")
        )

    def _summarize(self, readings: DataFrame, is_history: bool) -> DataFrame:
        with_day = filter_identified_readings(readings).withColumns(
            {"day": floor_time("timestamp", DAY), "is_history": F.lit(is_history)}
        )
        return with_day.groupBy(*self._KEY).agg(*aggregate_exprs(self._totals))

    def _combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*self._KEY).agg(*merge_exprs(self._totals))

"""Row filtering and ordering: filter by trailing time range and sensor, and assign sort positions."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline.functions.times import to_utc
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.ordered import with_running_aggregates, row_number
from sondeline.session import materialize

# Sort key for a sensor's stored readings. The id breaks timestamp ties.
READING_ORDER = ("timestamp", "id")

DEFAULT_RANGE_MINUTES = 10

_MAX_PARTITIONS = 1_000_000


@dataclass(frozen=True)
class Selection:
    """A view filter: the last ``minutes`` before ``as_of``, for one sensor or all if ``sensor_id`` is None."""

    as_of: datetime
    minutes: int = DEFAULT_RANGE_MINUTES
    sensor_id: int | None = None

    @property
    def cutoff(self) -> datetime:
        """The start of the time range, truncated to the second."""
        return (to_utc(self.as_of) - timedelta(minutes=self.minutes)).replace(
            microsecond=0
        )

    def of_readings(self, readings: DataFrame) -> DataFrame:
        """Filter readings to this selection. There is no upper bound, so readings from fast clocks are included."""
        return self._filter(readings, "timestamp")

    def of_windows(self, windows: DataFrame) -> DataFrame:
        """Filter windows to this selection, keeping those that end at or after the cutoff."""
        return self._filter(windows, "window_end")

    def _filter(self, df: DataFrame, time_col: str) -> DataFrame:
        in_range = df.filter(F.col(time_col) >= self.cutoff)
        return (
            in_range
            if self.sensor_id is None
            else in_range.filter(F.col("sensor_id") == self.sensor_id)
        )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns, using filters that support predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_identified_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor id and timestamp."""
    return filter_not_null(readings, "sensor_id", "timestamp")


def with_position_id(readings: DataFrame) -> DataFrame:
    """Derive ``id`` from the topic offset and partition, unless a database-assigned ``id`` column exists."""
    if "id" in readings.columns:
        return readings
    return readings.withColumn(
        "id", F.col("topic_offset") * _MAX_PARTITIONS + F.col("topic_partition")
    )


def list_sensors(readings: DataFrame) -> DataFrame:
    """Return the distinct sensors with a ``position`` ordered by ascending id, nulls last."""
    sensors = materialize(readings.select("sensor_id").distinct()).withColumn(
        "unnamed", F.isnull("sensor_id")
    )
    return with_running_aggregates(
        sensors, [], ["unnamed", "sensor_id"], position=row_number()
    ).drop("unnamed")


def find_busiest_sensor(readings: DataFrame) -> int | None:
    """Return the sensor id with the most rows (lowest id on ties), or None if no row has a sensor id."""
    counts = filter_not_null(readings, "sensor_id").groupBy("sensor_id").count()
    busiest = counts.orderBy(F.desc("count"), "sensor_id").first()
    return busiest.sensor_id if busiest else None


def with_time_position(readings: DataFrame) -> DataFrame:
    """Add ``position``, the row number ordered by timestamp, sensor id (nulls first) and id."""
    return with_running_aggregates(
        readings, [], ["timestamp", "sensor_id", "id"], position=row_number()
    )


def with_window_step(windows: DataFrame) -> DataFrame:
    """Add ``step``, the dense rank of ``window_end`` starting at 1."""
    # Sort only the distinct end times: there is one per minute of the range, regardless of fleet size.
    steps = (
        windows.select("window_end")
        .distinct()
        .withColumn("step", row_number().over([], ["window_end"]))
    )
    return join_lookup(windows, steps, ["window_end"]).select(*windows.columns, "step")

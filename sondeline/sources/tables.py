"""Parquet tables for three write patterns: batch appends, daily partitions and full snapshots.

Each table has a declared schema, reads as empty before the first write, and supports one writer at a time.
"""

import re
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from sondeline import schemas
from sondeline.functions.times import to_utc, utc_date
from sondeline.sources.folders import Folder, conform_to_schema, create_empty_df

# Retain enough versions for a snapshot reader to finish while newer ones are published.
RECENT_VERSIONS = 5


class Sink(Protocol):
    """A destination for streaming micro-batches. Implement this protocol to add a custom sink."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the batch unless it is already committed, evaluating ``df`` only once."""


class IncrementalRead(NamedTuple):
    """The newly added ``rows`` of a table and the ``bookmark`` for the next incremental read.

    ``rows`` is the full table if no bookmark was given or the table has since been cleared.
    """

    rows: DataFrame
    is_everything: bool
    bookmark: tuple


class BatchTable:
    """An append-only table partitioned by batch name, for occasional loads that must be idempotent.

    For frequent streaming batches, use :class:`~sondeline.sources.timetable.TimeTable`.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.schema = schema
        self._folder = Folder(spark, path)
        self._with_batch = schemas.schema(schema, batch=StringType())

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._folder.create()

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return self._folder.has(f"batch={validate_name(batch)}")

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the batch unless it is already committed."""
        if not self.has(batch):
            self._folder.add(f"batch={batch}", conform_to_schema(df, self.schema))

    def batches(self) -> list[str]:
        """List the names of the committed batches."""
        return [name.removeprefix("batch=") for name in self._folder.names("batch=")]

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return _read(self._folder, self._with_batch).drop("batch")


class DatePartitionedTable:
    """A table partitioned by UTC date, so range reads and backfills touch only the relevant partitions.

    Rows with a null timestamp go to the null ``event_date`` partition. Each task writes one file per
    date it holds, so write shuffled data a few days at a time to avoid small files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str):
        self.schema = schema
        self.time = time
        self._folder = Folder(spark, path)
        self._with_date = schemas.schema(schema, event_date=DateType())

    def append(self, df: DataFrame) -> None:
        """Append the rows to their date partitions."""
        self._write(df, "append")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        self._write(df, "overwrite")

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        return [
            date.fromisoformat(name.removeprefix("event_date="))
            for name in self._folder.names("event_date=[0-9]")
        ]

    def read_with_date(self) -> DataFrame:
        """Read all rows, including the ``event_date`` partition column."""
        return _read(self._folder, self._with_date)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_with_date().drop("event_date")

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows at or after ``start_time``, pruning earlier partitions."""
        start_time = to_utc(start_time)
        return self.read_days(lambda day: day >= start_time.date()).filter(
            F.col(self.time) >= start_time
        )

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``df``."""
        days = set(df.agg(F.collect_set(utc_date(self.time))).first()[0])
        return self.read_days(lambda day: day in days)

    def read_days(self, predicate: Callable[[date], bool]) -> DataFrame:
        """Read the partitions whose date satisfies ``predicate``, pruning the rest."""
        partitions = [f"event_date={day}" for day in self.days() if predicate(day)]
        return _read_partitions(self._folder, self._with_date, partitions).drop(
            "event_date"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        dated_df = conform_to_schema(df, self.schema).withColumn(
            "event_date", utc_date(self.time)
        )
        writer = dated_df.write.partitionBy("event_date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode(mode).parquet(self._folder.path)


class SnapshotTable:
    """A versioned table where each write publishes a full snapshot alongside the current one.

    Readers never see a partial write, and the next version can be computed from the current
    one. Each version is labeled with the change that produced it, so a job can check whether it has
    already applied that change.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep: int | None = None,
    ):
        """If ``keep`` is set, this instance deletes all but the latest ``keep`` versions it wrote."""
        self.schema = schema
        self._folder = Folder(spark, path)
        self._keep = keep

    def publish(self, df: DataFrame, label: str = "refresh") -> None:
        """Publish ``df`` as the new current version."""
        self._folder.add(
            f"v{self.version() + 1:010d}-{validate_name(label)}",
            conform_to_schema(df, self.schema),
        )
        if self._keep:
            self._folder.retire_own(self._keep)

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been published."""
        return max(
            (int(name[1:].partition("-")[0]) for name in self._versions()), default=0
        )

    def labels(self) -> list[str]:
        """List the labels of the retained versions, oldest first."""
        return [name.partition("-")[2] for name in self._versions()]

    def read(self) -> DataFrame:
        """Read the current version."""
        if versions := self._versions():
            return _read(self._folder, self.schema, versions[-1])
        return create_empty_df(self._folder.spark, self.schema)

    def _versions(self) -> list[str]:
        return self._folder.names("v[0-9]")


def _read(folder: Folder, schema: StructType, name: str = "") -> DataFrame:
    spark = folder.spark
    return (
        spark.read.schema(schema).parquet(folder / name)
        if folder.has(name)
        else create_empty_df(spark, schema)
    )


def _read_partitions(folder: Folder, schema: StructType, names: list[str]) -> DataFrame:
    """Read the named partitions by path. With a filter, Spark would first list the files in every partition."""
    reader = folder.spark.read.schema(schema).option("basePath", folder.path)
    return (
        reader.parquet(*(folder / name for name in names))
        if names
        else create_empty_df(folder.spark, schema)
    )


def validate_name(name: str) -> str:
    """Return the batch or version name, raising ValueError if it is unsafe to use in a path."""
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"{name!r} may hold only letters, digits, dots, dashes and underscores"
        )
    return name

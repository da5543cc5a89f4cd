"""Atomic directory writes on Hadoop-compatible file systems.

Like Structured Streaming checkpoints, these require a file system with atomic rename.
"""

import uuid
from collections.abc import Mapping
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A directory path with the file system operations used by the table classes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._write_options = write_options or {}
        self._files = self._hadoop_path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._added: list[str] = []

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create the directory, or the named subdirectory, if it does not exist."""
        if not self.has(name):
            self._files.mkdirs(self._hadoop_path(name))
            self._added += [name] if name else []

    def has(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._hadoop_path(name))

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, in ascending order."""
        statuses = self._files.globStatus(self._hadoop_path(f"{prefix}*"))
        return sorted(status.getPath().getName() for status in statuses or [])

    def paths(self, prefix: str) -> list[str]:
        """List the ``subdirectory/entry`` paths that match a two-level glob prefix, in ascending order."""
        statuses = self._files.globStatus(self._hadoop_path(f"{prefix}*"))
        return sorted(
            "/".join(status.getPath().toString().split("/")[-2:])
            for status in statuses or []
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._hadoop_path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small text file."""
        staging_name = _new_staging_name()
        with closing(
            self._files.create(self._hadoop_path(staging_name), False)
        ) as stream:
            stream.write(text.encode())
        self.reveal(staging_name, name)

    def add(self, name: str, df: DataFrame) -> None:
        """Atomically write ``df`` as Parquet to the named subdirectory."""
        self.reveal(self.draft(df), name)

    def draft(
        self, df: DataFrame, *partition_by: str, file_format: str = "parquet"
    ) -> str:
        """Write ``df`` to a new staging directory that Spark readers ignore, and return its name."""
        staging_name = _new_staging_name()
        df.write.save(
            self / staging_name,
            file_format,
            partitionBy=list(partition_by) or None,
            **self._write_options,
        )
        return staging_name

    def reveal(self, staging_name: str, name: str) -> None:
        """Commit staged output, or one partition of it, by renaming it to its final name."""
        if self.has(name) or not self._files.rename(
            self._hadoop_path(staging_name), self._hadoop_path(name)
        ):
            raise FileExistsError(f"{self / name} was written by someone else")
        self._added.append(name)

    def retire_own(self, keep: int) -> None:
        """Delete all but the latest ``keep`` entries created by this instance."""
        while len(self._added) > keep:
            self.remove_own(self._added[0])

    def remove_own(self, name: str) -> None:
        """Delete the entry only if this instance created it or its parent directory."""
        if name in self._added or name.partition("/")[0] in self._added:
            self._files.delete(self._hadoop_path(name), True)
            self._added = [entry for entry in self._added if entry != name]

    def _hadoop_path(self, name: str = "") -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self / name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(
        spark.range(0).withColumns(dict.fromkeys(schema.names, F.lit(None))), schema
    ).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema.toNullable())
    )


def _new_staging_name() -> str:
    return f"_draft-{uuid.uuid4().hex}"

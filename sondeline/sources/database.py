"""JDBC tables for readings and window aggregates, with exactly-once writes.

All statements use standard SQL supported by both PostgreSQL and Derby.
"""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from sondeline import schemas
from sondeline.functions.numeric import finite_columns
from sondeline.functions.status import STATUSES
from sondeline.functions.times import to_utc
from sondeline.session import cached
from sondeline.sources.folders import conform_to_schema
from sondeline.sources.tables import IncrementalRead

SETTINGS_PREFIX = "spark.sondeline.jdbc."
PASSWORD_ENV_VAR = "SONDELINE_JDBC_PASSWORD"

_SQL_TYPES = {
    "timestamp": "TIMESTAMP",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
}
_JDBC_BATCH_SIZE = 5_000
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds connection properties such as ``user``, ``password`` and ``driver``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database that ``spark.sondeline.jdbc.url`` names, if any.

        ``user``, ``driver`` and ``connections`` are settings with the same prefix. The password comes
        from the environment, so that it stays out of command lines.
        """
        url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
        properties = {
            name: spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("user", "driver")
        }
        properties["password"] = os.environ.get(PASSWORD_ENV_VAR)
        connections = int(
            spark.conf.get(f"{SETTINGS_PREFIX}connections", str(cls.connections))
        )
        return (
            cls(spark, url, {k: v for k, v in properties.items() if v}, connections)
            if url
            else None
        )

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def first_row(self, query: str) -> list[str | None]:
        """Return the single result row of an aggregate query, with values as strings."""
        with closing(self._connect()) as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def count(self, source: str) -> int:
        """Count the rows in ``source``, a table name optionally followed by a WHERE clause."""
        return int(self.first_row(f"SELECT COUNT(*) FROM {source}")[0])

    def has_table(self, name: str) -> bool:
        """Return whether a table with this unquoted name exists in the current schema."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(
                None, connection.getSchema(), normalized_name, None
            ).next()

    def text_type(self, column: str, width: int) -> str:
        """Return the SQL type for a text column of up to ``width`` code points."""
        return f"VARCHAR({width})"

    def options(self, table: str, **extra_options: Any) -> dict[str, Any]:
        """Build the options for Spark's JDBC reader and writer."""
        return {"url": self.url, "dbtable": table, **self.properties, **extra_options}

    def _connect(self) -> JavaObject:
        # Spark's DriverRegistry also finds JDBC drivers added with --jars or --packages.
        jvm = self.spark._jvm
        if "driver" in self.properties:
            registry = getattr(
                jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
            )
            registry.register(self.properties["driver"])
        properties = getattr(jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )


class _InProcessDatabase(Database):
    """An embedded Derby database. Derby measures text in UTF-16 units, so a UDF checks widths in code points."""

    CODE_POINTS = """
        CREATE FUNCTION code_points(content VARCHAR(32672)) RETURNS INTEGER
        LANGUAGE JAVA PARAMETER STYLE JAVA DETERMINISTIC NO SQL RETURNS NULL ON NULL INPUT
        EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'
    """

    def text_type(self, column: str, width: int) -> str:
        return f'VARCHAR({2 * width}) CHECK (code_points("{column}") <= {width})'


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit.

    It opens no port and is visible only to this process, so executors in other processes cannot use it.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"executors cannot reach an in-process database; set {SETTINGS_PREFIX}url"
        )
    system = getattr(spark._jvm, "java.lang.System")
    system.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:sondeline_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute(_InProcessDatabase.CODE_POINTS)
    try:
        yield _InProcessDatabase(spark, url, connections=4)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{url};drop=true").execute()


class DatabaseTable:
    """A relational table that appends each named batch exactly once.

    Spark commits each partition of a JDBC write separately, so a lost executor or a replayed batch
    would create duplicates. Each batch is therefore loaded into a staging table and its row count verified.
    A single transaction then copies it to the target table and records the batch name in a ledger table.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        time: str,
        split_by: str,
        **column_ddl: str,
    ):
        """Define a table indexed on ``time``, with parallel reads range-partitioned on ``split_by``.

        ``column_ddl`` provides the SQL definitions of text columns and database-generated columns.
        """
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.database = database
        self.name = name
        self.schema = schema
        self.time = time
        self._split_by = split_by
        self._definitions = column_ddl
        self._ledger = f"{name}_batches"
        self._written = StructType(
            [f for f in schema if "GENERATED" not in column_ddl.get(f.name, "")]
        )

    def create(self) -> None:
        """Create the table and its batch ledger if they do not exist."""
        columns = ", ".join(
            f'"{f.name}" {self._definitions.get(f.name) or _SQL_TYPES[f.dataType.simpleString()]}'
            for f in self.schema
        )
        if not self.database.has_table(self.name):
            self.database.execute(
                f"CREATE TABLE {self.name} ({columns})",
                f'CREATE INDEX {self.name}_by_time ON {self.name} ("{self.time}")',
            )
        if not self.database.has_table(self._ledger):
            self.database.execute(
                f"CREATE TABLE {self._ledger} (batch VARCHAR(200) PRIMARY KEY)"
            )

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return (
            self.database.count(
                f"{self._ledger} WHERE batch = {_quote_sql_literal(batch)}"
            )
            > 0
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the batch unless it is already committed. NaN and infinite values are written as null."""
        if self.has(batch):
            return
        columns = ", ".join(f'"{name}"' for name in self._written.names)
        with cached(self._storable(df)) as sanitized_df, self._loaded(
            sanitized_df
        ) as staging_table:
            self.database.execute(
                f"INSERT INTO {self._ledger} VALUES ({_quote_sql_literal(batch)})",
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
            )

    def clear(self) -> None:
        """Empty the table and its batch ledger in one transaction, so any batch can be written again."""
        self.database.execute(f"DELETE FROM {self.name}", f"DELETE FROM {self._ledger}")

    def added_since(self, bookmark: tuple | None) -> IncrementalRead:
        """Read the rows added since the bookmark. Requires a database-generated ``id`` column."""
        min_id, max_id = self.database.first_row(
            f'SELECT MIN("id"), MAX("id") FROM {self.name}'
        )
        if bookmark is None or min_id is None or min_id != bookmark[0]:
            return IncrementalRead(self.read(), True, (min_id, max_id))
        new_df = self._read(
            balanced_over=f'{self.name} WHERE "id" > {bookmark[1]}'
        ).filter(F.col("id") > bookmark[1])
        return IncrementalRead(new_df, False, (min_id, max_id))

    def read(self) -> DataFrame:
        """Read the table over parallel connections, with predicate pushdown and column pruning."""
        return self._read(balanced_over=self.name)

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows at or after ``start_time`` using the time index, balancing them across connections."""
        start_time = to_utc(start_time)
        bounds_source = f"""{self.name} WHERE "{self.time}" >= {{ts '{start_time:%Y-%m-%d %H:%M:%S}'}}"""
        return self._read(balanced_over=bounds_source).filter(
            F.col(self.time) >= start_time
        )

    def _read(self, balanced_over: str) -> DataFrame:
        split_col = f'"{self._split_by}"'
        lower, upper = self.database.first_row(
            f"SELECT MIN({split_col}), MAX({split_col}) FROM {balanced_over}"
        )
        options = self.database.options(self.name, fetchsize=_JDBC_BATCH_SIZE)
        if lower is not None:
            bounds = {
                "lowerBound": lower,
                "upperBound": upper,
                "numPartitions": self.database.connections,
            }
            options |= {"partitionColumn": self._split_by, **bounds}
        return conform_to_schema(
            self.database.spark.read.format("jdbc").load(**options), self.schema
        )

    def _storable(self, df: DataFrame) -> DataFrame:
        """Replace values that databases reject: non-finite numbers and NUL characters in strings."""
        double_cols = [
            f.name for f in self._written if isinstance(f.dataType, DoubleType)
        ]
        string_cols = [
            f.name for f in self._written if isinstance(f.dataType, StringType)
        ]
        sanitized_strings = {
            name: F.translate(name, "\0", "\N{REPLACEMENT CHARACTER}")
            for name in string_cols
        }
        return conform_to_schema(df, self._written).withColumns(
            finite_columns(*double_cols) | sanitized_strings
        )

    @contextmanager
    def _loaded(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table, verify the row count and yield the table name. Drop it on exit."""
        expected_count = df.count()
        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        options = self.database.options(
            staging_table,
            batchsize=_JDBC_BATCH_SIZE,
            numPartitions=self.database.connections,
        )
        try:
            for _ in range(_MAX_LOAD_ATTEMPTS):
                df.write.format("jdbc").mode("overwrite").save(**options)
                if self.database.count(staging_table) == expected_count:
                    yield staging_table
                    return
            raise RuntimeError(
                f"retried tasks kept repeating rows while loading {self.name}"
            )
        finally:
            if self.database.has_table(staging_table):
                self.database.execute(f"DROP TABLE {staging_table}")


def readings_table(database: Database, name: str = "sensor_data") -> DatabaseTable:
    """Return the readings table, which generates ids and enforces text widths and valid statuses."""
    allowed_statuses = ", ".join(map(_quote_sql_literal, STATUSES))
    return DatabaseTable(
        database,
        name,
        schemas.STORED_READING,
        time="timestamp",
        split_by="id",
        id="BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY",
        device_type=database.text_type("device_type", schemas.DEVICE_TYPE_WIDTH),
        status=f'VARCHAR({schemas.STATUS_WIDTH}) CHECK ("status" IN ({allowed_statuses}))',
    )


def windows_table(database: Database, name: str = "sensor_data_agg") -> DatabaseTable:
    """Return the window aggregates table, which has no primary key and stores counts as 32-bit integers."""
    return DatabaseTable(
        database, name, schemas.STORED_WINDOW, time="window_end", split_by="sensor_id"
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"

"""JSON message topics backed by Kafka, a directory or newline-delimited text files."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.times import to_utc
from sondeline.sources.folders import Folder, conform_to_schema

_DELIVERY_PREFIX = "delivery-"

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33

# Tasks read whole row groups, so small row groups let even a small delivery be parsed on all cores.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(2 << 20)}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` to limit batch size,
    ``minPartitions`` to split a hot partition, or ``kafka.*`` security settings.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, starting_offsets: str = "latest", bookmark: str | None = None
    ) -> DataFrame:
        """Stream the messages. ``bookmark`` is unused because Spark checkpoints the starting offsets."""
        reader = self.spark.readStream.format("kafka")
        return from_kafka(
            reader.load(
                **self._settings(subscribe=self.name, startingOffsets=starting_offsets)
            )
        )

    def read(
        self, starting_offsets: str = "earliest", ending_offsets: str = "latest"
    ) -> DataFrame:
        """Read the messages in the given offset range."""
        settings = self._settings(
            subscribe=self.name,
            startingOffsets=starting_offsets,
            endingOffsets=ending_offsets,
        )
        return from_kafka(self.spark.read.format("kafka").load(**settings))

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's ``value`` without a key, so a high-volume sensor does not cause partition skew."""
        payloads_df.select("value").write.format("kafka").save(
            **self._settings(topic=self.name)
        )

    def _settings(self, **settings: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **settings, **self.options}


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the message schema."""
    column_mapping = {
        "partition": "topic_partition",
        "offset": "topic_offset",
        "timestamp": "broker_time",
    }
    return conform_to_schema(
        kafka_df.withColumnsRenamed(column_mapping), schemas.MESSAGE
    )


class FolderTopic:
    """A directory-backed topic for replays and deployments without a broker.

    Messages are written in numbered deliveries. Each is committed atomically, so it never spans micro-batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path, _SMALL_ROW_GROUPS)
        self._folder.create()

    def stream(self, after: int = 0) -> DataFrame:
        """Stream the messages from deliveries numbered higher than ``after``."""
        messages_df = self.spark.readStream.schema(schemas.MESSAGE).parquet(
            self._folder.path, recursiveFileLookup=True
        )
        if not after:
            return messages_df
        delivery_number = F.regexp_extract(
            "_metadata.file_path", rf"/{_DELIVERY_PREFIX}(\d+)/[^/]+$", 1
        )
        return messages_df.filter(delivery_number.cast("long") > after)

    def subscribe(self, starting_offsets: str, bookmark: str) -> DataFrame:
        """Stream from the earliest or latest position, which the first call saves in the ``bookmark`` directory."""
        bookmark_folder = Folder(self.spark, bookmark)
        if not bookmark_folder.names("after="):
            bookmark_folder.create(
                f"after={self._last_delivery() if starting_offsets == 'latest' else 0}"
            )
        return self.stream(
            after=int(bookmark_folder.names("after=")[0].removeprefix("after="))
        )

    def read(self) -> DataFrame:
        """Read all messages delivered so far."""
        return self.spark.read.schema(schemas.MESSAGE).parquet(
            self._folder.path, recursiveFileLookup=True
        )

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's ``value`` as a new message, with an offset higher than all existing ones."""
        metadata_cols = {
            "topic_partition": F.spark_partition_id(),
            "topic_offset": F.monotonically_increasing_id() % (1 << _ROW_BITS)
            + self._next_offset(),
            "broker_time": F.current_timestamp(),
        }
        self.deliver(payloads_df.withColumns(metadata_cols))

    def deliver(self, messages_df: DataFrame) -> None:
        """Deliver messages that already have a partition, offset and broker timestamp."""
        self._folder.add(
            self._next_delivery(), conform_to_schema(messages_df, schemas.MESSAGE)
        )

    def deliver_in_parts(
        self, df: DataFrame, start_times: Sequence[datetime]
    ) -> Iterator[None]:
        """Replay stored messages in broker timestamp order, delivering one part per iteration.

        A new part begins at each timestamp in ``start_times``. All parts are staged in a single pass.
        """
        part = sum(
            (
                (F.col("broker_time") >= to_utc(start)).cast("int")
                for start in start_times
            ),
            F.lit(0),
        )
        staging_name = self._folder.draft(
            conform_to_schema(df, schemas.MESSAGE).withColumn("part", part), "part"
        )
        for part_index in range(len(start_times) + 1):
            if self._folder.has(f"{staging_name}/part={part_index}"):
                self._folder.reveal(
                    f"{staging_name}/part={part_index}", self._next_delivery()
                )
            yield

    def _next_offset(self) -> int:
        if self._last_delivery() == 0:
            return 0
        return self.read().agg(F.max("topic_offset") + 1).first()[0] or 0

    def _next_delivery(self) -> str:
        return f"{_DELIVERY_PREFIX}{self._last_delivery() + 1}"

    def _last_delivery(self) -> int:
        return max(
            (
                int(name.removeprefix(_DELIVERY_PREFIX))
                for name in self._folder.names(_DELIVERY_PREFIX)
            ),
            default=0,
        )


class LineArchive:
    """An archive of newline-delimited payloads, organized into named exports that are written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._folder.create()

    def has(self, export_name: str) -> bool:
        """Return whether the named export has been committed."""
        return self._folder.has(export_name)

    def add(self, messages_df: DataFrame, export_name: str) -> None:
        """Archive the non-null payloads, replacing embedded line breaks with spaces."""
        line = F.col("value").cast("string")
        for line_break in "\r\n":
            # Unlike the regex functions, replace preserves invalid UTF-8 bytes.
            line = F.replace(line, F.lit(line_break), F.lit(" "))
        lines_df = messages_df.dropna(subset="value").select(line)
        self._folder.reveal(
            self._folder.draft(lines_df, file_format="text"), export_name
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the archived lines as binary payloads in the ``value`` column."""
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        lines_df = self._folder.spark.readStream.options(**options).text(
            self._folder.path, recursiveFileLookup=True
        )
        return lines_df.select(F.col("value").cast("binary"))

"""Jobs that publish, decode and ingest messages, and fault-injection jobs that test ingestion recovery."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sondeline import schemas
from sondeline.functions.times import HOUR, floor_time, to_utc
from sondeline.maintenance.once import MessageLedger
from sondeline.operators import codec, consistency, quality, trends
from sondeline.plans.moments import INTERRUPTION
from sondeline.session import materialize, new_run_dir
from sondeline.sources.dataset import read_messages, read_samples, stream_messages
from sondeline.sources.timetable import TimeTable
from sondeline.sources.topic import FolderTopic, LineArchive
from sondeline.streaming import derived, ingest
from sondeline.streaming.control import StreamSettings
from sondeline.streaming.deliveries import (
    DEFAULT_BATCHES,
    compute_arrival_boundaries,
    replay_messages,
)
from sondeline.streaming.drills import CrashingSettings


def publish_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the device samples, publish each as a JSON message, and return the published fields.

    This is the producer side of the pipeline. Non-finite numbers are replaced, humidity is rounded to two decimals,
    and a battery below 5% sets the status to malfunction. Messages are written to a topic directory and read back.
    """
    topic = _publish_samples(spark, data_dir, output or new_run_dir(spark))
    return codec.parse_messages(topic.read()).select(*codec.FIELDS)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message into a typed reading with its topic partition and offset.

    This is the batch equivalent of the streams' first step. Unparseable fields become null and an unknown
    status defaults to normal, so malformed messages cannot fail the job.
    """
    return codec.decode(read_messages(spark, data_dir)).select(
        schemas.INGESTED_READING.names
    )


def ingest_readings_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream messages into a readings table, quarantining those that violate its schema, and return the table.

    Every message is stored exactly once with its topic partition and offset, even if it is late or malformed.
    A message is quarantined only if its device type exceeds the table's length limit.
    """
    tables, settings = _configure_ingest_service(spark, output or new_run_dir(spark))
    messages = stream_messages(spark, data_dir)
    ingest.start_readings(
        messages, tables.readings, tables.quarantine, settings
    ).awaitTermination()
    return tables.readings.read()


def ingest_windows_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the message stream into one-minute windows per sensor and return the finalized windows.

    A window is finalized once the maximum event time is two minutes past its end. It is then written with its
    four means and two alert counts, and is never updated. Open windows remain in the checkpointed state.
    """
    tables, settings = _configure_ingest_service(spark, output or new_run_dir(spark))
    ingest.start_windows(
        stream_messages(spark, data_dir), tables.windows, settings
    ).awaitTermination()
    return tables.windows.read()


def run_ingest_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the readings and windows streams together and return per-sensor counts for both tables.

    Each stream has its own checkpoint, and a failure in one stops the other. The counts differ between the
    tables because of null timestamps, windows that are still open, and quarantined messages.
    """
    tables, settings = _configure_ingest_service(spark, output or new_run_dir(spark))
    ingest.run_service(stream_messages(spark, data_dir), tables, settings)
    return consistency.count_rows_and_alerts(
        tables.readings.read(), tables.windows.read()
    )


def follow_live_topic(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Consume a topic from its latest offsets while replaying messages into it, and return counts for both tables.

    This job uses a file-based topic. ``python -m sondeline ingest`` runs the same service on a Kafka topic.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    tables = ingest.parquet_tables(spark, output)
    settings = StreamSettings(f"{output}/checkpoint", every=timedelta(0))
    messages = topic.subscribe("latest", bookmark=f"{output}/bookmark")
    with ingest.ingesting(messages, tables, settings) as queries:
        replay_messages(read_messages(spark, data_dir), batches, topic, queries)
    return consistency.count_rows_and_alerts(
        tables.readings.read(), tables.windows.read()
    )


def resume_readings_stream(
    spark: SparkSession,
    data_dir: str,
    interruption: datetime = INTERRUPTION,
    output: str | None = None,
) -> DataFrame:
    """Crash the readings stream between writing and committing a batch, restart it, and return its table.

    This demonstrates exactly-once output at the worst-case failure point. The restarted query replays the
    batch that was already written, and the final table still matches that of an uninterrupted run.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    tables, settings = _configure_ingest_service(spark, output)
    deliveries = topic.deliver_in_parts(read_messages(spark, data_dir), [interruption])
    crash_settings = CrashingSettings(settings.checkpoint)
    next(deliveries)
    crash_settings.await_crash(
        ingest.start_readings(
            topic.stream(), tables.readings, tables.quarantine, crash_settings
        )
    )
    next(deliveries)
    ingest.start_readings(
        topic.stream(), tables.readings, tables.quarantine, settings
    ).awaitTermination()
    return tables.readings.read()


def resume_windows_stream(
    spark: SparkSession,
    data_dir: str,
    interruption: datetime = INTERRUPTION,
    output: str | None = None,
) -> DataFrame:
    """Restart the windows stream while windows are open, and return each window with the run that wrote it.

    This demonstrates that open windows are restored from the checkpoint, and that late readings for a
    finalized window are dropped instead of producing a duplicate window.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    tables, settings = _configure_ingest_service(spark, output)
    run_outputs, bookmark = [], None
    for run_number, _ in enumerate(
        topic.deliver_in_parts(read_messages(spark, data_dir), [interruption]), 1
    ):
        ingest.start_windows(
            topic.stream(), tables.windows, settings
        ).awaitTermination()
        new_windows, _, bookmark = tables.windows.added_since(bookmark)
        run_outputs.append(new_windows.withColumn("written_in_run", F.lit(run_number)))
    return reduce(DataFrame.union, run_outputs)


def reset_service_tables(
    spark: SparkSession,
    data_dir: str,
    interruption: datetime = INTERRUPTION,
    output: str | None = None,
) -> DataFrame:
    """Populate the service's tables, reinitialize them, resume the service, and return counts for each stage.

    Initialization truncates the readings table but keeps the windows and both checkpoints, so the service
    resumes where it stopped. ``python -m sondeline init`` runs the same initialization on its own.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    tables, settings = _configure_ingest_service(spark, output)
    deliveries = topic.deliver_in_parts(read_messages(spark, data_dir), [interruption])

    def ingest_next_batch() -> None:
        next(deliveries)
        ingest.run_service(topic.stream(), tables, settings)

    stage_counts = []
    for stage, run_stage in (
        ("filled", ingest_next_batch),
        ("reset", lambda: ingest.set_up(tables)),
        ("resumed", ingest_next_batch),
    ):
        run_stage()
        counts = consistency.count_rows_and_alerts(
            tables.readings.read(), tables.windows.read()
        )
        output_cols = (
            "sensor_id",
            "readings",
            "windows",
            "window_warnings",
            "window_malfunctions",
        )
        stage_counts.append(
            materialize(counts.select(F.lit(stage).alias("stage"), *output_cols))
        )
    return reduce(DataFrame.union, stage_counts)


def compact_stream_files(
    spark: SparkSession,
    data_dir: str,
    interruption: datetime = INTERRUPTION,
    batches: int = DEFAULT_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Compact the readings table before and after crash recovery, and summarize it by hour and sensor.

    Compaction merges the stream's small files into a few per hourly partition, so a trailing-range query reads
    only the matching partitions. The batch replayed after compaction is stored exactly once. ``action`` shows
    whether the second compaction left a partition unchanged, merged new rows into it, or added it.
    """
    output = output or new_run_dir(spark)
    topic = FolderTopic(spark, f"{output}/topic")
    tables, settings = _configure_ingest_service(spark, output)
    readings = tables.readings
    crash_settings = CrashingSettings(settings.checkpoint)
    messages = read_messages(spark, data_dir)
    batch_boundaries = compute_arrival_boundaries(
        messages.filter(F.col("broker_time") < to_utc(interruption)), batches
    )
    deliveries = topic.deliver_in_parts(messages, [*batch_boundaries, interruption])

    def ingest_next_batch(stream_settings: StreamSettings) -> StreamingQuery:
        next(deliveries)
        return ingest.start_readings(
            topic.stream(), readings, tables.quarantine, stream_settings
        )

    for _ in batch_boundaries:
        ingest_next_batch(settings).awaitTermination()
    crash_settings.await_crash(ingest_next_batch(crash_settings))
    readings.compact()
    previous_layout = readings.layout()
    ingest_next_batch(settings).awaitTermination()
    readings.compact()

    unchanged_hours = [
        hour
        for hour, directories in readings.layout().items()
        if previous_layout.get(hour) == directories
    ]
    hour = readings.period_of()
    action = (
        F.when(hour.isin(unchanged_hours), "kept")
        .when(hour.isin(list(previous_layout)), "merged")
        .otherwise("added")
    )
    return (
        readings.read()
        .groupBy(
            floor_time("timestamp", HOUR).alias("hour_start"),
            "sensor_id",
            action.alias("action"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct(*schemas.TOPIC_POSITION.names).alias("positions"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .select(
            "hour_start",
            "sensor_id",
            "readings",
            "positions",
            "first_at",
            "last_at",
            "action",
        )
    )


def replay_payload_files(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Archive messages as line-delimited files and backfill the timestamped readings from the archive.

    Devices omit fractional seconds when they are zero. The live streams cannot parse these timestamps, but
    this backfill recovers them. Subsequent runs with the same ``output`` archive only new messages.
    """
    output = output or new_run_dir(spark)
    archive = LineArchive(spark, f"{output}/lines")
    MessageLedger(spark, f"{output}/exported").take(
        read_messages(spark, data_dir), archive.add, archive.has
    )
    readings = derived.parse_archived_readings(archive.stream(files_per_batch))
    table = TimeTable(spark, f"{output}/readings", schemas.READING)
    StreamSettings(f"{output}/checkpoint").start_appending(
        readings, table
    ).awaitTermination()
    return table.read()


def samples_to_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline: publish the samples, ingest them, and return each sensor's trend statistics.

    Each stage reads the previous stage's output, so this serves as an end-to-end check of a deployment.
    """
    output = output or new_run_dir(spark)
    tables, settings = _configure_ingest_service(spark, output)
    ingest.run_service(
        _publish_samples(spark, data_dir, output).stream(), tables, settings
    )
    return trends.with_warning_share(
        trends.compute_sensor_statistics(tables.windows.read())
    )


def _publish_samples(spark: SparkSession, data_dir: str, output: str) -> FolderTopic:
    topic = FolderTopic(spark, f"{output}/topic")
    topic.publish(codec.encode(quality.clean_samples(read_samples(spark, data_dir))))
    return topic


def _configure_ingest_service(
    spark: SparkSession, output: str
) -> tuple[ingest.IngestTables[TimeTable], StreamSettings]:
    return ingest.parquet_tables(spark, output), StreamSettings(f"{output}/checkpoint")

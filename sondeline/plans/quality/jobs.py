"""Data quality jobs that audit messages, samples and readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.times import SECOND
from sondeline.maintenance import loading
from sondeline.maintenance.once import content_name
from sondeline.maintenance.quarantine import MessageTables
from sondeline.operators import quality, traffic
from sondeline.session import new_run_dir
from sondeline.sources.dataset import read_messages, read_readings, read_samples
from sondeline.sources.tables import BatchTable
from sondeline.streaming.ingest import LATENESS


def quarantine_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid messages as readings, quarantine the rest, and return the rejected messages with reasons.

    Regular ingestion stores even malformed messages as normal readings. This stricter load rejects them and
    retains their raw bytes for inspection or reprocessing. Later runs with the same ``output`` only add
    messages that have not been loaded yet.
    """
    tables = MessageTables(spark, output or new_run_dir(spark))
    tables.load(read_messages(spark, data_dir))
    payload_size = F.octet_length("value").cast("long").alias("value_bytes")
    return tables.quarantine.read().select(
        *schemas.TOPIC_POSITION.names, "reason", "sensor_id", payload_size
    )


def recover_quarantined_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess quarantined messages and return the outcome for each.

    Many are rejected only for formatting: a timestamp with a time zone or without fractional seconds, a quoted
    sensor id, or an uppercase status. These move to the readings table; the rest stay quarantined with their
    raw bytes.
    """
    tables = MessageTables(spark, output or new_run_dir(spark))
    tables.load(read_messages(spark, data_dir))
    tables.recover()
    return tables.outcomes()


def validate_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate samples against the readings table's constraints and count violations per sensor.

    A single constraint violation fails an entire database write, so invalid rows are quarantined before loading.
    The counts identify devices that need attention. Each run appends its samples to the tables in ``output``,
    unless an identical batch has already been loaded.
    """
    output = output or new_run_dir(spark)
    samples = read_samples(spark, data_dir)
    readings = BatchTable(spark, f"{output}/readings", schemas.READING)
    quarantine = BatchTable(spark, f"{output}/quarantine", loading.REJECTED_SAMPLE)
    loading.load_samples(samples, readings, quarantine, content_name(samples))
    return quality.count_violations_by_sensor(samples)


def status_rewrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw status, its stored value, and whether the rewrite suppresses an alert.

    Ingestion stores every unknown status as normal, so a device that sends ``Warning`` instead of ``warning``
    never raises an alert.
    """
    return quality.audit_status_rewrites(read_messages(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and range of each measure by device type.

    Use this to find device types that lack a probe or send non-finite values before relying on their means.
    """
    return quality.profile_measures(read_readings(spark, data_dir))


def late_readings_audit(
    spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS
) -> DataFrame:
    """Count the readings per sensor that the windowed stream's watermark may drop.

    The stream drops late readings silently, so this audit uses arrival times to estimate which sensors are
    affected.
    """
    return traffic.compute_lateness_by_sensor(read_messages(spark, data_dir), lateness)


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and delivery latency per topic partition and minute.

    A partition whose volume or median latency deviates from the others is the first sign of a stalled broker
    or producer.
    """
    return traffic.compute_throughput(read_messages(spark, data_dir))


def approx_flooding_sensors(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find heavy hitters: sensors that send at least the given share of the topic's messages.

    One device that sends far too often dominates ingestion cost and skews every fleet-wide mean.
    """
    return traffic.find_flooding_sensors(read_messages(spark, data_dir), share)


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many readings the windowed stream may drop for each of several watermark delays.

    Use this to tune the watermark: a longer delay drops fewer readings but adds latency to every window.
    """
    return traffic.estimate_loss_by_lateness(read_messages(spark, data_dir))


def sensor_clock_offsets(
    spark: SparkSession, data_dir: str, tolerance: timedelta = 10 * SECOND
) -> DataFrame:
    """Estimate each sensor's clock offset from the broker.

    A fast clock advances the watermark and closes all sensors' windows early. A slow clock makes that sensor's
    readings late.
    """
    return traffic.estimate_clock_offsets(read_messages(spark, data_dir), tolerance)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON payload field's frequency, when it was first seen, and whether it is in the schema.

    Decoding ignores unknown fields, so firmware that adds or renames a field would otherwise go unnoticed.
    """
    return quality.profile_json_fields(read_messages(spark, data_dir))

"""Sample cleaning, validation rules for messages and readings, and data quality reports."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import clamp, finite_or_null, finite_columns, is_finite
from sondeline.functions.status import (
    LOW_BATTERY_THRESHOLD,
    MALFUNCTION,
    NORMAL,
    STATUSES,
    WARNING,
    has_status,
    normalize_status,
    derive_status_from_battery,
)
from sondeline.operators import codec

LONG_DEVICE_TYPE = "long_device_type"


def clean_samples(
    samples: DataFrame, low_battery_threshold: float = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Clean device samples for publishing, preserving nulls.

    Replace non-finite numbers with null, round humidity to two decimals (half-even), clamp negative battery
    levels to 0, and set the status to malfunction when the battery is low.
    """
    return (
        samples.withColumns(finite_columns(*schemas.MEASURES, *schemas.LOCATION))
        .withColumns(
            {
                "humidity": F.bround("humidity", 2),
                "battery_level": clamp("battery_level", low=0.0),
            }
        )
        .withColumn("status", derive_status_from_battery(low_battery_threshold))
    )


def is_device_type_too_long() -> Column:
    """Check whether ``device_type`` exceeds its column width in the readings table. The result is never null."""
    return F.coalesce(
        F.char_length("device_type") > schemas.DEVICE_TYPE_WIDTH, F.lit(False)
    )


def constraint_violation_conditions() -> dict[str, Column]:
    """Map each readings table constraint to its violation condition. Nulls pass, as in a SQL CHECK constraint."""
    return {
        "unknown_status": ~has_status(*STATUSES),
        "long_status": F.char_length("status") > schemas.STATUS_WIDTH,
        LONG_DEVICE_TYPE: is_device_type_too_long(),
    }


def with_constraint_violations(readings: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the table constraints that each reading violates."""
    violations = (
        F.when(condition, name)
        for name, condition in constraint_violation_conditions().items()
    )
    return readings.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def count_violations_by_sensor(readings: DataFrame) -> DataFrame:
    """Count violations of each table constraint per sensor, along with rejected and accepted rows."""
    violations = F.col("broken_rules")
    return (
        with_constraint_violations(readings)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("samples"),
            *(
                F.count_if(F.array_contains(violations, name)).alias(name)
                for name in constraint_violation_conditions()
            ),
            F.count_if(F.size(violations) > 0).alias("rejected"),
            F.count_if(F.size(violations) == 0).alias("accepted"),
        )
    )


def validate_messages(messages: DataFrame, strict_status: bool = True) -> DataFrame:
    """Add each message's decoded fields and its first rejection ``reason``, which is null for valid messages.

    If ``strict_status`` is false, an unknown status is decoded as normal instead of being rejected.
    """
    return _validate_parsed_messages(codec.parse_messages(messages), strict_status)


def validate_messages_leniently(messages: DataFrame) -> DataFrame:
    """Validate messages like :func:`validate_messages`, but tolerate harmless formatting differences.

    Timestamps may omit fractional seconds, use a space in place of the T, or include a zone. Sensor ids may be
    quoted. Statuses are trimmed and lowercased.
    """
    quoted_id = F.when(
        F.col("member_text").rlike(r"\A[0-9]{1,18}\z"),
        F.col("member_text").try_cast("long"),
    )
    normalized = {
        "sensor_id": F.coalesce("sensor_id", quoted_id),
        "status": F.translate(
            F.trim("status"), string.ascii_uppercase, string.ascii_lowercase
        ),
    }
    parsed = (
        codec.parse_messages(codec.with_member_text(messages, "sensor_id"))
        .withColumns(normalized)
        .drop("member_text")
    )
    return _validate_parsed_messages(parsed, strict_status=True, any_notation=True)


def _validate_parsed_messages(
    parsed: DataFrame, strict_status: bool, any_notation: bool = False
) -> DataFrame:
    parsed = parsed.withColumn("_unknown_status", ~has_status(*STATUSES))
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.isnull("timestamp"), "bad_timestamp")
        .when(F.isnull("sensor_id"), "bad_sensor")
        .when(F.col("_unknown_status") & strict_status, "unknown_status")
        .when(is_device_type_too_long(), LONG_DEVICE_TYPE)
    )
    decoded = codec.normalize_fields(parsed, any_notation=any_notation)
    return decoded.withColumn("reason", reason).drop("readable", "_unknown_status")


def audit_status_rewrites(messages: DataFrame) -> DataFrame:
    """Report the stored value for each raw status, and whether normalizing it to normal masks an alert."""
    raw_status = F.col("sent_status")
    indicates_alert = raw_status.rlike(rf"(?i)\A *({WARNING}|{MALFUNCTION}) *\z")
    return (
        codec.parse_messages(messages, ["sensor_id", "status"])
        .groupBy(F.col("status").alias("sent_status"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
        .select(
            raw_status,
            normalize_status(raw_status).alias("stored_status"),
            F.coalesce(
                (normalize_status(raw_status) == NORMAL) & indicates_alert, F.lit(False)
            ).alias("hides_alert"),
            "messages",
            "sensors",
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level JSON key: whether it is ``declared``, its message count, and when it was first and last seen."""
    return (
        codec.with_member_names(messages)
        .select("broker_time", F.explode("members").alias("member"))
        .groupBy("member")
        .agg(
            F.col("member").isin(*codec.FIELDS).alias("declared"),
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen_at"),
            F.max("broker_time").alias("last_seen_at"),
        )
    )


def find_low_battery_changes(
    readings: DataFrame, low_battery_threshold: float = LOW_BATTERY_THRESHOLD
) -> DataFrame:
    """Find stored readings whose status the low-battery rule would change, with the old and new status."""
    reclassified = readings.select(
        "id",
        "timestamp",
        "sensor_id",
        "battery_level",
        F.col("status").alias("old_status"),
        derive_status_from_battery(low_battery_threshold).alias("new_status"),
    )
    return reclassified.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))


def profile_measures(readings: DataFrame) -> DataFrame:
    """Profile each measure by device type: null and non-finite counts, plus summary statistics of the finite values."""

    def profile_measure(measure: str) -> Column:
        value = finite_or_null(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("readings"),
            F.count_if(F.isnull(measure)).alias("null_values"),
            F.count_if(~is_finite(measure)).alias("non_finite_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
        )

    profiles = readings.groupBy("device_type").agg(
        F.array(*map(profile_measure, schemas.MEASURES)).alias("profiles")
    )
    return profiles.select("device_type", F.inline("profiles"))

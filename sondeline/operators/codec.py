"""Serialize readings to JSON messages and deserialize them. All functions support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from sondeline import schemas
from sondeline.functions.numeric import finite_columns
from sondeline.functions.status import normalize_status

# Message timestamp format: ISO 8601 in UTC, without a zone designator.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_END_SENTINEL = "_end"

FIELDS = tuple(schemas.READING.names)


def encode(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a flat UTF-8 JSON object in the ``value`` column, omitting null fields."""
    json_text = F.to_json(
        F.struct(*FIELDS), {"timestampFormat": TIME_FORMAT, "timeZone": "UTC"}
    )
    return readings.select(json_text.cast("binary").alias("value"))


def parse_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse ``fields`` from each message without normalizing them, and add a ``readable`` flag.

    A message is readable if its ``value`` is a single UTF-8 JSON object. A field is null if the message is
    unreadable, or if the JSON member is missing or has the wrong type. Requesting fewer fields speeds up parsing.
    """
    field_types = {
        name: StringType() if name == "timestamp" else schemas.READING[name].dataType
        for name in fields
    }
    payload = F.col("_sent")
    field_columns = (payload[name].alias(name) for name in fields)
    parsed = _with_parsed_json(messages, schemas.schema(**field_types))
    return parsed.select(
        *messages.columns, *field_columns, payload.isNotNull().alias("readable")
    )


def with_member_names(messages: DataFrame) -> DataFrame:
    """Add ``members``: each message's top-level JSON keys, including undeclared ones, or null if it is unreadable."""
    parsed = _with_parsed_json(messages, MapType(StringType(), StringType()))
    return parsed.select(
        *messages.columns, F.array_distinct(F.map_keys("_sent")).alias("members")
    )


def with_member_text(messages: DataFrame, member: str) -> DataFrame:
    """Add ``member_text``: the value of ``member`` as a string, regardless of its JSON type."""
    parsed = _with_parsed_json(messages, schemas.schema(**{member: StringType()}))
    return parsed.select(*messages.columns, F.col("_sent")[member].alias("member_text"))


def normalize_fields(
    parsed: DataFrame, whole_seconds: bool = False, any_notation: bool = False
) -> DataFrame:
    """Parse the timestamp, replace non-finite numbers with null and normalize the status.

    Timestamps require one to six fractional digits; ``whole_seconds`` makes the fraction optional. ``any_notation``
    does the same, and also accepts a space in place of the T and a trailing Z or UTC offset.
    """
    raw_time = F.col("timestamp")
    normalized = {
        "timestamp": _pushdown_barrier(
            _parse_time_lenient(raw_time)
            if any_notation
            else _parse_event_time(raw_time, whole_seconds)
        ),
        "status": normalize_status("status"),
        **finite_columns(*schemas.MEASURES, *schemas.LOCATION),
    }
    return parsed.withColumns(
        {name: expr for name, expr in normalized.items() if name in parsed.columns}
    )


def decode(
    messages: DataFrame, fields: Sequence[str] = FIELDS, whole_seconds: bool = False
) -> DataFrame:
    """Replace each message's ``value`` with its decoded reading fields. Malformed messages never fail the job.

    An unreadable message yields null fields and a normal status.
    """
    return normalize_fields(parse_messages(messages, fields), whole_seconds).drop(
        "value", "readable"
    )


def _with_parsed_json(messages: DataFrame, schema: StructType | MapType) -> DataFrame:
    """Add ``_sent``: ``value`` parsed with ``schema``, or null if it is not a single UTF-8 JSON object."""
    # from_json ignores trailing content after a complete object. To reject it, wrap the payload in a
    # two-element array that ends with a sentinel. The sentinel holds the payload's hash, so a payload
    # cannot forge it and close the array early.
    payload_hash = F.xxhash64("value").cast("string")
    payload = F.try_validate_utf8(F.col("value").cast("string"))
    wrapped_json = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{_END_SENTINEL}":"'),
        payload_hash,
        F.lit('"}]'),
    )
    item_schema = (
        schemas.schema(schema, **{_END_SENTINEL: StringType()})
        if isinstance(schema, StructType)
        else schema
    )
    items = F.from_json(
        wrapped_json, ArrayType(item_schema), {"allowSingleQuotes": "false"}
    )
    is_single_object = (F.size("_items") == 2) & (
        F.get("_items", 1)[_END_SENTINEL] == payload_hash
    )
    parsed = messages.withColumn("_items", _pushdown_barrier(items))
    return parsed.withColumn("_sent", F.when(is_single_object, F.get("_items", 0)))


def _parse_event_time(text: Column, whole_seconds: bool) -> Column:
    pattern = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}{'?' if whole_seconds else ''}\z"
    return F.when(text.rlike(pattern), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def _parse_time_lenient(text: Column) -> Column:
    zoned = F.when(text.rlike(rf"{_ZONE_PATTERN}\z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(
        text.rlike(
            rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_FRACTION_PATTERN}?{_ZONE_PATTERN}?\z"
        ),
        zoned.try_cast("timestamp"),
    )


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown, so filters do not re-evaluate it."""
    return F.explode(F.array(expr))

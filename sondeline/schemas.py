"""Explicit schemas for the telemetry data. The library never infers a schema."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


AIR_MEASURES = ("temperature", "humidity", "pressure", "co2_level")
MEASURES = (*AIR_MEASURES, "battery_level")
LOCATION = ("location_x", "location_y")

# Maps each window average column to its source measure.
WINDOW_MEANS = {
    "avg_temp": "temperature",
    "avg_humidity": "humidity",
    "avg_co2": "co2_level",
    "avg_battery": "battery_level",
}
CLIMATE_MEANS = ("avg_temp", "avg_humidity", "avg_co2")
WINDOW_COUNTS = ("warning_count", "malfunction_count")

TOPIC_POSITION = schema(topic_partition=LongType(), topic_offset=LongType())
MESSAGE = schema(TOPIC_POSITION, broker_time=TimestampType(), value=BinaryType())
ARRIVAL_ORDER = ("broker_time", *TOPIC_POSITION.names)

READING = schema(
    timestamp=TimestampType(),
    sensor_id=LongType(),
    device_type=StringType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    status=StringType(),
    **dict.fromkeys(LOCATION, DoubleType()),
)
INGESTED_READING = schema(TOPIC_POSITION, READING)
STORED_READING = schema(schema(id=LongType()), READING)
REJECTED_MESSAGE = schema(MESSAGE, reason=StringType(), sensor_id=LongType())
STATUS_EVENT = schema(
    sensor_id=LongType(), timestamp=TimestampType(), status=StringType()
)

# Widths of the readings table's text columns, in Unicode code points.
DEVICE_TYPE_WIDTH = 50
STATUS_WIDTH = 20

_WINDOW_WITHOUT_COUNTS = schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    sensor_id=LongType(),
    **dict.fromkeys(WINDOW_MEANS, DoubleType()),
)
WINDOW = schema(_WINDOW_WITHOUT_COUNTS, **dict.fromkeys(WINDOW_COUNTS, LongType()))
STORED_WINDOW = schema(
    _WINDOW_WITHOUT_COUNTS, **dict.fromkeys(WINDOW_COUNTS, IntegerType())
)

REQUEST = schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    sensor_id=LongType(),
    range_minutes=IntegerType(),
    refresh_seconds=IntegerType(),
)
SENSOR_COLOR = schema(sensor_id=LongType(), color=StringType())

"""Strict topic ingestion: store valid readings, quarantine invalid messages, and reprocess them later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from sondeline import schemas
from sondeline.maintenance.loading import split_by_reason
from sondeline.operators import quality
from sondeline.session import materialize
from sondeline.sources.timetable import TimeTable

_POSITION_COLUMNS = schemas.TOPIC_POSITION.names
_RECOVERY_SCHEMA = schemas.schema(
    schemas.TOPIC_POSITION,
    schemas.STATUS_EVENT,
    broker_time=TimestampType(),
    first_reason=StringType(),
)


class MessageTables:
    """Tables that store each message exactly once, in either ``readings`` or ``quarantine``.

    Messages are keyed by topic position, so every step is idempotent and safe to retry after a crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.readings = TimeTable(spark, f"{path}/readings", schemas.INGESTED_READING)
        self.quarantine = TimeTable(
            spark, f"{path}/quarantine", schemas.REJECTED_MESSAGE, "broker_time"
        )
        self._recovered = TimeTable(
            spark, f"{path}/recovered", _RECOVERY_SCHEMA, "broker_time"
        )

    def load(self, messages: DataFrame) -> None:
        """Validate messages and append them to the readings or the quarantine, skipping any already stored."""
        with split_by_reason(quality.validate_messages(messages)) as (
            accepted,
            rejected,
        ):
            self.readings.append_missing(accepted, _POSITION_COLUMNS)
            unrecovered = rejected.join(
                self._recovered.read_periods_of(rejected),
                _POSITION_COLUMNS,
                "left_anti",
            )
            self.quarantine.append_missing(unrecovered, _POSITION_COLUMNS)

    def recover(self) -> None:
        """Move quarantined messages that only have formatting errors to the readings table."""
        recovered = materialize(
            self._retried().filter(F.isnull("reason")).drop("value")
        )
        if not recovered.isEmpty():
            self.readings.append_missing(recovered, _POSITION_COLUMNS)
            self._recovered.append_missing(recovered, _POSITION_COLUMNS)
            self.quarantine.remove(recovered, _POSITION_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return every message ever quarantined, with its remaining rejection reason or its recovered reading."""
        remaining = self._retried().select(
            *_POSITION_COLUMNS,
            "first_reason",
            F.col("reason").alias("remaining_reason"),
        )
        combined = remaining.unionByName(
            self._recovered.read(), allowMissingColumns=True
        )
        return combined.select(*remaining.columns, "timestamp", "sensor_id", "status")

    def _retried(self) -> DataFrame:
        quarantined = self.quarantine.read().select(
            *schemas.MESSAGE.names, F.col("reason").alias("first_reason")
        )
        return quality.validate_messages_leniently(quarantined)

"""Backfill the window table from stored readings, including late data that the stream dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sondeline import schemas
from sondeline.operators.consistency import WINDOW_KEY
from sondeline.operators.windows import aggregate_tumbling_windows
from sondeline.primitives.joins import LookupTable
from sondeline.session import materialize
from sondeline.sources.tables import DatePartitionedTable

# Adds an audit column recording the action taken on each row by the last repair of its date partition.
AUDITED_WINDOW_SCHEMA = schemas.schema(schemas.WINDOW, action=StringType())
KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"


def repair_windows(readings: DataFrame, window_table: DatePartitionedTable) -> None:
    """Recompute windows from the readings and upsert them, replacing all rows with the same minute and sensor.

    Unmatched stored rows are preserved. Only the date partitions covered by the readings are rewritten.
    """
    # A struct join key is null-safe, so windows with a null sensor id still match.
    join_key = F.struct(*WINDOW_KEY).alias("key")
    recomputed = materialize(aggregate_tumbling_windows(readings)).select("*", join_key)
    existing = window_table.read_days_of(recomputed).select("*", join_key)
    existing_keys = existing.select("key", F.lit(REPLACED).alias("action")).distinct()
    unchanged = (
        LookupTable(recomputed.select("key"), ["key"])
        .join(existing, "left_anti")
        .withColumn("action", F.lit(KEPT))
    )
    repaired = (
        recomputed.join(existing_keys, "key", "left")
        .fillna({"action": INSERTED})
        .unionByName(unchanged)
    )
    window_table.replace_days(repaired)

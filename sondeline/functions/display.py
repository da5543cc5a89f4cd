"""Column expressions that format values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeline.functions import ColumnOrName, as_column
from sondeline.functions.numeric import is_finite
from sondeline.functions.status import MALFUNCTION, WARNING
from sondeline.functions.times import to_local_time

# Display settings: time zone, default sensor color and alert labels.
DISPLAY_ZONE = "Africa/Tunis"
DEFAULT_COLOR = "#000000"
ALERT_SUBJECT = "Capteur"
ALERT_LABELS = {WARNING: "WARNING", MALFUNCTION: "PANNE"}


def format_alert(sensor_id: ColumnOrName, status: ColumnOrName) -> Column:
    """An alert such as ``Capteur 7 - PANNE``; null without a sensor or an alarming status."""
    label = F.coalesce(
        *(
            F.when(as_column(status) == name, text)
            for name, text in ALERT_LABELS.items()
        )
    )
    return F.concat(
        F.lit(f"{ALERT_SUBJECT} "),
        as_column(sensor_id).cast("string"),
        F.lit(" - "),
        label,
    )


def format_decimal(value: ColumnOrName, scale: int) -> Column:
    """Format a number with exactly ``scale`` decimal places. Return null for non-finite values.

    The exact binary value is rounded half to even, and negative numbers keep their sign when rounded to zero.
    Outside the 64-bit integer range, only the first 17 digits are significant.
    """
    value = as_column(value)

    def to_string(number: Column) -> Column:
        return F.call_function(
            "format_number", number, F.lit(f"0.{'0' * scale}" if scale else "0")
        )

    # format_number emits at most 17 significant digits, so format a large number's trailing digits separately.
    tail = value % 1_000
    exact = (
        value.try_cast("long")
        - tail.try_cast("long")
        + to_string(tail).try_cast(f"decimal(18, {scale})")
    )
    return F.when(
        is_finite(value),
        F.coalesce(F.when(F.abs(value) >= 1e9, exact.cast("string")), to_string(value)),
    )


def format_local_time(timestamp: ColumnOrName, time_zone: str = DISPLAY_ZONE) -> Column:
    """Format a timestamp as local time, such as ``2025-01-31 23:59:59``."""
    return to_local_time(timestamp, time_zone).cast("string")

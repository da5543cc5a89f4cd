"""Reading statuses and the expressions that classify and count them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeline.functions import ColumnOrName, as_column
from sondeline.functions.numeric import finite_or_null
from sondeline.functions.totals import MergeableAggregate, count_of

# Known statuses in ascending order of severity.
STATUSES = NORMAL, WARNING, MALFUNCTION = ("normal", "warning", "malfunction")

# Battery percentage below which a device is considered to be malfunctioning.
LOW_BATTERY_THRESHOLD = 5.0


def has_status(*statuses: str) -> Column:
    """Return whether the ``status`` column exactly matches one of the given statuses."""
    return F.col("status").isin(*statuses)


def normalize_status(status: ColumnOrName) -> Column:
    """Map null and unknown statuses to normal, leaving known statuses unchanged."""
    status = as_column(status)
    return F.coalesce(F.when(status.isin(WARNING, MALFUNCTION), status), F.lit(NORMAL))


def severity(status: ColumnOrName) -> Column:
    """Return the severity level: 0 for normal, 1 for warning, 2 for malfunction and null otherwise."""
    return F.coalesce(
        *(
            F.when(as_column(status) == name, level)
            for level, name in enumerate(STATUSES)
        )
    )


def is_battery_low(threshold: float = LOW_BATTERY_THRESHOLD) -> Column:
    """Return true where ``battery_level`` is finite and below the threshold."""
    return finite_or_null("battery_level") < threshold


def derive_status_from_battery(threshold: float = LOW_BATTERY_THRESHOLD) -> Column:
    """Return malfunction where the battery is low, and the existing status otherwise."""
    return F.when(is_battery_low(threshold), MALFUNCTION).otherwise(F.col("status"))


def status_count(status: str) -> Column:
    """Count the group's readings with the given status, aliased as ``<status>_count``."""
    return F.count_if(has_status(status)).alias(f"{status}_count")


def alert_counts() -> list[Column]:
    """Return aggregate expressions for ``warning_count`` and ``malfunction_count``."""
    return [status_count(WARNING), status_count(MALFUNCTION)]


def status_aggregates() -> dict[str, MergeableAggregate]:
    """Return mergeable aggregates for ``readings``, ``warning_count`` and ``malfunction_count``."""
    alert_aggregates = {
        f"{status}_count": count_of(has_status(status))
        for status in (WARNING, MALFUNCTION)
    }
    return {"readings": count_of(), **alert_aggregates}

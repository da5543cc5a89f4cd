"""Default timestamps for jobs, fixed so that runs are reproducible."""

from datetime import UTC, datetime

# The dashboard's current time, which is also the boundary between stored history and new messages.
AS_OF = datetime(2025, 5, 14, 2, tzinfo=UTC)

# The arrival time at which a stream is interrupted to test recovery.
INTERRUPTION = datetime(2025, 5, 14, 2, 59, 30, tzinfo=UTC)

# The arrival times that split the topic into batches, one batch per dashboard refresh.
REFRESH_TIMES = tuple(
    datetime(2025, 5, 14, hour, minute, tzinfo=UTC)
    for hour, minute in ((2, 30), (3, 0), (3, 30))
)

# The start of the current day: the retention cutoff for readings and the training cutoff for windows.
START_OF_DAY = datetime(2025, 5, 14, tzinfo=UTC)

# The start of the last hour of readings, which is held out from training.
LAST_HOUR = datetime(2025, 5, 14, 1, tzinfo=UTC)

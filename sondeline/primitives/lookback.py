"""Window functions with a bounded lookback, computed in parallel over time buckets of a series."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sondeline.functions.times import floor_time, shift_time

# Period length as a multiple of the lookback. One in this many rows is duplicated into the next period.
_LOOKBACKS_PER_PERIOD = 24


def with_lookback_columns(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns returned by ``build_columns`` for a window ordered by time in microseconds.

    Intended for series already downsampled to about one row per minute. Each series is partitioned by
    period, with an overlap of ``lookback`` from the previous period, so the columns must look no further back.
    """
    period = lookback * _LOOKBACKS_PER_PERIOD
    row_period = floor_time(time, period)
    periods = F.array_distinct(
        F.array(row_period, floor_time(shift_time(time, lookback), period))
    )
    window = Window.partitionBy(*by, "_period").orderBy("_micros")
    return (
        df.select(
            "*",
            F.unix_micros(time).alias("_micros"),
            F.explode(periods).alias("_period"),
        )
        .withColumns(dict(build_columns(window)))
        .filter(F.col("_period") == row_period)
        .drop("_period", "_micros")
    )

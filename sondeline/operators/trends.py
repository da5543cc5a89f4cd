"""Statistics over stored windows. All rows are weighted equally, regardless of their reading counts."""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.display import DISPLAY_ZONE
from sondeline.functions.numeric import finite_or_null, is_finite, safe_corr
from sondeline.functions.times import HOUR, floor_time, to_local_time
from sondeline.operators.selection import filter_not_null
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.ordered import top_n_per_group
from sondeline.session import materialize


def compute_sensor_statistics(
    windows: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Compute each sensor's window count, unweighted averages of window means, and total alert counts."""
    return (
        filter_not_null(windows, "sensor_id")
        .groupBy(*extra_group_cols, "sensor_id")
        .agg(
            F.count("*").alias("windows"),
            *(F.avg(finite_or_null(name)).alias(name) for name in schemas.WINDOW_MEANS),
            *(F.sum(name).alias(name) for name in schemas.WINDOW_COUNTS),
        )
    )


def compute_daily_sensor_statistics(
    windows: DataFrame, time_zone: str = DISPLAY_ZONE
) -> DataFrame:
    """Apply :func:`compute_sensor_statistics` per calendar day in ``time_zone``."""
    return compute_sensor_statistics(
        windows,
        to_local_time("window_start", time_zone).cast("date").alias("local_day"),
    )


def with_warning_share(
    sensor_stats: DataFrame, output_col: str = "warning_share"
) -> DataFrame:
    """Add each row's share of the total ``warning_count``, or null if there are no warnings."""
    total = sensor_stats.agg(F.sum("warning_count")).scalar()
    return sensor_stats.withColumn(output_col, F.try_divide("warning_count", total))


def rank_by_warnings(windows: DataFrame) -> DataFrame:
    """Return each sensor's warning count, ``share`` of all warnings and rank. Ties get the same rank."""
    sensor_stats = materialize(
        compute_sensor_statistics(windows).select("sensor_id", "warning_count")
    )
    # Sort only the distinct counts. Cardinality is low: n distinct counts need at least n * (n - 1) / 2 warnings.
    preceding_frame = Window.orderBy(F.desc("warning_count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_frame), F.lit(0)) + 1
    ranks = (
        sensor_stats.groupBy("warning_count")
        .count()
        .select("warning_count", rank.alias("warning_rank"))
    )
    ranked = join_lookup(
        with_warning_share(sensor_stats, "share"), ranks, ["warning_count"]
    )
    return ranked.select("sensor_id", "warning_count", "share", "warning_rank")


def compute_correlation_matrix(
    windows: DataFrame, metrics: Sequence[str] = tuple(schemas.WINDOW_MEANS)
) -> DataFrame:
    """Compute the Pearson correlation ``r`` for every ordered pair of metrics in a single scan."""
    upper_triangle = _compute_correlations(
        windows, [], combinations_with_replacement(metrics, 2)
    )
    swapped_pair = F.struct(
        F.col("metric_y").alias("metric_x"), F.col("metric_x").alias("metric_y")
    )
    symmetric_pairs = F.array_distinct(
        F.array(F.struct("metric_x", "metric_y"), swapped_pair)
    )
    return upper_triangle.select(F.inline(symmetric_pairs), "pairs", "r")


def compute_sensor_correlations(
    windows: DataFrame, metrics: Sequence[str] = tuple(schemas.WINDOW_MEANS)
) -> DataFrame:
    """Compute the Pearson correlation ``r`` per sensor for each unordered pair of distinct metrics."""
    return _compute_correlations(
        filter_not_null(windows, "sensor_id"), ["sensor_id"], combinations(metrics, 2)
    )


def rank_hourly_co2_peaks(windows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's ``top_n`` sensors by peak one-minute CO2, with the time each peak first occurred."""
    peaks = (
        filter_not_null(windows, "sensor_id")
        .filter(is_finite("avg_co2"))
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "sensor_id")
        .agg(
            F.max("avg_co2").alias("peak_co2"),
            F.min_by("window_start", F.struct(-F.col("avg_co2"), "window_start")).alias(
                "peak_at"
            ),
        )
    )
    top_peaks = top_n_per_group(
        peaks, ["hour_start"], [F.desc("peak_co2"), "sensor_id"], top_n
    )
    return top_peaks.select(
        "hour_start", "position", "sensor_id", "peak_co2", "peak_at"
    )


def _compute_correlations(
    df: DataFrame, group_cols: Sequence[str], pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Compute the correlation per group and column pair, using only rows where both values are finite."""
    pairs = list(pairs)
    values = F.array(
        *(F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in pairs)
    )
    finite_values = F.when(is_finite("values.x", "values.y"), F.col("values"))
    metric_names = F.lit([list(pair) for pair in pairs])[F.col("pair")]
    return (
        df.select(*group_cols, F.posexplode(values).alias("pair", "values"))
        .select(
            *group_cols,
            "pair",
            finite_values["x"].alias("x"),
            finite_values["y"].alias("y"),
        )
        .groupBy(*group_cols, "pair")
        .agg(F.count("x").alias("pairs"), safe_corr("x", "y").alias("r"))
        .select(
            *group_cols,
            metric_names[0].alias("metric_x"),
            metric_names[1].alias("metric_y"),
            "pairs",
            "r",
        )
        .withColumn(
            "r",
            F.when(F.col("metric_x") == F.col("metric_y"), F.signum("r")).otherwise(
                F.col("r")
            ),
        )
    )

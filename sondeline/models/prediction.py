"""Fleet-wide models that train on data before a cutoff time and score data at or after it.

Lookback features use only the same sensor's earlier minutes, which prevents target leakage.
Readings and windows are first aggregated per minute, so high-volume sensors do not cause data skew.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from sondeline.functions.numeric import clamp, finite_or_null, is_finite
from sondeline.functions.status import (
    LOW_BATTERY_THRESHOLD,
    NORMAL,
    WARNING,
    has_status,
)
from sondeline.functions.times import MINUTE, floor_time, to_utc, to_micros
from sondeline.models.linear import fit_least_squares, fit_logistic
from sondeline.operators.selection import filter_not_null, filter_identified_readings
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.lookback import with_lookback_columns
from sondeline.session import materialize

_LOOKBACK_MINUTES = 60

# Typical change in each measure affected by a warning.
_TYPICAL_DELTAS = {"temperature": 8.0, "humidity": 8.0, "co2_level": 250.0}


def score_warnings(readings: DataFrame, cut: datetime) -> DataFrame:
    """Predict the warning probability for each normal or warning reading at or after ``cut``.

    The only features are the deviations of the measures from the sensor's trailing means.
    """
    labeled_readings = (
        filter_identified_readings(readings)
        .filter(has_status(NORMAL, WARNING) & is_finite(*_TYPICAL_DELTAS))
        .select(
            "id",
            "sensor_id",
            "timestamp",
            *_TYPICAL_DELTAS,
            has_status(WARNING).alias("is_warning"),
        )
        .withColumn("window_start", floor_time("timestamp", MINUTE))
    )

    def build_baselines(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{measure}_{minutes}": F.avg(measure).over(_before(window, minutes))
            for measure in _TYPICAL_DELTAS
            for minutes in (5, _LOOKBACK_MINUTES)
        }

    minute_stats = labeled_readings.groupBy("sensor_id", "window_start").agg(
        *(F.avg(m).alias(m) for m in _TYPICAL_DELTAS)
    )
    baselines = _with_lookback(minute_stats, build_baselines).drop(*_TYPICAL_DELTAS)
    features = {}
    for measure, typical_delta in _TYPICAL_DELTAS.items():
        for lookback in (5, _LOOKBACK_MINUTES):
            deviation = F.coalesce(
                (F.col(measure) - F.col(f"{measure}_{lookback}")) / typical_delta,
                F.lit(0.0),
            )
            features[f"{measure}_move_{lookback}"] = clamp(deviation, -0.5, 1.0)
    features_df = join_lookup(
        labeled_readings, baselines, ["sensor_id", "window_start"]
    ).withColumns(features)
    train_df, test_df = _split_by_time(features_df, "timestamp", cut)
    model = fit_logistic(train_df, list(features), "is_warning", resolution=1 / 8)
    return test_df.select(
        "id", "sensor_id", "is_warning", model.probability().alias("score")
    )


def malfunction_risks(windows: DataFrame, cut: datetime) -> DataFrame:
    """Predict the malfunction probability for each minute at or after ``cut`` whose previous minute has data."""
    minute_stats = (
        filter_not_null(windows, "sensor_id")
        .groupBy("sensor_id", "window_start")
        .agg(
            (F.max("malfunction_count") > 0).alias("failed"),
            F.greatest(F.max("warning_count"), F.lit(0)).alias("warnings"),
            F.min(finite_or_null("avg_battery")).alias("battery"),
        )
    )

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def smoothed_rate(condition: Column, minutes: int) -> Column:
            frame = _before(window, minutes)
            return F.count_if(condition).over(frame) / (F.count("*").over(frame) + 2)

        battery = F.coalesce(
            F.last("battery", ignorenulls=True).over(_before(window, 5)), F.lit(100.0)
        )
        return {
            "just_failed": F.max("failed").over(_previous_minute_frame(window)),
            "just_warned": F.log1p(
                F.max("warnings").over(_previous_minute_frame(window))
            ),
            "battery_low": battery < LOW_BATTERY_THRESHOLD,
            "battery_nearly_low": battery < LOW_BATTERY_THRESHOLD + 1,
            "recent_failures": smoothed_rate(F.col("failed"), 5),
            "usual_failures": smoothed_rate(F.col("failed"), _LOOKBACK_MINUTES),
            "usual_warnings": smoothed_rate(F.col("warnings") > 0, _LOOKBACK_MINUTES),
        }

    features_df = materialize(
        filter_not_null(_with_lookback(minute_stats, build_features), "just_failed")
    )
    train_df, test_df = _split_by_time(features_df, "window_start", cut)
    model = fit_logistic(
        train_df,
        features_df.drop(*minute_stats.columns).columns,
        "failed",
        resolution=1 / 32,
    )
    return test_df.select(
        "sensor_id", "window_start", "failed", model.probability().alias("risk")
    )


def co2_forecasts(windows: DataFrame, cut: datetime) -> DataFrame:
    """Forecast the mean CO2 for each minute at or after ``cut`` whose previous minute has data.

    The model predicts the change from the previous minute, which is mostly mean reversion after a spike.
    """
    minute_stats = (
        filter_not_null(windows, "sensor_id")
        .filter(is_finite("avg_co2"))
        .groupBy("sensor_id", "window_start")
        .agg(
            F.avg("avg_co2").alias("actual_co2"),
            (F.max("warning_count") > 0).alias("warned"),
        )
    )
    non_warning_co2 = F.when(~F.col("warned"), F.col("actual_co2"))
    baselines = {
        "recent_mean": (F.avg("actual_co2"), 3),
        "usual_mean": (F.avg("actual_co2"), 20),
        "recent_low": (F.min("actual_co2"), 5),
        "recent_calm": (F.avg(non_warning_co2), 3),
        "usual_calm": (F.avg(non_warning_co2), 20),
    }

    def build_features(window: WindowSpec) -> dict[str, Column]:
        previous = F.max("actual_co2").over(_previous_minute_frame(window))
        max_delta = 4 * _TYPICAL_DELTAS["co2_level"]
        deltas = {
            name: F.coalesce(
                clamp(
                    agg_expr.over(_before(window, lookback)) - previous,
                    -max_delta,
                    max_delta,
                ),
                F.lit(0.0),
            )
            for name, (agg_expr, lookback) in baselines.items()
        }
        return {"previous_co2": previous, **deltas}

    features_df = materialize(
        filter_not_null(_with_lookback(minute_stats, build_features), "previous_co2")
    )
    train_df, test_df = _split_by_time(features_df, "window_start", cut)
    model = fit_least_squares(
        train_df, list(baselines), F.col("actual_co2") - F.col("previous_co2")
    )
    predicted = (F.col("previous_co2") + model.value()).alias("predicted_co2")
    return test_df.select(
        "sensor_id", "window_start", "actual_co2", "previous_co2", predicted
    )


def _with_lookback(
    minute_stats: DataFrame, build_columns: Callable[[WindowSpec], dict[str, Column]]
) -> DataFrame:
    return with_lookback_columns(
        minute_stats,
        ["sensor_id"],
        "window_start",
        _LOOKBACK_MINUTES * MINUTE,
        build_columns,
    )


def _before(window: WindowSpec, minutes: int) -> WindowSpec:
    return window.rangeBetween(-minutes * to_micros(MINUTE), -1)


def _previous_minute_frame(window: WindowSpec) -> WindowSpec:
    return window.rangeBetween(-to_micros(MINUTE), -to_micros(MINUTE))


def _split_by_time(
    df: DataFrame, time_col: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col(time_col) < to_utc(cut)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)

"""Tests for models and approximate aggregates: holdout accuracy, error bounds and data leakage."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.status import STATUSES
from sondeline.functions.times import to_utc
from sondeline.models import climates, prediction
from sondeline.operators import charts, fleet
from sondeline.plans.fleet.jobs import approx_active_sensors, approx_measure_quantiles
from sondeline.plans.health.jobs import smooth_co2
from sondeline.plans.models import jobs
from sondeline.plans.moments import LAST_HOUR, START_OF_DAY
from sondeline.sources.dataset import read_readings, read_windows
from tests.odd_fleet import EDGE_CASE_NUMBERS
from tests.support import (
    assert_same_rows,
    at,
    readings,
    collect_sorted_rows,
    run_sql,
    table,
)

CLIMATE_COLUMNS = list(schemas.CLIMATE_MEANS)
NULL_KEY_OVERRIDES = ({"sensor_id": None}, {"timestamp": None})


def read_pandas_table(
    data_dir: str, table_name: str, *required_columns: str
) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf.dropna(subset=list(required_columns))


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def supplied_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_classifier_detects_warnings_in_holdout_hour(spark, supplied_dir):
    scores_pdf = jobs.classify_warnings(spark, supplied_dir).toPandas()
    readings_pdf = read_pandas_table(
        supplied_dir, "sensor_data", "sensor_id", "temperature", "humidity", "co2_level"
    )
    assert sorted(scores_pdf.id) == sorted(
        readings_pdf.query(
            "status != 'malfunction' and timestamp >= '2025-05-14 01:00'"
        ).id
    )
    assert scores_pdf.score.between(0, 1).all()
    assert area_under_curve(scores_pdf.is_warning, scores_pdf.score) >= 0.85


def test_classifier_detects_synthetic_warnings_regardless_of_sensor_baseline(spark):
    rng, rows = random.Random(1), []
    for sensor_id, second in product(range(4), range(-3_600, 1_800, 20)):
        is_warning = rng.random() < 0.1
        temperature = 15 * sensor_id + rng.random() + 8 * is_warning
        co2 = 400 * (sensor_id + 1) + rng.random() + 250 * is_warning
        measures = {"temperature": temperature, "humidity": 50.0, "co2_level": co2}
        rows.append(
            {
                "sensor_id": sensor_id,
                "timestamp": at(second),
                "status": STATUSES[is_warning],
                **measures,
            }
        )
    excluded_rows = [
        rows[-1] | override
        for override in (
            *NULL_KEY_OVERRIDES,
            {"humidity": math.nan},
            {"status": "malfunction"},
        )
    ]
    unseen_sensor_row = rows[-1] | {"sensor_id": 99, "status": "normal"}
    scores_pdf = prediction.score_warnings(
        readings(spark, *rows, *excluded_rows, unseen_sensor_row), at(0)
    ).toPandas()
    assert len(scores_pdf) == 4 * 90 + 1 and scores_pdf.score.between(0, 1).all()
    assert area_under_curve(scores_pdf.is_warning, scores_pdf.score) > 0.99


def test_models_learn_synthetic_next_minute_patterns(spark):
    """In the synthetic data, a warning raises CO2 in the same minute and causes a malfunction in the next."""
    rng, rows = random.Random(2), []
    for sensor_id in range(4):
        has_warning = False
        for minute in range(-200, 100):
            has_malfunction = has_warning
            has_warning = rng.random() < 0.15
            averages = {
                "avg_co2": 400.0 * sensor_id + rng.random() + 200 * has_warning,
                "avg_battery": rng.choice(EDGE_CASE_NUMBERS),
            }
            counts = {
                "warning_count": int(has_warning),
                "malfunction_count": int(has_malfunction),
            }
            rows.append(
                {
                    "sensor_id": sensor_id,
                    "window_start": at(60 * minute),
                    **averages,
                    **counts,
                }
            )
    edge_case_rows = [
        rows[-1],
        rows[-1] | {"sensor_id": None},
        rows[-1] | {"window_start": at(9_000)},
    ]
    windows_df = table(
        spark,
        schemas.STORED_WINDOW,
        [*rows, *edge_case_rows, rows[0] | {"avg_co2": math.nan}],
    )
    risks_pdf = prediction.malfunction_risks(windows_df, at(0)).toPandas()
    assert (
        len(risks_pdf) == 400
        and area_under_curve(risks_pdf.failed, risks_pdf.risk) > 0.99
    )
    forecasts_pdf = prediction.co2_forecasts(windows_df, at(0)).toPandas()
    model_error, baseline_error = (
        np.linalg.norm(forecasts_pdf.actual_co2 - forecasts_pdf[name])
        for name in ("predicted_co2", "previous_co2")
    )
    assert len(forecasts_pdf) == 400 and model_error < 0.8 * baseline_error


def test_holdout_labels_do_not_leak_into_warning_scores(spark, odd_dir):
    readings_df = read_readings(spark, odd_dir)
    flipped_status = F.when(F.col("status") == "normal", "warning").when(
        F.col("status") == "warning", "normal"
    )
    flipped_df = readings_df.withColumn(
        "status",
        F.coalesce(F.when(F.col("timestamp") >= LAST_HOUR, flipped_status), "status"),
    )
    before, after = (
        collect_sorted_rows(prediction.score_warnings(df, LAST_HOUR), "id", "score")
        for df in (readings_df, flipped_df)
    )
    assert_same_rows(before, after)


def test_model_predicts_malfunctions_in_holdout_windows(spark, large_sample_dir):
    risks_pdf = jobs.predict_malfunction(spark, large_sample_dir).toPandas()
    windows_sql = "SELECT DISTINCT sensor_id, window_start FROM sensor_data_agg WHERE sensor_id IS NOT NULL"
    next_windows_sql = (
        "SELECT sensor_id, window_start + INTERVAL 1 MINUTE FROM sensor_data_agg"
    )
    expected_windows = run_sql(
        large_sample_dir,
        f"{windows_sql} AND window_start >= '2025-05-14' INTERSECT {next_windows_sql}",
    )
    assert (
        len(risks_pdf) == expected_windows.num_rows
        and risks_pdf.risk.between(0, 1).all()
    )
    assert area_under_curve(risks_pdf.failed, risks_pdf.risk) >= 0.7


def test_co2_forecast_beats_last_value_baseline(spark, supplied_dir):
    forecasts_pdf = jobs.forecast_co2(spark, supplied_dir).toPandas()
    model_error, baseline_error = (
        np.linalg.norm(forecasts_pdf.actual_co2 - forecasts_pdf[name])
        for name in ("predicted_co2", "previous_co2")
    )
    assert model_error <= 0.98 * baseline_error


@pytest.mark.parametrize(
    "predict, output",
    [
        (prediction.malfunction_risks, "risk"),
        (prediction.co2_forecasts, "predicted_co2"),
    ],
)
def test_predictions_depend_only_on_earlier_windows(spark, odd_dir, predict, output):
    windows_df = read_windows(spark, odd_dir)
    columns = ("window_start", "sensor_id", output)
    before = collect_sorted_rows(predict(windows_df, START_OF_DAY), *columns)
    cutoff = before[len(before) // 2][0]
    increment = (F.col("window_start") >= to_utc(cutoff)).cast("int") * 9
    perturbed_df = windows_df.withColumns(
        {
            c: F.col(c) + increment
            for c in ("avg_co2", "avg_battery", *schemas.WINDOW_COUNTS)
        }
    )
    after = collect_sorted_rows(predict(perturbed_df, START_OF_DAY), *columns)
    assert_same_rows(
        *([row for row in rows if row[0] <= cutoff] for rows in (before, after))
    )
    assert before[-1][2] != pytest.approx(after[-1][2])


def test_climate_clusters_are_compact_and_converged(spark, supplied_dir):
    clusters_pdf = (
        jobs.cluster_sensor_climates(spark, supplied_dir)
        .toPandas()
        .set_index("sensor_id")
        .sort_index()
    )
    expected_means = (
        read_pandas_table(supplied_dir, "sensor_data_agg")
        .groupby("sensor_id")[CLIMATE_COLUMNS]
        .mean()
        .dropna()
    )
    assert np.allclose(clusters_pdf[CLIMATE_COLUMNS], expected_means)
    scaled_features = (
        clusters_pdf[CLIMATE_COLUMNS] - clusters_pdf[CLIMATE_COLUMNS].mean()
    ) / clusters_pdf[CLIMATE_COLUMNS].std(ddof=0)
    distances = np.linalg.norm(
        scaled_features.values[:, None]
        - scaled_features.groupby(clusters_pdf.cluster).mean().values,
        axis=2,
    )
    assert list(clusters_pdf.cluster.unique()) == [1, 2, 3, 4]
    assert np.allclose(clusters_pdf.distance, distances.min(axis=1))
    assert (clusters_pdf.distance**2).mean() <= 0.3


def test_climate_clusters_are_independent_of_input_partitioning(spark, odd_dir):
    windows_df = read_windows(spark, odd_dir)
    assert_same_rows(
        *(
            collect_sorted_rows(climates.cluster_climates(df))
            for df in (windows_df, windows_df.repartition(5))
        )
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    temperatures = [(1, 0.1), (1, 0.1), (1, 0.1), (2, 9.0), (3, 0.1)]
    rows = [
        {"sensor_id": i, "avg_temp": t, "avg_humidity": 0.3, "avg_co2": 1.0}
        for i, t in temperatures
    ]
    clusters_df = climates.cluster_climates(table(spark, schemas.STORED_WINDOW, rows))
    assert_same_rows(
        collect_sorted_rows(clusters_df, "sensor_id", "cluster", "distance"),
        [(1, 1, 0.0), (2, 2, 0.0), (3, 1, 0.0)],
    )


@pytest.mark.parametrize("sensors", [1, 3])
def test_identical_sensors_form_one_cluster(spark, sensors):
    rows = [
        {"sensor_id": i, "avg_temp": 0.1, "avg_humidity": 0.3, "avg_co2": 1.0}
        for i in range(sensors)
    ]
    clusters_df = climates.cluster_climates(table(spark, schemas.STORED_WINDOW, rows))
    assert collect_sorted_rows(clusters_df, "sensor_id", "cluster", "distance") == [
        (i, 1, 0.0) for i in range(sensors)
    ]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    windows_pdf = read_pandas_table(
        data_dir, "sensor_data_agg", "sensor_id", *CLIMATE_COLUMNS
    )
    expected = []
    for sensor_id, sensor_pdf in windows_pdf.groupby("sensor_id"):
        features = sensor_pdf.groupby("window_start")[CLIMATE_COLUMNS].mean()
        if (
            len(features) >= 30
            and (sensor_pdf[CLIMATE_COLUMNS].nunique() > 1).all()
            and np.linalg.det(features.corr()) > 1e-6
        ):
            centered = (features - features.mean()).values
            scores = (
                (centered @ np.linalg.inv(features.cov()) * centered)
                .sum(axis=1)
                .tolist()
            )
            expected += [
                (int(sensor_id), start, score, score > 16.27)
                for start, score in zip(features.index, scores)
            ]
        else:
            expected += [
                (int(sensor_id), start, None, None) for start in features.index
            ]
    assert_same_rows(
        collect_sorted_rows(jobs.window_anomaly_scores(spark, data_dir)), expected
    )


def test_smoothed_co2_matches_exponentially_weighted_mean(spark, data_dir):
    readings_pdf = read_pandas_table(
        data_dir, "sensor_data", "sensor_id", "timestamp", "co2_level"
    ).sort_values(["timestamp", "id"])
    expected = readings_pdf.groupby("sensor_id").co2_level.transform(
        lambda levels: levels.ewm(alpha=0.1, adjust=False).mean()
    )
    assert_same_rows(
        collect_sorted_rows(smooth_co2(spark, data_dir), "id", "smoothed"),
        zip(readings_pdf.id, expected),
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    readings_pdf = read_pandas_table(data_dir, "sensor_data", "timestamp")
    unpivoted_pdf = (
        readings_pdf.assign(hour=readings_pdf.timestamp.dt.floor("h"))
        .melt("hour", list(schemas.MEASURES))
        .dropna()
    )
    groups = {
        key: np.sort(group.value)
        for key, group in unpivoted_pdf.groupby(["hour", "variable"])
    }
    actual = collect_sorted_rows(approx_measure_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for hour, measure, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for q, estimate in zip(fleet.QUANTILES.values(), estimates):
            ranks = np.flatnonzero(groups[hour, measure] == estimate) + 1
            assert np.abs(ranks - q * n).min() <= 0.01 * n + 1


def test_approx_sensor_counts_are_exact_for_small_fleet(spark, data_dir):
    query_template = """
        SELECT '{0}', {1}, count(*), count(DISTINCT sensor_id), count(DISTINCT sensor_id) FILTER (warning_count > 0)
        FROM sensor_data_agg WHERE sensor_id IS NOT NULL GROUP BY ALL
    """
    periods = {
        level: f"date_trunc('{level}', window_start)" for level in ("hour", "day")
    } | {"total": "NULL"}
    exact_counts = run_sql(
        data_dir,
        " UNION ALL ".join(
            query_template.format(*period) for period in periods.items()
        ),
    )
    assert collect_sorted_rows(
        approx_active_sensors(spark, data_dir)
    ) == collect_sorted_rows(exact_counts)


def test_approx_sensor_counts_for_large_fleet_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    windows_df = spark.range(200_000).select(
        F.col("id").alias("sensor_id"),
        F.timestamp_seconds(F.col("id") % 2 * 3_600).alias("window_start"),
        F.lit(0).alias("warning_count"),
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(
            fleet.estimate_sensors_per_period(fleet.hourly_sensor_sketches(df)).drop(
                "windows"
            )
        )
        for df in (windows_df, windows_df.union(windows_df).repartition(3))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[-1] == ("total", None, pytest.approx(200_000, rel=0.03), 0)


def test_chart_sample_is_stratified_deterministic_and_unbiased(spark, large_sample_dir):
    readings_df = read_readings(spark, large_sample_dir)
    sample_pdf = charts.sample_points(readings_df).toPandas()
    assert sorted(sample_pdf.id) == [
        row[0]
        for row in collect_sorted_rows(
            charts.sample_points(readings_df.repartition(7)), "id"
        )
    ]
    readings_pdf = read_pandas_table(
        large_sample_dir, "sensor_data", "sensor_id", "timestamp"
    ).sort_values(["timestamp", "id"])
    strata, sampled_strata = (
        pdf.groupby(["sensor_id", "status"]) for pdf in (readings_pdf, sample_pdf)
    )
    assert list(sampled_strata.size()) == list(strata.size().clip(upper=20))
    assert np.allclose(sampled_strata.weight.sum(), strata.size())
    stratum_sizes = strata.id.transform("size")
    assert (
        0.45
        < (strata.cumcount() < stratum_sizes / 2)[
            readings_pdf.id.isin(sample_pdf.id) & (stratum_sizes > 40)
        ].mean()
        < 0.55
    )


def test_chart_sample_contains_distinct_source_rows_from_every_stratum(spark, odd_dir):
    readings_df = read_readings(spark, odd_dir)
    columns = ("sensor_id", "status", "id", "timestamp")
    sampled_rows = collect_sorted_rows(
        charts.sample_points(readings_df), *columns, "stratum_rows"
    )
    valid_rows = [
        row for row in collect_sorted_rows(readings_df, *columns) if None not in row
    ]
    stratum_sizes = Counter(row[:2] for row in valid_rows)
    assert len({row[:4] for row in sampled_rows} & set(valid_rows)) == len(sampled_rows)
    assert Counter(row[:2] for row in sampled_rows) == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert all(row[4] == stratum_sizes[row[:2]] for row in sampled_rows)

"""K-means clustering of sensors by their mean climate metrics."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeline import schemas
from sondeline.functions.numeric import (
    finite_or_null,
    sum_of_squares,
    stable_mean,
    is_non_constant,
)
from sondeline.operators.selection import filter_not_null
from sondeline.session import run_in_parallel, materialize

_METRICS = schemas.CLIMATE_MEANS
_SENSORS_PER_TASK = 250_000

Scale = tuple[float, float | None]


def cluster_climates(
    windows: DataFrame, num_clusters: int = 4, num_runs: int = 5
) -> DataFrame:
    """Return each sensor's mean metrics, its ``cluster`` and its standardized ``distance`` to the centroid.

    Runs k-means with several seeds and selects the best model. Clusters are numbered from 1 in order of
    their lowest sensor id.
    """
    means = (
        filter_not_null(windows, "sensor_id")
        .groupBy("sensor_id")
        .agg(*(stable_mean(finite_or_null(m)).alias(m) for m in _METRICS))
    )
    sensors = materialize(filter_not_null(means, *_METRICS))
    sensor_count, scales = _compute_scales(sensors)
    if not any(stddev for _, stddev in scales):
        # MLlib's k-means fails with fewer than two distinct points.
        return sensors.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})
    points = materialize(_standardize_features(sensors, sensor_count, scales))
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-6).fit, points)
        for seed in range(num_runs)
    )
    best_model = min(
        run_in_parallel(windows.sparkSession, *fit_tasks), key=_model_selection_key
    )
    return _label_clusters(best_model.transform(points)).select(
        *sensors.columns, "cluster", "distance"
    )


def _label_clusters(predictions: DataFrame) -> DataFrame:
    """Add each point's ``cluster`` number and its ``distance`` to the centroid of that cluster's members."""
    dimensions = range(len(_METRICS))
    centroid = F.array(*(F.avg(F.col("z")[i]) for i in dimensions))
    clusters = (
        predictions.groupBy("prediction")
        .agg(F.min("sensor_id").alias("lowest"), centroid.alias("center"))
        .collect()
    )
    clusters.sort(key=lambda row: row.lowest)
    cluster_id = F.array_position(
        F.lit([row.prediction for row in clusters]), F.col("prediction")
    ).cast("int")
    assigned_centroid = F.element_at(
        F.lit([row.center for row in clusters]), cluster_id
    )
    distance = F.sqrt(
        sum_of_squares(*(F.col("z")[i] - assigned_centroid[i] for i in dimensions))
    )
    return predictions.withColumns({"cluster": cluster_id, "distance": distance})


def _compute_scales(sensors: DataFrame) -> tuple[int, list[Scale]]:
    """Return the sensor count and each metric's (mean, stddev). The stddev is None for a constant metric."""
    moments = (
        F.struct(F.avg(m), F.when(is_non_constant(m), F.stddev_pop(m)))
        for m in _METRICS
    )
    sensor_count, *scales = sensors.agg(F.count("*"), *moments).first()
    return sensor_count, scales


def _standardize_features(
    sensors: DataFrame, sensor_count: int, scales: list[Scale]
) -> DataFrame:
    """Add each sensor's standardized means as the ``z`` array and the ``features`` vector.

    Seeded k-means initialization depends on partitioning and row order, so both are derived from the data alone.
    """
    z_scores = [
        (F.col(m) - mean) / stddev if stddev else F.lit(0.0)
        for m, (mean, stddev) in zip(_METRICS, scales)
    ]
    return (
        sensors.repartition(sensor_count // _SENSORS_PER_TASK + 1, "sensor_id")
        .sortWithinPartitions("sensor_id")
        .withColumn("z", F.array(*z_scores))
        .withColumn("features", array_to_vector("z"))
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then lowest training cost, rounded to ignore floating-point noise."""
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -non_empty_clusters, float(f"{model.summary.trainingCost:.9g}")

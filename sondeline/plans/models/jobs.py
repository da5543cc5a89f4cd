"""Jobs that fit a model to the stored telemetry and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sondeline.models import calibration, climates, prediction
from sondeline.plans.moments import LAST_HOUR, START_OF_DAY
from sondeline.sources.dataset import read_readings, read_windows


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each battery's drain since its last replacement and the hours until the malfunction threshold.

    This allows batteries to be replaced before they fail. The forecast extrapolates a least-squares fit and is
    null when the drain is negligible.
    """
    return calibration.estimate_battery_drain(read_readings(spark, data_dir))


def fit_humidity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of humidity on temperature for each sensor to check its calibration.

    Only normal readings are used. Humidity should fall as temperature rises; a slope that deviates from the
    fleet's, or a poor fit, suggests a faulty probe.
    """
    return calibration.fit_humidity_regressions(read_readings(spark, data_dir))


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each window's temperature, humidity and CO2 are for its sensor.

    The score is the squared Mahalanobis distance, which also detects unusual combinations of individually
    normal values. Sensors with too little variance are not scored.
    """
    return calibration.compute_anomaly_scores(read_windows(spark, data_dir))


def cluster_sensor_climates(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster sensors into climate types by mean temperature, humidity and CO2.

    Sensors in the same cluster can share thresholds and be compared with each other. Clustering is
    deterministic for a given set of windows.
    """
    return climates.cluster_climates(read_windows(spark, data_dir), clusters)


def classify_warnings(
    spark: SparkSession, data_dir: str, cut: datetime = LAST_HOUR
) -> DataFrame:
    """Train a warning classifier on the measures alone and score the readings at or after ``cut``.

    The score can be used to impute a missing or unknown status. Only readings before the cutoff are used
    for training.
    """
    return prediction.score_warnings(read_readings(spark, data_dir), cut)


def predict_malfunction(
    spark: SparkSession, data_dir: str, cut: datetime = START_OF_DAY
) -> DataFrame:
    """Train a model to predict upcoming malfunctions and score the risk for each minute at or after ``cut``.

    The features are the sensor's recent failures, warnings and battery level. Only minutes before the cutoff
    are used for training.
    """
    return prediction.malfunction_risks(read_windows(spark, data_dir), cut)


def forecast_co2(
    spark: SparkSession, data_dir: str, cut: datetime = START_OF_DAY
) -> DataFrame:
    """Train a model on minute-to-minute changes in mean CO2 and forecast each minute at or after ``cut``.

    The result includes the previous minute's value as a naive baseline. Only minutes before the cutoff are
    used for training.
    """
    return prediction.co2_forecasts(read_windows(spark, data_dir), cut)

"""Readers for the telemetry tables in a data directory, each a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from sondeline import schemas

TABLES = {
    "topic_messages": schemas.MESSAGE,
    "sensor_data": schemas.STORED_READING,
    "sensor_data_agg": schemas.STORED_WINDOW,
    "device_samples": schemas.READING,
    "dashboard_requests": schemas.REQUEST,
    "sensor_colors": schemas.SENSOR_COLOR,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are read as UTC."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored topic messages."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    return _repartition_for_parsing(messages_df, messages_df)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical sensor readings."""
    return read_table(spark, data_dir, "sensor_data")


def read_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical one-minute window aggregates."""
    return read_table(spark, data_dir, "sensor_data_agg")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw device samples, before cleaning and publishing."""
    return read_table(spark, data_dir, "device_samples")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard request log, which records user selections."""
    return read_table(spark, data_dir, "dashboard_requests")


def read_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart color lookup table. Not every sensor has an entry."""
    return read_table(spark, data_dir, "sensor_colors")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topic messages, all in the first micro-batch."""
    # The file source only accepts a single file via a glob; the braces form one that also matches a directory.
    stream_df = spark.readStream.schema(schemas.MESSAGE).parquet(
        f"{data_dir}/{{topic_messages.parquet}}"
    )
    return _repartition_for_parsing(
        stream_df, read_table(spark, data_dir, "topic_messages")
    )


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the given tables (all by default) as temporary views with the same names."""
    for name in names or TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def _repartition_for_parsing(messages_df: DataFrame, static_df: DataFrame) -> DataFrame:
    """Repartition the messages across all cores if scanning ``static_df`` would leave most cores idle.

    Spark sizes scan tasks by compressed bytes, but parsing a message costs far more than shuffling it.
    """
    num_cores = static_df.sparkSession.sparkContext.defaultParallelism
    if static_df.rdd.getNumPartitions() * 2 >= num_cores:
        return messages_df
    return messages_df.repartition(num_cores, *schemas.TOPIC_POSITION.names)

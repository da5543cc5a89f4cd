"""Helpers for reading corpus tables, building row keys and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline.session import materialize, overriding


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key() -> Column:
    """Build the composite key ``row``, which identifies documents even if their ids are null or duplicated.

    The key is never null and sorts by id, nulls last. Only rows with the same id and text share a key.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        text_hash.alias("content"),
    ).alias("row")


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and have Spark clean up its shuffle files immediately.

    A multi-step job then only needs enough disk for its largest step, rather than for all steps combined.
    """
    with overriding(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # Spark reads this setting when a DataFrame is created, so create a new one with select("*").
        return materialize(df.select("*"))

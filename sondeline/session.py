"""Spark session setup, the shared checkpoint directory and helpers for running jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints so that a long-running service does not fill the disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and dashboards run the same plans repeatedly. These two settings keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state for a large fleet does not fit on the heap. Each batch checkpoints only its changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # On a local disk, the default manager starts several processes for each file that it renames.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def get_cluster_session() -> SparkSession:
    """Return a session for ``spark-submit``, whose settings take precedence over the library defaults.

    Jobs give the same results in any session. The defaults only improve performance and resource usage.
    """
    defaults = _DEFAULTS | CLUSTER_SETTINGS
    return _build_session(
        {
            name: value
            for name, value in defaults.items()
            if not SparkContext.getSystemProperty(name)
        }
    )


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with the given number of cores."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _build_session(
        {**_DEFAULTS, **_LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sondeline-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for one run's tables and checkpoints."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; partitions on a lost executor are recomputed.

    Prefer this to :func:`materialize` for per-batch work, as it leaves no checkpoint files.
    """
    # Rows that are read only two or three times are not worth compressing.
    with overriding(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _build_session(settings: dict[str, str]) -> SparkSession:
    return SparkSession.builder.appName("sondeline").config(map=settings).getOrCreate()

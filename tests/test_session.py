"""Tests for reliable checkpointing to shared storage, cache cleanup and temporary config overrides."""

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from sondeline.session import (
    cached,
    materialize,
    overriding,
    new_run_dir,
    get_shared_dir,
)
from sondeline.sources.folders import Folder
from tests.support import collect_sorted_rows


def test_run_dirs_and_checkpoints_use_configured_directory(spark):
    shared_dir = Folder(spark, get_shared_dir(spark))
    existing_checkpoints = set(shared_dir.names("rdd-"))
    df = materialize(spark.range(5))
    assert spark.conf.get("spark.checkpoint.dir") in new_run_dir(spark)
    assert set(shared_dir.names("rdd-")) - existing_checkpoints
    assert df.storageLevel == StorageLevel.NONE and df.count() == 5


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_on_exception(spark):
    df = spark.range(3).select(F.col("id") * 2)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useDisk and df.count() / 0
    assert df.storageLevel == StorageLevel.NONE
    assert collect_sorted_rows(df) == [(0,), (2,), (4,)]


def test_overridden_settings_are_restored(spark):
    with overriding(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sondeline.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sondeline.example", None) is None

"""Tests for tables, the catalog, the database and maintenance job idempotency."""

import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from sondeline import schemas
from sondeline.maintenance import repair
from sondeline.maintenance.retention import (
    HourlySummaries,
    build_archive_manifest,
    refresh_from_latest_day,
)
from sondeline.maintenance.rollup import DailyRollup
from sondeline.operators.selection import Selection
from sondeline.plans.quality.jobs import quarantine_messages, validate_samples
from sondeline.sources import database as db
from sondeline.sources.dataset import read_messages, read_samples
from sondeline.sources.tables import BatchTable, DatePartitionedTable, SnapshotTable
from sondeline.sources.timetable import TimeTable
from sondeline.sources.topic import KafkaTopic
from tests.support import at, get_physical_plan, readings, collect_sorted_rows, table

SECONDS_PER_DAY = 86_400


@pytest.fixture
def history(spark, tmp_path) -> DatePartitionedTable:
    """Return a table with readings 1 (previous day), 2 (current day) and 3 (null timestamp)."""
    readings_table = DatePartitionedTable(
        spark, f"{tmp_path}/history", schemas.STORED_READING, "timestamp"
    )
    readings_table.append(
        readings(spark, {"timestamp": at(-SECONDS_PER_DAY)}, {"timestamp": at(0)}, {})
    )
    return readings_table


@pytest.fixture
def database(spark):
    with db.in_process_database(spark) as embedded_db:
        yield embedded_db


def test_snapshot_table_expires_only_versions_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), spark.range(1).schema).publish(
        spark.range(1), "foreign"
    )
    snapshots = SnapshotTable(spark, str(tmp_path), spark.range(1).schema, keep=1)
    for label in ("a", "b", "c"):
        snapshots.publish(snapshots.read().selectExpr("id + 1 AS id"), label)
    assert snapshots.labels() == ["foreign", "c"]
    assert collect_sorted_rows(snapshots.read()) == [(3,)]


def test_failed_append_commits_no_rows_and_can_be_retried(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), spark.range(1).schema)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        batch_table.append(spark.range(4).selectExpr("4 / (3 - id) AS id"), "one")
    assert batch_table.read().count() == 0
    batch_table.append(spark.range(4), "one")
    assert batch_table.read().count() == 4


def test_read_since_prunes_date_partitions(history):
    recent_df = history.read_since(at(-60))
    assert collect_sorted_rows(recent_df, "id") == [(2,)]
    assert all("2025-05-14" in path for path in recent_df.inputFiles())


def test_read_since_prunes_hourly_partitions(spark, tmp_path):
    readings_table = TimeTable(spark, str(tmp_path), schemas.STORED_READING)
    batches = {
        "old": [at(-1)],
        "untimed": [None],
        "empty": [],
        "mixed": [at(-SECONDS_PER_DAY), at(0.25), at(0.5)],
    }
    for batch_id, timestamps in batches.items():
        readings_table.append(
            readings(spark, *({"timestamp": timestamp} for timestamp in timestamps)),
            batch_id,
        )
    readings_table.compact()
    recent_df = readings_table.read_since(at(0.5))
    assert collect_sorted_rows(recent_df, "timestamp") == [(at(0.5),)]
    assert len(recent_df.inputFiles()) == 1
    readings_table.append(readings(spark, {"timestamp": at(9)}), "new")
    assert collect_sorted_rows(readings_table.read_since(at(1)), "timestamp") == [
        (at(9),)
    ]
    assert (
        readings_table.read_since(at(-1)).count() == 4
        and readings_table.read_since(at(10)).isEmpty()
    )


def test_refresh_from_latest_day_preserves_files_in_other_partitions(spark, history):
    other_files = {
        path for path in history.read().inputFiles() if "2025-05-14" not in path
    }
    refresh_from_latest_day(
        history,
        readings(
            spark,
            {"timestamp": at(-SECONDS_PER_DAY), "id": 8},
            {"timestamp": at(5), "id": 9},
        ),
    )
    assert other_files < set(history.read().inputFiles())
    expected = [(None, 1, 3), (date(2025, 5, 13), 1, 1), (date(2025, 5, 14), 1, 9)]
    assert (
        collect_sorted_rows(
            build_archive_manifest(history), "event_date", "readings", "max_id"
        )
        == expected
    )


def test_repair_windows_replaces_all_matching_rows_and_is_idempotent(spark, tmp_path):
    windows_table = DatePartitionedTable(
        spark, str(tmp_path), schemas.WINDOW, "window_start"
    )
    existing_rows = [
        {"window_start": at(second), "sensor_id": sensor_id}
        for second, sensor_id in ((0, None), (0, 1), (-SECONDS_PER_DAY, 1))
    ]
    windows_table.append(table(spark, schemas.WINDOW, existing_rows * 2))
    late_df = readings(
        spark,
        {"timestamp": at(9), "sensor_id": None, "temperature": 4.0},
        {"timestamp": at(60)},
    )
    expected = (
        [(at(-SECONDS_PER_DAY), 1, None)] * 2
        + [(at(0), None, 4.0)]
        + [(at(0), 1, None)] * 2
        + [(at(60), 1, None)]
    )
    for _ in range(2):
        repair.repair_windows(late_df, windows_table)
        assert (
            collect_sorted_rows(
                windows_table.read(), "window_start", "sensor_id", "avg_temp"
            )
            == expected
        )


def test_expire_counts_each_reading_once_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    readings_table = TimeTable(spark, f"{tmp_path}/readings", schemas.STORED_READING)
    readings_table.load(
        readings(
            spark,
            *({"timestamp": at(i), "temperature": float(i)} for i in range(4)),
            {},
        ),
        "history",
    )
    summaries = HourlySummaries(spark, f"{tmp_path}/hourly")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(readings_table, "drop_before", lambda *_: 1 / 0)
        summaries.expire(readings_table, at(2))
    for _ in range(2):
        summaries.expire(readings_table, at(3))
        assert collect_sorted_rows(summaries.read(), "readings", "avg_temp") == [
            (3, 1.0)
        ]
        assert collect_sorted_rows(readings_table.read(), "id") == [(4,), (5,)]
        assert readings_table.version() == 3


def test_daily_rollup_merge_is_idempotent(spark, tmp_path):
    temperatures_by_batch = {"a": [10.0, 10.0, 10.0], "b": [30.0, math.nan]}
    for batch_id in ("a", "b", "b", "a"):
        batch_df = readings(
            spark,
            *(
                {"timestamp": at(0), "temperature": value}
                for value in temperatures_by_batch[batch_id]
            ),
        )
        DailyRollup(spark, str(tmp_path)).merge(batch_df, batch_id)
    summary_df = DailyRollup(spark, str(tmp_path)).read()
    assert collect_sorted_rows(summary_df, "readings", "temp_mean", "action") == [
        (5, 15.0, "updated")
    ]


@pytest.mark.parametrize(
    "job, read",
    [(quarantine_messages, read_messages), (validate_samples, read_samples)],
)
def test_every_row_is_either_accepted_or_quarantined(
    spark, odd_dir, tmp_path, job, read
):
    job(spark, odd_dir, str(tmp_path))
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    row_counts = [
        reader.parquet(f"{tmp_path}/{name}").count()
        for name in ("readings", "quarantine")
    ]
    assert min(row_counts) > 0 and sum(row_counts) == read(spark, odd_dir).count()


def test_database_append_assigns_ids_and_is_idempotent(spark, database):
    readings_table = db.readings_table(database)
    batch_df = readings(
        spark,
        {"timestamp": at(0.000001), "device_type": "🌡" * 50, "humidity": math.nan},
        {},
    )
    for batch_id in ("it's", "it's", "other"):
        readings_table.create()
        readings_table.append(batch_df, batch_id)
    assert collect_sorted_rows(readings_table.read(), "id") == [(1,), (2,), (3,), (4,)]
    expected = {(None, None, None), (at(0.000001), "🌡" * 50, None)}
    assert (
        set(
            collect_sorted_rows(
                readings_table.read(), "timestamp", "device_type", "humidity"
            )
        )
        == expected
    )


def test_database_reads_incrementally_and_resets_batch_history_on_clear(
    spark, database
):
    readings_table = db.readings_table(database)
    bookmark = None
    results = []
    readings_table.create()
    for sensor_id, batch_id in enumerate("aba"):
        if sensor_id == 2:
            readings_table.clear()
        readings_table.append(readings(spark, {"sensor_id": sensor_id}), batch_id)
        added_df, is_full_snapshot, bookmark = readings_table.added_since(bookmark)
        results.append((collect_sorted_rows(added_df, "sensor_id"), is_full_snapshot))
    assert results == [([(0,)], True), ([(1,)], False), ([(2,)], True)]


@pytest.mark.parametrize(
    "violation", [{"device_type": "d" * 51}, {"status": "unknown"}]
)
def test_database_rejects_entire_batch_on_constraint_violation(
    spark, database, violation
):
    readings_table = db.readings_table(database)
    readings_table.create()
    with pytest.raises(Py4JJavaError, match="constraint"):
        readings_table.append(readings(spark, {}, violation), "batch")
    readings_table.append(readings(spark, {}), "batch")
    assert readings_table.read().count() == 1


def test_database_deduplicates_rows_from_retried_tasks(spark, database, monkeypatch):
    readings_table = db.readings_table(database)
    batch_df = readings(spark, {}, {})
    original_save = DataFrameWriter.save

    def save_twice(writer, **options):
        monkeypatch.undo()
        original_save(writer, **options)
        original_save(writer.mode("append"), **options)

    readings_table.create()
    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    readings_table.append(batch_df, "batch")
    assert readings_table.read().count() == 2


def test_database_filters_by_timestamp_and_replaces_nul_characters(spark, database):
    readings_table = db.readings_table(database)
    readings_table.create()
    readings_table.append(
        readings(
            spark, *({"timestamp": at(i), "device_type": "a\0b"} for i in range(40))
        ),
        "batch",
    )
    expected = [(at(i), "a\N{REPLACEMENT CHARACTER}b") for i in range(31, 40)]
    assert (
        collect_sorted_rows(
            readings_table.read_since(at(30.5)), "timestamp", "device_type"
        )
        == expected
    )


def test_selection_filter_is_pushed_down_to_database(database):
    windows_table = db.windows_table(database)
    windows_table.create()
    pushed_filters = get_physical_plan(
        Selection(at(0)).of_windows(windows_table.read())
    ).split("PushedFilters")[1]
    assert "GreaterThanOrEqual(window_end" in pushed_filters


def test_database_loads_settings_from_session_and_hides_password_in_repr(
    spark, monkeypatch
):
    session = spark.newSession()
    assert db.Database.from_settings(session) is None
    # The JDBC URL and credentials are dummy test values.
    session.conf.set("spark.sondeline.jdbc.url", "jdbc:postgresql://db.example/plant")
    session.conf.set("spark.sondeline.jdbc.user", "reader")
    monkeypatch.setenv(db.PASSWORD_ENV_VAR, "not-a-real-password")
    configured_db = db.Database.from_settings(session)
    assert configured_db.properties == {
        "user": "reader",
        "password": "not-a-real-password",
    }
    assert "not-a-real-password" not in repr(configured_db)


def test_kafka_topic_passes_options_to_connector(spark, monkeypatch):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    records_df = table(spark, kafka_schema, [(None, b"{}", 3, 41, at(0))])
    calls = []
    for io_class, method in (
        (DataStreamReader, "load"),
        (DataFrameReader, "load"),
        (DataFrameWriter, "save"),
    ):
        monkeypatch.setattr(
            io_class, method, lambda _, **options: calls.append(options) or records_df
        )
    topic = KafkaTopic(
        spark, "broker.example:9092", "readings", {"minPartitions": "64"}
    )
    assert (
        collect_sorted_rows(topic.subscribe())
        == collect_sorted_rows(topic.read())
        == [(3, 41, at(0), b"{}")]
    )
    topic.publish(records_df)
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }
    assert calls == [
        common_options | {"subscribe": "readings", "startingOffsets": "latest"},
        common_options
        | {
            "subscribe": "readings",
            "startingOffsets": "earliest",
            "endingOffsets": "latest",
        },
        common_options | {"topic": "readings"},
    ]

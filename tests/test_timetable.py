"""Tests for the TimeTable streaming sink: rows and files under compaction, time-range reads and resets."""

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sondeline import schemas
from sondeline.functions.times import DAY
from sondeline.sources import timetable
from sondeline.sources.timetable import TimeTable
from sondeline.streaming.escalations import Escalations
from sondeline.streaming.views import UpdatingWindows
from tests.support import (
    at,
    messages,
    make_payload,
    get_physical_plan,
    readings,
    collect_sorted_rows,
)

SECONDS_PER_HOUR = 3_600


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same table to simulate a process restart."""
    return lambda **options: TimeTable(
        spark, str(tmp_path), schemas.STORED_READING, **options
    )


def make_readings_at(spark, *seconds):
    return readings(
        spark,
        *({"timestamp": None if second is None else at(second)} for second in seconds),
    ).coalesce(1)


def get_input_files(df) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_compaction_preserves_rows_and_rewrites_only_partitions_with_new_data(
    spark, tmp_path, reopen
):
    table = reopen()
    for batch_index, seconds in enumerate(
        [(0, SECONDS_PER_HOUR, None), (1, SECONDS_PER_HOUR + 1, -2e9), ()]
    ):
        table.append(make_readings_at(spark, *seconds), f"stream-{batch_index:010d}")
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    compacted_files = get_input_files(table.read())
    assert (
        collect_sorted_rows(table.read()) == rows_before and len(compacted_files) == 4
    )
    for batch_index in (1, 3):
        table.append(
            make_readings_at(spark, SECONDS_PER_HOUR + 2), f"stream-{batch_index:010d}"
        )
    table.compact()
    assert (
        table.read().count() == 7
        and len(compacted_files & get_input_files(table.read())) == 3
    )
    assert (
        set(tmp_path.rglob("*.parquet")) == get_input_files(table.read())
        and table.leftovers() == []
    )
    recent_df = reopen().read_since(at(SECONDS_PER_HOUR + 1))
    assert (
        collect_sorted_rows(recent_df, "timestamp")
        == [(at(SECONDS_PER_HOUR + 1),), (at(SECONDS_PER_HOUR + 2),)]
        and len(recent_df.inputFiles()) == 1
    )


def test_auto_compaction_limits_directory_count_and_preserves_batch_ids(
    spark, tmp_path, reopen, monkeypatch
):
    monkeypatch.setattr(timetable, "MAX_RECENT_BATCHES", 2)
    table = reopen()
    batch_ids = [f"stream-{i:010d}" for i in range(9)]
    for second, batch_id in enumerate(batch_ids):
        table.append(make_readings_at(spark, second), batch_id)
    # The last two compacted rows are too few to be merged with the six before them.
    assert (
        len(list(tmp_path.glob("compacted-*"))) == 2
        and len(list(tmp_path.glob("recent-*/batch=*"))) == 1
    )
    assert all(map(reopen().has, batch_ids)) and not reopen().has("stream-0000000009")
    assert collect_sorted_rows(reopen().read(), "timestamp") == [
        (at(second),) for second in range(9)
    ]


def test_reopened_table_prunes_partitions_after_ten_thousand_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 8)
    table = TimeTable(session, str(tmp_path), schemas.STORED_READING)
    batch_ids = [f"stream-{i:010d}" for i in range(10_000)]
    for hour in range(4):
        table.append(
            make_readings_at(session, hour * SECONDS_PER_HOUR), batch_ids[hour]
        )
    # Copying batch directories is much faster than running a Spark job per batch.
    batch_dirs = sorted(tmp_path.glob("recent-*/batch=*"))
    for i, batch_id in enumerate(batch_ids[4:]):
        source_dir = batch_dirs[i % 4]
        shutil.copytree(
            source_dir,
            source_dir.with_name(f"batch={batch_id}"),
            ignore=shutil.ignore_patterns("[._]*"),
        )
    table.compact()

    reopened_table = TimeTable(spark, str(tmp_path), schemas.STORED_READING)
    for batch_id in (batch_ids[0], batch_ids[5_000], batch_ids[-1]):
        reopened_table.append(make_readings_at(spark, 3 * SECONDS_PER_HOUR), batch_id)
    recent_df = reopened_table.read_since(at(3 * SECONDS_PER_HOUR))
    assert (recent_df.count(), len(recent_df.inputFiles())) == (
        2_500,
        1,
    ) and reopened_table.read().count() == 10_000
    assert all(
        manifest.stat().st_size < 1_000 for manifest in tmp_path.glob("manifest-*")
    )


def test_files_from_previous_runs_are_orphaned_but_not_deleted(spark, tmp_path, reopen):
    reopen().append(make_readings_at(spark, 0), "one")
    previous_files = set(tmp_path.rglob("*.parquet"))
    table = reopen()
    table.compact()
    table.clear()
    assert table.read().isEmpty() and set(tmp_path.rglob("*.parquet")) == previous_files
    assert table.leftovers() == [str(path.parent) for path in previous_files]
    table.append(make_readings_at(spark, 5), "one")
    assert collect_sorted_rows(table.read(), "timestamp") == [(at(5),)]


def test_drop_before_rewrites_only_partition_containing_cutoff(spark, tmp_path, reopen):
    table = reopen(period=DAY)
    table.load(
        make_readings_at(
            spark, -24 * SECONDS_PER_HOUR, -1, 0, 24 * SECONDS_PER_HOUR, None
        ),
        "history",
    )
    files_before = get_input_files(table.read())
    table.drop_before(at(0))
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("*.parquet")))
    assert (
        collect_sorted_rows(on_disk_df, "id")
        == collect_sorted_rows(table.read(), "id")
        == [(3,), (4,), (5,)]
    )
    assert len(files_before & get_input_files(table.read())) == 2


def test_compaction_merges_updates_so_reads_skip_aggregation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(timetable, "MAX_RECENT_BATCHES", 2)
    windows = UpdatingWindows(spark, f"{tmp_path}/windows")
    escalations = Escalations(spark, f"{tmp_path}/matches")
    batches = [(30, "malfunction"), (20, "warning"), (10, "warning")]
    for batch_index, (second, status) in enumerate(batches):
        batch_df = messages(
            spark,
            make_payload(second, status=status, temperature=second),
            make_payload(-SECONDS_PER_HOUR * (batch_index + 1)),
        )
        windows.revise(batch_df, str(batch_index))
        escalations.match(batch_df, str(batch_index))
        assert ("Aggregate" in get_physical_plan(windows.read())) == (batch_index != 1)
    assert (
        collect_sorted_rows(windows.read_since(at(0)), "readings", "avg_temp")
        == [(3, 20.0)]
        and windows.read().count() == 4
    )
    assert collect_sorted_rows(escalations.read_since(at(0))) == [
        (1, at(30), 2, at(10), at(20))
    ]

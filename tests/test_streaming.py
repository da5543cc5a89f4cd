"""Tests for streaming behavior across micro-batches, restarts and failures."""

import random

import pytest
from sondeline.plans.ingest.jobs import follow_live_topic, run_ingest_service
from sondeline.plans.registry import expected_sql
from sondeline.plans.streams import jobs
from sondeline.sources.dataset import read_messages
from sondeline.sources.tables import BatchTable
from sondeline.streaming import alerts, derived, views
from sondeline.streaming.escalations import Escalations
from tests.support import (
    assert_same_rows,
    at,
    messages,
    make_payload,
    collect_sorted_rows,
    run_sql,
)


def test_follow_live_topic_stores_all_readings_and_drops_only_late_data_from_windows(
    spark, sample_dir
):
    streaming_result = follow_live_topic(spark, sample_dir).toArrow()
    batch_result = run_sql(sample_dir, expected_sql(run_ingest_service))
    reading_columns = (
        "sensor_id",
        "readings",
        "untimed_readings",
        "reading_warnings",
        "reading_malfunctions",
    )
    assert collect_sorted_rows(
        streaming_result, *reading_columns
    ) == collect_sorted_rows(batch_result, *reading_columns)
    assert (
        0.98
        < sum(streaming_result["windows"].to_pylist())
        / sum(batch_result["windows"].to_pylist())
        <= 1
    )


def test_batch_with_earlier_arrival_times_does_not_duplicate_alerts(spark, tmp_path):
    alerts_table = BatchTable(spark, f"{tmp_path}/alerts", alerts.STATUS_CHANGE)
    status_changes = alerts.StatusChanges(spark, f"{tmp_path}/state", alerts_table)
    status_changes.report(
        messages(spark, make_payload(10, status="warning"), first=50), "a"
    )
    status_changes.report(
        messages(spark, make_payload(10), make_payload(11, status="warning")), "b"
    )
    assert collect_sorted_rows(alerts_table.read(), "topic_offset") == [(50,)]


def test_trailing_view_cutoff_is_monotonic_even_when_view_is_empty(spark, tmp_path):
    view = views.TrailingView(spark, str(tmp_path))
    view.refresh(messages(spark, make_payload(0), first=1_000), "a")
    assert view.read().count() == 0
    view.refresh(messages(spark, make_payload(399.999), make_payload(400)), "b")
    assert collect_sorted_rows(view.read(), "cutoff", "readings") == [(at(400), 1)]


def test_sliding_windows_count_a_replayed_batch_once(spark, tmp_path):
    for batch_id, second in (("a", 0), ("a", 0), ("b", 720)):
        metrics = derived.SlidingWindowMetrics(spark, str(tmp_path))
        metrics.advance(messages(spark, make_payload(second)), batch_id)
    assert collect_sorted_rows(metrics.read(), "window_end", "readings") == [
        (at(60 * end_minute), 1) for end_minute in range(1, 11)
    ]


def test_status_changes_keep_state_across_batches_and_ignore_stale_readings_and_replays(
    spark, tmp_path
):
    alerts_table = BatchTable(spark, f"{tmp_path}/alerts", alerts.STATUS_CHANGE)
    first_df = messages(
        spark,
        make_payload(10, status="warning"),
        make_payload(10, status="malfunction"),
    )
    second_df = messages(
        spark,
        make_payload(5),
        make_payload(11, status="warning"),
        make_payload(12),
        first=2,
    )
    for batch_df, batch_id in ((first_df, "a"), (second_df, "b"), (second_df, "b")):
        alerts.StatusChanges(spark, f"{tmp_path}/state", alerts_table).report(
            batch_df, batch_id
        )
    expected = [
        (0, "normal", "warning", "Capteur 1 - WARNING"),
        (4, "warning", "normal", None),
    ]
    assert (
        collect_sorted_rows(
            alerts_table.read(), "topic_offset", "old_status", "new_status", "alert"
        )
        == expected
    )


@pytest.mark.parametrize(
    "view, take_in, job",
    [
        (views.SensorStates, views.SensorStates.upsert, jobs.stream_sensor_state),
        (views.TrailingView, views.TrailingView.refresh, jobs.live_feed_refresh_stream),
        (
            views.UpdatingWindows,
            views.UpdatingWindows.revise,
            jobs.stream_revised_windows,
        ),
        (Escalations, Escalations.match, jobs.stream_warning_escalations),
    ],
)
def test_views_handle_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path, view, take_in, job
):
    batches = list(
        enumerate(read_messages(spark, odd_dir).randomSplit([5.0, 3.0, 2.0], seed=1))
    )
    random.Random(2).shuffle(batches)
    for batch_index, batch_df in batches + batches[-1:]:
        take_in(view(spark, str(tmp_path)), batch_df, f"batch-{batch_index}")
    assert_same_rows(
        collect_sorted_rows(view(spark, str(tmp_path)).read()),
        collect_sorted_rows(run_sql(odd_dir, expected_sql(job))),
    )


def test_escalations_match_across_midnight_and_tolerate_extreme_timestamps(
    spark, tmp_path
):
    escalations = Escalations(spark, str(tmp_path))
    midnight = -7_200
    extreme_timestamps = ("0001-01-01T00:00:00.0", "9999-12-31T23:59:59.9")
    extreme_payloads = [
        make_payload(0, timestamp=timestamp, status="warning")
        for timestamp in extreme_timestamps
    ]
    escalations.match(
        messages(
            spark, make_payload(midnight + 60, status="malfunction"), *extreme_payloads
        ),
        "a",
    )
    escalations.match(
        messages(spark, make_payload(midnight - 60, status="warning")), "b"
    )
    assert collect_sorted_rows(escalations.read()) == [
        (1, at(midnight + 60), 1, at(midnight - 60), at(midnight - 60))
    ]

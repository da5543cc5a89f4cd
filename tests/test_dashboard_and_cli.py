"""Tests for the dashboard views and the end-to-end CLI pipeline."""

from datetime import UTC

import pytest

from sondeline import dashboard
from sondeline.cli import main
from sondeline.dashboard import live_view, trend_view
from sondeline.operators.selection import Selection, list_sensors
from sondeline.sources.dataset import read_readings, read_windows
from tests.support import at, readings, collect_sorted_rows


def test_selection_truncates_cutoff_to_seconds_and_has_no_upper_bound(spark):
    selection = Selection(at(60.9), minutes=1, sensor_id=0)
    timestamps = (at(-0.000001), at(0), at(9_999), None)
    readings_df = readings(
        spark,
        *({"timestamp": timestamp, "sensor_id": 0} for timestamp in timestamps),
        {"timestamp": at(1)},
    )
    assert selection.cutoff == at(0).replace(tzinfo=UTC)
    assert collect_sorted_rows(selection.of_readings(readings_df), "id") == [(2,), (3,)]


@pytest.mark.parametrize(
    "view, read", [(live_view, read_readings), (trend_view, read_windows)]
)
def test_panels_filter_by_selection_and_preserve_schema_when_empty(
    spark, odd_dir, view, read
):
    panels = view(read(spark, odd_dir), Selection(at(0), 60, sensor_id=7))
    empty_panels = view(read(spark, odd_dir), Selection(at(86_400)))
    for name, panel in panels.items():
        assert (
            not panel.isEmpty()
            and empty_panels[name].isEmpty()
            and empty_panels[name].dtypes == panel.dtypes
        )
        if "sensor_id" in panel.columns:
            assert panel.filter("sensor_id <> 7").isEmpty()

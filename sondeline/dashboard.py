"""The dashboard's live and trend views, each published as a set of panel tables on every refresh.

Rendering is left to downstream consumers. Nothing is collected to the driver, so a view can be of any size.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sondeline.operators import charts, latest, trends
from sondeline.operators.selection import Selection, list_sensors
from sondeline.session import cached, run_in_parallel
from sondeline.sources.database import DatabaseTable
from sondeline.sources.tables import RECENT_VERSIONS, SnapshotTable
from sondeline.sources.timetable import TimeTable

View = dict[str, DataFrame]

_LOG = logging.getLogger(__name__)


def live_view(readings: DataFrame, selection: Selection) -> View:
    """Build the live panels from the selected readings."""
    selected = selection.of_readings(readings)
    fleet_tiles = latest.fleet_tiles(selected, selection.as_of, [selection.minutes])
    return {
        **({"fleet_tiles": fleet_tiles} if selection.sensor_id is None else {}),
        "summary": latest.build_live_summary(selected, selection.as_of),
        "tiles": latest.build_sensor_tiles(selected),
        "batteries": latest.compute_battery_stats(selected),
        "reading_lines": charts.reading_lines(selected),
        "map_points": charts.map_points(selected),
        "co2_heatmap": charts.build_co2_heatmap(selected),
        "status_timeline": charts.status_points(selected),
    }


def trend_view(windows: DataFrame, selection: Selection) -> View:
    """Build the trend panels from the selected windows."""
    selected = selection.of_windows(windows)
    return {
        "statistics": trends.with_warning_share(
            trends.compute_sensor_statistics(selected)
        ),
        "window_lines": charts.window_lines(selected),
        "correlations": trends.compute_correlation_matrix(selected),
    }


class DashboardStore:
    """A directory with one snapshot table per panel. Each refresh replaces the previous snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._panels: dict[str, SnapshotTable] = {}
        self._bookmark: tuple | None = None

    def refresh_sensors(self, readings: TimeTable | DatabaseTable) -> None:
        """Publish the list of sensors available for selection.

        Only the first call scans the full history. Later calls incrementally add sensors from new rows.
        """
        new_rows, is_full_scan, bookmark = readings.added_since(self._bookmark)
        if bookmark == self._bookmark:
            sensors = self.read("sensors")
        elif is_full_scan:
            sensors = list_sensors(new_rows)
        else:
            sensors = list_sensors(
                self.read("sensors")
                .select("sensor_id")
                .union(new_rows.select("sensor_id"))
            )
        self._publish({"sensors": sensors})
        self._bookmark = bookmark

    def refresh_live(self, readings: DataFrame, selection: Selection) -> None:
        """Publish the live panels from a single scan of the readings."""
        self._refresh(live_view, selection.of_readings(readings), selection)

    def refresh_trends(self, windows: DataFrame, selection: Selection) -> None:
        """Publish the trend panels from a single scan of the windows."""
        self._refresh(trend_view, selection.of_windows(windows), selection)

    def read(self, panel: str) -> DataFrame:
        """Read the panel snapshot last published by this instance."""
        return self._panels[panel].read()

    def _refresh(
        self,
        build_view: Callable[[DataFrame, Selection], View],
        df: DataFrame,
        selection: Selection,
    ) -> None:
        with cached(df):
            # count() materializes the cache; otherwise the concurrent panel queries would each scan the source.
            _LOG.info(
                "Refreshing %s from %d rows since %s",
                build_view.__name__,
                df.count(),
                selection.cutoff,
            )
            self._publish(build_view(df, selection))

    def _publish(self, view: View) -> None:
        for name, df in view.items():
            if name not in self._panels:
                self._panels[name] = SnapshotTable(
                    self._spark, f"{self._path}/{name}", df.schema, RECENT_VERSIONS
                )
        run_in_parallel(
            self._spark,
            *(partial(self._panels[name].publish, df) for name, df in view.items()),
        )

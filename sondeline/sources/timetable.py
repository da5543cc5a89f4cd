"""A Parquet table for streaming appends, compacted into a few files per hourly or daily partition.

    manifest-V.json                 lists the compacted parts and their batches; the highest V is current
    recent-V/batch=NAME/            uncompacted batches appended since that manifest
    compacted-ID/period=N/          rows in the Nth period since the epoch

Changes are committed by writing a manifest, so a crash leaves the table unchanged. Readers list only the
manifests and a bounded number of recent batches, regardless of how much history the table holds.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sondeline.functions.times import EPOCH, HOUR, floor_time, to_utc, to_micros
from sondeline.sources.folders import Folder, conform_to_schema, create_empty_df
from sondeline.sources.tables import IncrementalRead, validate_name

# Sentinel period for rows with a null timestamp. It sorts before all other periods.
NULL_TIME_PERIOD = -(1 << 62)
MAX_RECENT_BATCHES = 24

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Part:
    period: int
    folder: str
    rows: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    resets: int = 0
    parts: Sequence[_Part] = ()
    # Streaming batch IDs are consecutive, so only the first and last ID of each series are stored.
    series: dict[str, Sequence[int]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"manifest-{self.version:010d}.json"

    @property
    def recent(self) -> str:
        return f"recent-{self.version:010d}"

    def holds(self, batch: str) -> bool:
        series, batch_id = _parse_batch_name(batch)
        return (
            series in self.series
            and self.series[series][0] <= batch_id <= self.series[series][1]
        )

    def followed_by(
        self, parts: Sequence[_Part], batches: Iterable[str]
    ) -> "_Manifest":
        series = dict(self.series)
        for name, batch_id in map(_parse_batch_name, batches):
            batch_ids = [*series.get(name, ()), batch_id]
            series[name] = min(batch_ids), max(batch_ids)
        return replace(self, version=self.version + 1, parts=parts, series=series)


class TimeTable:
    """A single-writer table partitioned by periods of its ``time`` column, with idempotent batch appends.

    If ``merge`` is set, rows are partial aggregates that it combines within a period on compaction and on read.

    Superseded files are deleted only if this instance wrote them. Files from earlier runs remain on disk
    unreferenced, and :meth:`leftovers` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str = "timestamp",
        period: timedelta = HOUR,
        merge: Transform | None = None,
    ):
        self.schema = schema
        self.time = time
        self._period = period
        self._merge = merge
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._folder.create()

    def has(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        manifest = self._manifest()
        return manifest.holds(batch) or self._folder.has(
            f"{manifest.recent}/batch={validate_name(batch)}"
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append the batch without a shuffle, unless it is already committed.

        Compaction runs every ``MAX_RECENT_BATCHES`` batches. Unless ``merge`` is set, it is size-tiered, so a
        row is rewritten a logarithmic number of times even in a partition that keeps growing.
        """
        if self.has(batch):
            return
        manifest = self._manifest()
        self._folder.create(manifest.recent)
        self._folder.add(
            f"{manifest.recent}/batch={batch}", conform_to_schema(df, self.schema)
        )
        if len(self._recent(manifest)) >= MAX_RECENT_BATCHES:
            self._rewrite(whole_periods=self._merge is not None)

    def append_missing(
        self, df: DataFrame, key: Sequence[str], batch: str | None = None
    ) -> None:
        """Append only the rows whose key is not already in their partition. Key comparison is null-safe."""
        existing_keys_df = self.read_periods_of(df).select(
            F.struct(*key).alias("_stored")
        )
        missing_df = df.join(
            existing_keys_df, F.struct(*key) == F.col("_stored"), "left_anti"
        )
        self.append(missing_df, batch or uuid.uuid4().hex)

    def load(self, df: DataFrame, batch: str) -> None:
        """Combine :meth:`append` and :meth:`compact` in a single write. Evaluates ``df`` twice."""
        if not self.has(batch):
            self._rewrite(added={batch: conform_to_schema(df, self.schema)})

    def compact(self) -> None:
        """Compact each partition into as few files as its size allows, skipping those already compacted."""
        fragmented_periods = [
            period for period, folders in self.layout().items() if len(folders) > 1
        ]
        if fragmented_periods or self._recent(self._manifest()):
            self._rewrite(fragmented_periods)

    def remove(self, df: DataFrame, key: Sequence[str]) -> None:
        """Delete the rows that match ``df`` on ``key``, rewriting only the partitions that ``df`` covers."""
        if periods := self._count_by_period(df):
            self.compact()
            self._rewrite(
                periods,
                keep=lambda stored_df: stored_df.join(df, list(key), "left_anti"),
            )

    def drop_before(self, cutoff: datetime) -> None:
        """Delete compacted rows older than ``cutoff``. Only a partition that spans the cutoff needs rewriting."""
        cutoff_period, remainder = divmod(to_utc(cutoff) - EPOCH, self._period)
        self._rewrite(
            [cutoff_period] if remainder else [],
            keep=lambda stored_df: stored_df.filter(
                F.isnull(self.time) | (F.col(self.time) >= to_utc(cutoff))
            ),
            dropped=range(NULL_TIME_PERIOD + 1, cutoff_period),
        )

    def clear(self) -> None:
        """Empty the table and reset its batch history, so any batch can be written again."""
        manifest = self._manifest()
        self._publish(manifest, _Manifest(manifest.version + 1, manifest.resets + 1))

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read_periods(lambda period: True)

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows at or after ``start_time``, pruning earlier partitions."""
        first_period = (to_utc(start_time) - EPOCH) // self._period
        return self._read_periods(lambda period: period >= first_period).filter(
            F.col(self.time) >= to_utc(start_time)
        )

    def read_periods_of(self, df: DataFrame) -> DataFrame:
        """Read all recent batches plus the compacted partitions that ``df`` covers."""
        periods = self._count_by_period(df) if self._manifest().parts else ()
        return self._read_periods(lambda period: period in periods)

    def added_since(self, bookmark: tuple | None) -> IncrementalRead:
        """Read the rows added since the bookmark. Newly compacted parts are read in full, so rows may repeat."""
        manifest = self._manifest()
        folders = frozenset(self._folders(manifest))
        is_full_read = bookmark is None or bookmark[0] != manifest.resets
        new_folders = folders if is_full_read else folders - bookmark[1]
        return IncrementalRead(
            self._scan(sorted(new_folders)), is_full_read, (manifest.resets, folders)
        )

    def period_of(self) -> Column:
        """Return a column expression for each row's period number."""
        start_us = F.unix_micros(floor_time(self.time, self._period))
        return F.coalesce(
            F.call_function("div", start_us, F.lit(to_micros(self._period))),
            F.lit(NULL_TIME_PERIOD),
        )

    def layout(self) -> dict[int, list[str]]:
        """Map each compacted period to its directories."""
        folders_by_period: dict[int, list[str]] = {}
        for part in self._manifest().parts:
            folders_by_period.setdefault(part.period, []).append(part.folder)
        return folders_by_period

    def version(self) -> int:
        """Return the manifest version, which increases whenever the compacted data changes."""
        return self._manifest().version

    def leftovers(self) -> list[str]:
        """List orphaned data directories from earlier runs. They are unreferenced and safe to delete."""
        on_disk = [
            *self._folder.paths("recent-*/batch="),
            *self._folder.paths("compacted-*/period="),
        ]
        return [
            self._folder / name
            for name in sorted(set(on_disk) - set(self._folders(self._manifest())))
        ]

    def _manifest(self) -> _Manifest:
        if not (names := self._folder.names("manifest-")):
            return _Manifest()
        manifest_data = json.loads(self._folder.read_text(names[-1]))
        return _Manifest(
            **manifest_data
            | {"parts": [_Part(**part) for part in manifest_data["parts"]]}
        )

    def _recent(self, manifest: _Manifest) -> list[str]:
        return self._folder.paths(f"{manifest.recent}/batch=")

    def _folders(self, manifest: _Manifest) -> list[str]:
        return [*(part.folder for part in manifest.parts), *self._recent(manifest)]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        spark = self._folder.spark
        paths = [self._folder / name for name in folders]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self.schema)
        )

    def _count_by_period(self, df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self.period_of()).count().collect())

    def _read_periods(self, wanted: Callable[[int], bool]) -> DataFrame:
        manifest = self._manifest()
        parts = [part for part in manifest.parts if wanted(part.period)]
        recent_folders = self._recent(manifest)
        if not (self._merge and recent_folders):
            return self._scan([*(part.folder for part in parts), *recent_folders])
        affected_periods = self._count_by_period(self._scan(recent_folders))
        unmerged_df = self._scan(
            [
                *(part.folder for part in parts if part.period in affected_periods),
                *recent_folders,
            ]
        )
        unchanged_df = self._scan(
            part.folder for part in parts if part.period not in affected_periods
        )
        return unchanged_df.unionByName(self._merge(unmerged_df))

    def _rewrite(
        self,
        periods: Collection[int] = (),
        whole_periods: bool = True,
        added: dict[str, DataFrame] | None = None,
        keep: Transform = lambda stored_df: stored_df,
        dropped: Collection[int] = (),
    ) -> None:
        """Compact the recent and ``added`` batches with existing parts from their periods and from ``periods``.

        ``keep`` filters the rows of those existing parts.
        """
        manifest = self._manifest()
        recent_folders = self._recent(manifest)
        df = self._scan(recent_folders)
        batches = [folder.partition("batch=")[2] for folder in recent_folders]
        for batch, batch_df in (added or {}).items():
            df = df.union(batch_df)
            batches = [*batches, batch]
        counts = self._count_by_period(df)
        retained_parts, folders_to_merge = [], []
        for part in reversed(
            [part for part in manifest.parts if part.period not in dropped]
        ):
            should_merge = part.period in counts and (
                whole_periods or part.rows <= 2 * counts[part.period]
            )
            if should_merge or part.period in periods:
                counts[part.period] = counts.get(part.period, 0) + part.rows
                folders_to_merge.append(part.folder)
            else:
                retained_parts.append(part)
        new_parts = (
            self._write_parts(
                df.unionByName(keep(self._scan(folders_to_merge))), counts
            )
            if counts
            else []
        )
        self._publish(
            manifest,
            manifest.followed_by([*reversed(retained_parts), *new_parts], batches),
        )

    def _write_parts(self, df: DataFrame, counts: dict[int, int]) -> list[_Part]:
        with_period_df = (self._merge(df) if self._merge else df).withColumn(
            "period", self.period_of()
        )
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        sorted_df = with_period_df.hint("rebalance", "period").sortWithinPartitions(
            "period", self.time
        )
        name = f"compacted-{uuid.uuid4().hex[:12]}"
        self._folder.reveal(self._folder.draft(sorted_df, "period"), name)
        folders = {
            int(folder.partition("period=")[2]): folder
            for folder in self._folder.paths(f"{name}/period=")
        }
        return [
            _Part(period, folder, counts[period]) for period, folder in folders.items()
        ]

    def _publish(self, old: _Manifest, new: _Manifest) -> None:
        self._folder.add_text(new.name, json.dumps(asdict(new)))
        old_paths, new_paths = (
            {
                name
                for folder in self._folders(manifest)
                for name in (folder, folder.partition("/")[0])
            }
            for manifest in (old, new)
        )
        for name in sorted(old_paths - new_paths | {old.name}, reverse=True):
            self._folder.remove_own(name)


def _parse_batch_name(batch: str) -> tuple[str, int]:
    """Split a streaming batch name into its series prefix and batch ID. Any other name is its own series."""
    match = re.fullmatch(r"(.*-)(\d{10})", batch)
    return (match[1], int(match[2])) if match else (batch, 0)

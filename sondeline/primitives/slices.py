"""Range partitioning of large groups into contiguous slices, so that ordered operations run in parallel.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window sends the whole
table to one task. Time buckets do not fix this skew, because a high-volume sensor can put any number of rows
in one bucket, or at one timestamp. Slice boundaries are sampled from the data instead. Their placement
affects only load balancing, never results.

``repartitionByRange`` works similarly, but resamples its boundaries whenever a plan is evaluated. Two
passes over a table would share the same boundaries only if all its rows were materialized.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from sondeline.session import get_shuffle_partitions

SLICE, IS_COPY = "_slice", "_is_copy"

# A task buffers all of its rows once per sort, so a larger table gets more tasks instead of larger ones.
ROWS_PER_TASK = 200_000
SLICES_PER_TASK = 16
MAX_BOUNDARIES = 16_384
# Sampling several keys per boundary makes slice sizes more uniform.
_SAMPLES_PER_BOUNDARY = 4
# Only one in this many keys is eligible for sampling, so that a small table is not split into tiny slices.
_KEYS_PER_SAMPLE = 16

Key = tuple[int | None, ...]


class Slices:
    """A range partitioner that splits groups into similarly sized slices, in ascending order with nulls first.

    The ``by`` and ``order`` columns must hold integers, booleans or timestamps. Together they should uniquely
    identify a row, since rows with equal keys have no defined order and cannot be split across slices.

    The constructor runs one aggregation over those columns of ``df``, and a second if the data needs more
    tasks than the session has shuffle partitions. This yields at most ``MAX_BOUNDARIES`` boundaries regardless
    of table size. The instance can then be reused for any DataFrame with the same columns.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: Sequence[str]):
        self.by = list(by)
        self.order = list(order)
        key_cols = [
            _as_integer(df, name).alias(f"k{i}")
            for i, name in enumerate(self.by + self.order)
        ]
        group_hash = F.xxhash64(F.lit(0), *key_cols[: len(self.by)])
        keys_df = df.select(group_hash.alias("group"), *key_cols)
        num_partitions = get_shuffle_partitions(df.sparkSession)
        boundaries, row_count = _choose_boundaries(keys_df, num_partitions)
        self._tasks = math.ceil(row_count / ROWS_PER_TASK)
        if self._tasks > num_partitions:
            boundaries, _ = _choose_boundaries(keys_df, self._tasks)
        self.has_cuts = bool(boundaries)
        self.in_cut_group = group_hash.isin(sorted(boundaries))
        self._rows = df
        self._key = F.when(self.in_cut_group, F.struct(*key_cols))
        self._cuts = _sort_nulls_first(
            [
                boundary
                for group_boundaries in boundaries.values()
                for boundary in group_boundaries
            ]
        )
        self._search = _binary_search(self._cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in each group's sort order."""
        return self._searched(df).drop("_key")

    def overlapping(self) -> DataFrame:
        """Return the DataFrame that the boundaries were sampled from, with ``SLICE`` and ``IS_COPY``.

        Every boundary is the key of one of its rows. That row ends its slice, and a copy of it starts the next.
        """
        is_boundary = (
            F.col("_key") == F.get(_key_array(self._cuts), SLICE)
            if self._cuts
            else F.lit(False)
        )
        return (
            self._searched(self._rows)
            .withColumn(
                IS_COPY,
                F.explode(
                    F.when(is_boundary, F.lit([False, True])).otherwise(F.lit([False]))
                ),
            )
            .withColumn(SLICE, F.col(SLICE) + F.col(IS_COPY).cast("int"))
            .drop("_key")
        )

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by group and the existing ``SLICE`` column, averaging at most ``ROWS_PER_TASK`` rows per task."""
        spark = sliced_df.sparkSession
        # Without boundaries the slice is a constant. Windows drop it from their partition key and would shuffle again.
        partition_cols = self.by if self.by and not self.has_cuts else [*self.by, SLICE]
        if self._tasks <= min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return sliced_df.repartition(*partition_cols)
        # Without an explicit count, Spark never adds partitions, and coalesces them by compressed size.
        return sliced_df.repartition(self._tasks, *partition_cols)

    def _searched(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({"_key": self._key, SLICE: F.lit(0)})
        for step in self._search:
            df = df.withColumn(SLICE, step)
        return df


def _as_integer(df: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return F.unix_micros(name) if is_timestamp else F.col(name).cast("long")


def _choose_boundaries(
    keys_df: DataFrame, num_tasks: int
) -> tuple[dict[int, list[Key]], int]:
    """Sample keys uniformly and return the boundaries of each group larger than a slice, plus the estimated row count."""
    sample_size = _SAMPLES_PER_BOUNDARY * min(
        SLICES_PER_TASK * num_tasks, MAX_BOUNDARIES
    )
    sample_df = (
        keys_df.withColumn("lot", F.xxhash64(*keys_df.columns))
        .withColumn("hash_class", F.pmod("lot", F.lit(sample_size * _KEYS_PER_SAMPLE)))
        .filter(F.col("hash_class") < sample_size)
        .groupBy("hash_class")
        .agg(F.count("*"), *(F.min_by(name, "lot") for name in keys_df.columns))
    )
    samples_by_group = defaultdict(list)
    row_count = 0
    for _, bucket_size, group_hash, *key in sample_df.collect():
        samples_by_group[group_hash].append(tuple(key))
        row_count += bucket_size * _KEYS_PER_SAMPLE
    boundaries = {
        group_hash: _sort_nulls_first(samples)[
            _SAMPLES_PER_BOUNDARY::_SAMPLES_PER_BOUNDARY
        ]
        for group_hash, samples in samples_by_group.items()
        if len(samples) > _SAMPLES_PER_BOUNDARY
    }
    return boundaries, row_count


def _sort_nulls_first(keys: list[Key]) -> list[Key]:
    return sorted(keys, key=lambda key: [(part is not None, part or 0) for part in key])


def _binary_search(boundaries: list[Key]) -> list[Column]:
    """Build an unrolled binary search that sets ``SLICE`` to the number of sorted boundaries below ``_key``.

    Each step computes one bit: the first compares with the median boundary, the second with one of the two
    quartiles, and so on. Separate projections support codegen, unlike a loop in a higher-order function.
    """
    slice_index = F.col(SLICE)
    steps = []
    shifted_index = slice_index * 2
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        pivot = F.get(_key_array(boundaries[stride - 1 :: 2 * stride]), slice_index)
        steps.append(shifted_index + F.when(F.col("_key") > pivot, 1).otherwise(0))
    return steps


def _key_array(keys: list[Key]) -> Column:
    """Return the keys as a constant array. Passing them as JSON takes one JVM call instead of one per value."""
    names = [f"k{i}" for i in range(len(keys[0]))]
    fields = ", ".join(f"{name} long" for name in names)
    return F.from_json(
        F.lit(json.dumps([dict(zip(names, key)) for key in keys])),
        f"array<struct<{fields}>>",
    )

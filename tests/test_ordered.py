"""Test sliced window operations, run detection, smoothing and lookbacks against pure-Python references."""

import random
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from sondeline.functions.times import MINUTE, to_micros
from sondeline.functions.totals import max_of, sum_of
from sondeline.primitives.lookback import with_lookback_columns
from sondeline.primitives.ordered import (
    RunningAggregate,
    with_running_aggregates,
    row_number,
    top_n_per_group,
    with_previous,
)
from sondeline.primitives.runs import find_runs
from sondeline.primitives.slices import MAX_BOUNDARIES, SLICE, Slices
from sondeline.primitives.smoothing import exponential_smoothing
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

SERIES_SCHEMA = "key long, step long, value long"


@pytest.fixture(scope="module")
def series() -> dict[int | None, list[int | None]]:
    """Generate ordered values by key for a few long series and many short ones."""
    rng = random.Random(1)
    lengths = {5: 3_000, None: 1_000, -2: 600} | {
        key: rng.randint(1, 4) for key in range(10, 60)
    }
    values_by_key = {
        key: [rng.choice((1, 1, 1, 2, 9, None)) for _ in range(length)]
        for key, length in lengths.items()
    }
    values_by_key[5][200:700] = [4] * 500
    return values_by_key


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    return table(spark, SERIES_SCHEMA, random.Random(2).sample(records, len(records)))


def test_only_long_series_are_split_into_multiple_slices(rows):
    sliced_df = Slices(rows, ["key"], ["step"]).assign(rows)
    slice_counts = dict(
        collect_sorted_rows(sliced_df.groupBy("key").agg(F.count_distinct(SLICE)))
    )
    assert all(
        count > 5 if key in (5, None, -2) else count == 1
        for key, count in slice_counts.items()
    )


def test_with_previous_returns_each_row_once_with_lagged_values(rows, series):
    expected = [
        (key, step, value, *((step - 1, values[step - 1]) if step else (None, None)))
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    assert_same_rows(
        collect_sorted_rows(with_previous(rows, ["key"], ["step"], ["step", "value"])),
        expected,
    )


def test_running_aggregates_span_slice_boundaries(rows, series):
    result_df = with_running_aggregates(
        rows,
        ["key"],
        ["step"],
        number=row_number(),
        total=RunningAggregate(sum_of("value")),
        highest_later=RunningAggregate(max_of("value"), ahead=True, inclusive=False),
    )
    expected = []
    for key, values in series.items():
        for step, value in enumerate(values):
            total = sum(filter(None, values[: step + 1])) or None
            max_following = max(filter(None, values[step + 1 :]), default=None)
            expected.append((key, step, value, step + 1, total, max_following))
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_row_number_without_partition_keys_is_global_with_nulls_first(rows):
    numbered_rows = collect_sorted_rows(
        with_running_aggregates(rows, [], ["key", "step"], number=row_number())
    )
    assert [row[-1] for row in numbered_rows] == list(range(1, len(numbered_rows) + 1))


def test_skewed_key_with_identical_timestamps_is_split_into_small_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    skewed_df = spark.range(90_000).select(
        "id", key.alias("key"), F.lit(0).alias("time")
    )
    slice_sizes_df = (
        Slices(skewed_df, ["key"], ["time", "id"])
        .assign(skewed_df)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 10


def test_slices_preserve_sort_order_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4_000)
    large_df = session.range(5_000_000, numPartitions=4)
    sliced_df = Slices(large_df, [], ["id"]).assign(large_df)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    slice_ranges = collect_sorted_rows(
        sliced_df.groupBy(SLICE).agg(F.min("id"), F.max("id"))
    )
    assert 10_000 < len(slice_ranges) <= MAX_BOUNDARIES + 1
    assert all(
        previous[2] + 1 == current[1] for previous, current in pairwise(slice_ranges)
    )


@pytest.mark.parametrize("groups", [1, 5_000])
@pytest.mark.parametrize("running", [True, False])
def test_large_input_uses_more_tasks_than_configured_shuffle_partitions(
    spark, groups, running
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    large_df = session.range(2_000_000).withColumn("key", F.col("id") % groups)
    if running:
        lagged_df = with_running_aggregates(
            large_df,
            ["key"],
            ["id"],
            previous_id=RunningAggregate(max_of("id"), inclusive=False),
        )
    else:
        lagged_df = with_previous(large_df, ["key"], ["id"], ["id"])
    is_correct = F.col("previous_id").eqNullSafe(
        F.when(F.col("id") >= groups, F.col("id") - groups)
    )
    partition_stats = collect_sorted_rows(
        lagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(is_correct)
        )
    )
    _, partition_sizes, correct_counts = zip(*partition_stats)
    assert sum(correct_counts) == sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 500_000


def test_slice_size_stays_bounded_for_long_series(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    large_df = session.range(5_000_000)
    slice_sizes_df = (
        Slices(large_df, [], ["id"]).assign(large_df).groupBy(SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 100_000


@pytest.mark.parametrize("min_length", [1, 2, 4])
def test_runs_are_merged_across_slice_boundaries(rows, series, min_length):
    tracks = [F.col("value"), F.coalesce("value", F.lit(0))]
    slices = Slices(rows, ["key"], ["step"])
    runs_df = find_runs(
        slices.assign(rows), slices, tracks, F.col("value") != 2, min_length
    )
    expected = []
    for key, values in series.items():
        nulls_dropped = [
            (step, value) for step, value in enumerate(values) if value is not None
        ]
        nulls_as_zero = [(step, value or 0) for step, value in enumerate(values)]
        for track, points in enumerate((nulls_dropped, nulls_as_zero)):
            candidate_runs = [list(run) for _, run in groupby(points, itemgetter(1))]
            for run, next_run in pairwise([*candidate_runs, [(None, None)]]):
                (first_step, value), (last_step, _) = run[0], run[-1]
                if value != 2 and len(run) >= min_length:
                    expected.append(
                        (
                            key,
                            first_step,
                            track,
                            value,
                            last_step,
                            len(run),
                            *next_run[0],
                        )
                    )
    assert_same_rows(collect_sorted_rows(runs_df), expected)


def test_top_n_per_group_applies_limit_before_shuffle(rows, series):
    top_df = top_n_per_group(rows, ["key"], [F.desc("step")], 2)
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]
    expected = [
        (key, len(values) - rank, rank)
        for key, values in series.items()
        for rank in (1, 2)[: len(values)]
    ]
    assert_same_rows(collect_sorted_rows(top_df, "key", "step", "position"), expected)


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_smoothing_matches_recurrence_after_extreme_outlier(spark, alpha):
    rng = random.Random(3)
    levels = {
        1: [rng.uniform(300, 900) for _ in range(9_000)],
        2: [5.0],
        3: [0.0, 10.0, 10.0],
    }
    levels[1][100] = 1e250
    records = [
        (key, step, level)
        for key, values in levels.items()
        for step, level in enumerate(values)
    ]
    smoothed_df = exponential_smoothing(
        table(spark, "key long, step long, level double", records),
        ["key"],
        ["step"],
        "level",
        alpha,
    )
    expected = [
        (key, step, result)
        for key, values in levels.items()
        for step, result in enumerate(
            accumulate(values, lambda acc, x: alpha * x + (1 - alpha) * acc)
        )
    ]
    assert_same_rows(
        collect_sorted_rows(smoothed_df, "key", "step", "smoothed"), expected
    )


def test_lookback_spans_time_bucket_boundaries(spark):
    minutes = sorted(random.Random(4).sample(range(400), 250))

    def count_preceding(window):
        return {
            "earlier": F.count("*").over(
                window.rangeBetween(-3 * to_micros(MINUTE), -1)
            )
        }

    events_df = table(
        spark, "key long, time timestamp", [(1, at(60 * minute)) for minute in minutes]
    )
    expected = [
        (
            1,
            at(60 * current),
            sum(current - 3 <= minute < current for minute in minutes),
        )
        for current in minutes
    ]
    assert (
        collect_sorted_rows(
            with_lookback_columns(
                events_df, ["key"], "time", 3 * MINUTE, count_preceding
            )
        )
        == expected
    )

"""Test range aggregates against a nested loop, and lookup joins below and above the broadcast threshold."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sondeline.functions.totals import count_of, min_of, sum_of
from sondeline.primitives.joins import BROADCAST_BYTES_SETTING, join_lookup, salted_join
from sondeline.primitives.ranges import (
    range_totals,
    totals_so_far,
    with_trailing_aggregates,
)
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

SPAN = timedelta(minutes=5)


def random_time(rng: random.Random):
    return at(rng.randrange(0, 9_000, 60) + rng.choice((0, 0, 1e-6, -1e-6, 0.5, 17)))


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(5)
    random_events = [
        (rng.choice((1, 1, 2)), random_time(rng), rng.choice((None, rng.random())))
        for _ in range(800)
    ]
    return (
        random_events
        + [(1, at(600), 1e300), (1, None, 1.0)]
        + [(2, at(1_200), 2.0)] * 300
    )


@pytest.fixture(scope="module")
def probes() -> list[tuple]:
    rng = random.Random(6)
    end_times = [random_time(rng) for _ in range(300)]
    durations = (
        timedelta(seconds=duration)
        for duration in rng.choices((-5, 0, 1, 59, 60, 61, 3_600, 8_000), k=300)
    )
    return [
        (i, rng.choice((1, 2, 3)), (end - duration).replace(microsecond=0), end)
        for i, (end, duration) in enumerate(zip(end_times, durations))
    ]


def trailing_totals_of_two_tables(probes, events, *arguments):
    return with_trailing_aggregates(
        probes.unionByName(events, allowMissingColumns=True),
        *arguments,
        is_probe=F.isnotnull("id"),
    )


@pytest.mark.parametrize(
    "compute, extent, first_covered",
    [
        (totals_so_far, (), lambda start, end: at(-1e6)),
        (trailing_totals_of_two_tables, (SPAN,), lambda start, end: end - SPAN),
        (range_totals, ("start",), lambda start, end: start),
    ],
)
def test_range_aggregates_match_nested_loop_reference(
    spark, probes, events, compute, extent, first_covered
):
    aggregates = {
        "events": count_of(),
        "total": sum_of("value"),
        "least": min_of("value"),
    }
    result_df = compute(
        table(spark, "id long, key long, start timestamp, time timestamp", probes),
        table(spark, "key long, time timestamp, value double", events),
        ["key"],
        "time",
        *extent,
        aggregates,
    )
    expected = []
    for probe_id, key, start, end in probes:
        lower_bound = first_covered(start, end)
        in_range = [
            value
            for event_key, event_time, value in events
            if event_key == key and event_time and lower_bound <= event_time <= end
        ]
        values = [value for value in in_range if value is not None]
        expected.append(
            (
                probe_id,
                len(in_range) or None,
                sum(values) if values else None,
                min(values, default=None),
            )
        )
    assert_same_rows(collect_sorted_rows(result_df, "id", *aggregates), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [10_000, 100])
def test_join_lookup_broadcasts_only_within_threshold_and_matches_plain_join(
    spark, how, limit
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, limit)
    keys = [7] * 200 + [None] * 100 + list(range(100))
    skewed_df = table(
        session, "key long, row long", [(key, i) for i, key in enumerate(keys)]
    ).repartition(5)
    lookup_df = table(
        session,
        "key long, entry long",
        [(key, key) for key in range(50)] + [(7, -1), (None, -2)],
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit == 100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "content",
    ["repeat('x', 5000)", "sequence(1, 1000)", "map(1, array(repeat('x', 5000)))"],
)
def test_lookup_with_few_wide_rows_is_not_broadcast(spark, content):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 10_000)
    keys_df = session.range(10).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(keys_df, keys_df, ["key"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(keys_df, keys_df.withColumn("entry", F.expr(content)), ["key"])
    )


@pytest.mark.parametrize(
    "content", ["map(1, id)", "array(map(1, id))", "parse_json(string(id))"]
)
def test_salted_join_distributes_rows_with_unhashable_columns(spark, content):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(6_000, numPartitions=1).selectExpr(
        "0L AS key", f"struct(id, {content} AS odd) AS packed"
    )
    joined_df = salted_join(skewed_df, session.range(2).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 6_000 / 3


def test_skewed_key_is_distributed_across_partitions_above_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, 0)
    session.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = session.range(60_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000)
    )
    joined_df = join_lookup(skewed_df, session.range(1_000).toDF("key"), ["key"])
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
    ]
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 4

"""Event aggregates over time ranges, computed without a range join.

A *probe* is a row that queries the aggregates of its group's *events* in a time range. A range join
would cost O(probes * events per range). These functions cost O(probes + events).
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.functions.times import floor_time, shift_time
from sondeline.functions.totals import (
    MergeableAggregates,
    input_exprs,
    over_partials,
    filter_aggregates,
    aggregate_exprs,
)
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.ordered import RunningAggregate, with_running_aggregates
from sondeline.session import materialize

# Widths of the time buckets that ranges are decomposed into. Each width divides the next.
_BUCKET_WIDTHS_SECONDS = (1, 60, 3_600)

# Timeline row roles. At the same timestamp, events enter the window before probes are evaluated and leave after.
_ENTERS, _PROBES, _LEAVES = 0, 1, 2
_TIMELINE_ORDER = ("_at", "_role", "_tie")


def totals_so_far(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time: str,
    totals: MergeableAggregates,
) -> DataFrame:
    """For each probe, aggregate its group's events at or before its timestamp; null if there are none.

    Both DataFrames must have the ``by`` and ``time`` columns. Taking the max of a struct whose first
    field is the timestamp makes this an as-of join.
    """
    partial_aggs = {f"_part_{name}": agg for name, agg in totals.items()}
    event_inputs = events.dropna(subset=time).select(
        *by, *_timeline_position(events, time, _ENTERS), *input_exprs(partial_aggs)
    )
    timeline = probes.select(
        "*", *_timeline_position(probes, time, _PROBES)
    ).unionByName(event_inputs, allowMissingColumns=True)
    running_aggs = {
        name.removeprefix("_part_"): RunningAggregate(agg)
        for name, agg in over_partials(partial_aggs).items()
    }
    aggregated_df = with_running_aggregates(
        timeline, by, _TIMELINE_ORDER, **running_aggs
    )
    return aggregated_df.filter(F.col("_role") == _PROBES).select(
        *probes.columns, *totals
    )


def with_trailing_aggregates(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    lookback: timedelta,
    totals: MergeableAggregates,
    is_probe: Column | None = None,
) -> DataFrame:
    """For each probe, aggregate its group's events over a trailing window of length ``lookback``.

    Every row is both a probe and an event, unless ``is_probe`` distinguishes them. Both bounds are
    inclusive, and aggregates are null if the window has no events.

    Time is split into panes of length ``lookback``, so each window is a suffix of one pane plus a prefix
    of the next: one reverse and one forward running aggregate. Nothing is subtracted, so min and max are
    supported and an outlier cannot corrupt later sums.
    """
    role = F.col("_role")
    roles = F.lit([_ENTERS, _PROBES, _LEAVES])
    if is_probe is not None:
        roles = F.when(is_probe, F.lit([_PROBES])).otherwise(F.lit([_ENTERS, _LEAVES]))
    timeline = (
        df.dropna(subset=time)
        .select("*", _tie(df), F.explode(roles).alias("_role"))
        .withColumn(
            "_at",
            F.when(role == _LEAVES, shift_time(time, lookback)).otherwise(F.col(time)),
        )
        .withColumn("_pane", floor_time("_at", lookback))
    )
    partial_df = with_running_aggregates(
        timeline,
        [*by, "_pane"],
        _TIMELINE_ORDER,
        **{
            f"_new_{name}": RunningAggregate(agg)
            for name, agg in filter_aggregates(role == _ENTERS, totals).items()
        },
        **{
            f"_old_{name}": RunningAggregate(agg, ahead=True)
            for name, agg in filter_aggregates(role == _LEAVES, totals).items()
        },
    )
    merged_exprs = (
        agg.combine(F.col(f"_new_{name}"), F.col(f"_old_{name}")).alias(name)
        for name, agg in totals.items()
    )
    return partial_df.filter(role == _PROBES).select(*df.columns, *merged_exprs)


def range_totals(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time: str,
    start: str,
    totals: MergeableAggregates,
) -> DataFrame:
    """For each probe, aggregate its group's events between the probe's ``start`` and ``time``.

    Probes must be distinct rows whose ``start`` is a whole second. Both bounds are inclusive, and aggregates
    are null if the range has no events. Whole seconds are covered by pre-aggregated hour, minute and second
    buckets; the final fractional second uses a running aggregate within that second.
    """
    probes_with_second, events_with_second = (
        df.withColumn("_second", F.unix_seconds(time))
        for df in (probes, events.dropna(subset=time))
    )
    bucket_partials = _join_bucket_aggregates(
        probes_with_second, events_with_second, by, F.unix_seconds(start), totals
    )
    subsecond_partials = _aggregate_within_second(
        probes_with_second, events_with_second, by, time, totals
    )
    columns = [*probes.columns, *totals]
    partials = subsecond_partials.select(columns).union(bucket_partials.select(columns))
    return partials.groupBy(probes.columns).agg(
        *aggregate_exprs(
            filter_aggregates(F.col(start) <= F.col(time), over_partials(totals))
        )
    )


def _join_bucket_aggregates(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    start_second: Column,
    totals: MergeableAggregates,
) -> DataFrame:
    """Join each probe to the non-empty buckets covering ``start_second`` up to, but excluding, its own second."""
    # The bucket index comes first because a sort is fastest when its first key decides most comparisons.
    bucket_key = ["_cell", "_width", *by]
    buckets = (
        events.withColumn("_width", F.explode(F.lit(list(_BUCKET_WIDTHS_SECONDS))))
        .withColumn("_cell", F.floor(F.col("_second") / F.col("_width")))
        .groupBy(bucket_key)
        .agg(*aggregate_exprs(totals))
    )
    return (
        probes.select(
            "*", F.inline(_split_into_bucket_spans(start_second, F.col("_second")))
        )
        .filter(F.col("_first") < F.col("_stop"))
        .withColumn("_cell", F.explode(F.sequence("_first", F.col("_stop") - 1)))
        # Spark's size estimates ignore explode, so without the hint it might broadcast a large side.
        .join(buckets.hint("merge"), bucket_key)
    )


def _aggregate_within_second(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time: str,
    totals: MergeableAggregates,
) -> DataFrame:
    """For each probe, aggregate the events from the start of its second up to its timestamp."""
    join_keys = ["_second", *by]
    matched_events = join_lookup(
        events, probes.select(join_keys).distinct(), join_keys, "left_semi"
    )
    timestamp_partials = materialize(
        matched_events.groupBy(*join_keys, time).agg(*aggregate_exprs(totals))
    )
    return totals_so_far(
        probes, timestamp_partials, join_keys, time, over_partials(totals)
    )


def _timeline_position(df: DataFrame, time: str, role: int) -> list[Column]:
    """Return the timeline sort columns: timestamp, role and tiebreaker."""
    return [F.col(time).alias("_at"), F.lit(role).alias("_role"), _tie(df)]


def _tie(df: DataFrame) -> Column:
    """Return a hash tiebreaker, so that rows with the same timestamp and role can be split across slices."""
    return F.hash(*df.columns).alias("_tie")


def _split_into_bucket_spans(start_second: Column, stop_second: Column) -> Column:
    """Decompose ``[start_second, stop_second)`` into the fewest buckets, as spans of equal-width buckets."""

    def get_bucket_bounds(width: int) -> tuple[Column, Column]:
        return F.ceil(start_second / width), F.floor(stop_second / width)

    def make_span(width: int, start: Column, stop: Column) -> Column:
        return F.struct(
            F.lit(width).alias("_width"), start.alias("_first"), stop.alias("_stop")
        )

    spans = [
        make_span(
            _BUCKET_WIDTHS_SECONDS[-1], *get_bucket_bounds(_BUCKET_WIDTHS_SECONDS[-1])
        )
    ]
    for width, parent_width in zip(_BUCKET_WIDTHS_SECONDS, _BUCKET_WIDTHS_SECONDS[1:]):
        start, stop = get_bucket_bounds(width)
        parent_start, parent_stop = (
            bound * (parent_width // width) for bound in get_bucket_bounds(parent_width)
        )
        head_stop = F.least(parent_start, stop)
        spans += [
            make_span(width, start, head_stop),
            make_span(width, F.greatest(parent_stop, head_stop), stop),
        ]
    return F.array(*spans)

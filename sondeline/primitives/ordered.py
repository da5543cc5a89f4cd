"""Lag columns, running aggregates and top-N rows, without sending a whole group to a single task.

The window functions run within each slice of a group; see :mod:`sondeline.primitives.slices`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeline.functions import ColumnOrName
from sondeline.functions.totals import (
    MergeableAggregate,
    count_of,
    over_partials,
    aggregate_exprs,
)
from sondeline.primitives.slices import IS_COPY, SLICE, Slices


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate up to the current row or, with ``ahead``, from the current row onward."""

    total: MergeableAggregate
    ahead: bool = False
    inclusive: bool = True

    def over(self, by: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        # Spark evaluates an unbounded preceding frame in one pass, but recomputes an unbounded following
        # frame for every row, so ``ahead`` reverses the sort order instead.
        window = Window.partitionBy(*by).orderBy(
            *map(F.desc if self.ahead else F.asc, order)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.total.fold(self.total.value).over(frame)


def row_number() -> RunningAggregate:
    """Return a running aggregate that numbers rows in sort order, starting at 1."""
    return RunningAggregate(count_of())


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous_NAME`` lag column for each of ``columns``; it is null in the first row of a group.

    Each slice starts with a copy of the previous slice's last row, so slices can be processed independently.
    """
    return with_previous_sliced(Slices(df, by, order), columns).drop(SLICE)


def with_previous_sliced(slices: Slices, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`with_previous` to the rows of ``slices``, keeping ``SLICE`` so later windows need no shuffle."""
    slice_window = Window.partitionBy(*slices.by, SLICE).orderBy(*slices.order)
    lag_exprs = {f"previous_{name}": F.lag(name).over(slice_window) for name in columns}
    return (
        slices.distribute(slices.overlapping())
        .withColumns(lag_exprs)
        .filter(~F.col(IS_COPY))
        .drop(IS_COPY)
    )


def with_running_sliced(
    df: DataFrame, slices: Slices, **running_aggs: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, shuffling the rows only once.

    Each slice aggregates its own rows, then merges in the partial aggregates of the group's other slices.
    """
    slice_key = [*slices.by, SLICE]
    sliced_df = slices.assign(df)
    # Repartition explicitly so that the window function arguments are evaluated after the shuffle.
    partial_df = slices.distribute(sliced_df).withColumns(
        {name: agg.over(slice_key, slices.order) for name, agg in running_aggs.items()}
    )
    if not slices.has_cuts:
        return partial_df.drop(SLICE)
    # A group with n boundaries has n + 1 slices, so at most 2 * MAX_BOUNDARIES rows are broadcast.
    carryover_df = F.broadcast(_carried(sliced_df, slices, running_aggs))
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried.{name}")) for name in slice_key
    ]
    merged_exprs = (
        agg.total.combine(F.col(name), F.col(f"_carried.{name}")).alias(name)
        for name, agg in running_aggs.items()
    )
    return partial_df.join(carryover_df, join_condition, "left").select(
        *df.columns, *merged_exprs
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **running_aggs: RunningAggregate,
) -> DataFrame:
    """Apply :func:`with_running_sliced` with slices computed from ``df``, grouped on ``by`` and sorted on ``order``."""
    return with_running_sliced(df, Slices(df, by, order), **running_aggs)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so the task for a
    large group receives only the top rows from each upstream task.
    """
    ranked_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked_df.filter(F.col("position") <= n)


def _carried(
    sliced_df: DataFrame, slices: Slices, running_aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return a ``_carried`` struct for each slice of a split group.

    It holds the slice key and the aggregates over all preceding slices (following slices with ``ahead``).
    """
    aggregates = {name: agg.total for name, agg in running_aggs.items()}
    carryover_exprs = (
        replace(running_aggs[name], total=partial, inclusive=False)
        .over(slices.by, [SLICE])
        .alias(name)
        for name, partial in over_partials(aggregates).items()
    )
    return (
        sliced_df.filter(slices.in_cut_group)
        .groupBy(*slices.by, SLICE)
        .agg(*aggregate_exprs(aggregates))
        .select(F.struct(*slices.by, SLICE, *carryover_exprs).alias("_carried"))
    )

"""Mergeable aggregates: counts, sums, minima and maxima.

Jobs that are split into slices, time buckets or micro-batches declare their metrics once as ``MergeableAggregates``
and use the same definition to aggregate rows and to merge partial results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeline.functions import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class MergeableAggregate:
    """A per-row input (``value``), an aggregate function (``fold``) and a pairwise merge function (``combine``)."""

    value: Column
    fold: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


MergeableAggregates = Mapping[str, MergeableAggregate]


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum of the non-null values."""
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def count_of(condition: Column | None = None) -> MergeableAggregate:
    """Return a mergeable row count, optionally filtered by a condition."""
    indicator = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return sum_of(indicator.cast("long"))


def min_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum of the non-null values."""
    return MergeableAggregate(as_column(value), F.min, F.least)


def max_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum of the non-null values."""
    return MergeableAggregate(as_column(value), F.max, F.greatest)


def mean_parts(name: str, value: Column) -> dict[str, MergeableAggregate]:
    """Return the sum and count aggregates that :func:`mean_from_parts` uses to compute the named mean."""
    return {f"{name}_sum": sum_of(value), f"{name}_values": count_of(value.isNotNull())}


def mean_from_parts(name: str) -> Column:
    """Compute the mean declared by :func:`mean_parts`, or null if there are no values."""
    return F.try_divide(f"{name}_sum", f"{name}_values").alias(name)


def or_zero(name: str) -> Column:
    """Coalesce a count or sum column to 0 where no rows contributed to it."""
    return F.coalesce(name, F.lit(0)).alias(name)


def input_exprs(aggregates: MergeableAggregates) -> list[Column]:
    """Return the per-row input expression of each aggregate."""
    return [agg.value.alias(name) for name, agg in aggregates.items()]


def aggregate_exprs(aggregates: MergeableAggregates) -> list[Column]:
    """Return expressions that compute the aggregates from input rows."""
    return [agg.fold(agg.value).alias(name) for name, agg in aggregates.items()]


def filter_aggregates(
    condition: Column, aggregates: MergeableAggregates
) -> dict[str, MergeableAggregate]:
    """Restrict the aggregates to rows that match the condition."""
    return {
        name: replace(agg, value=F.when(condition, agg.value))
        for name, agg in aggregates.items()
    }


def over_partials(aggregates: MergeableAggregates) -> dict[str, MergeableAggregate]:
    """Rebind each aggregate to read partial results from the column of the same name."""
    return {name: replace(agg, value=F.col(name)) for name, agg in aggregates.items()}


def merge_exprs(aggregates: MergeableAggregates) -> list[Column]:
    """Return aggregate expressions that merge partial results."""
    return aggregate_exprs(over_partials(aggregates))

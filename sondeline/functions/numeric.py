"""Numeric expressions that safely handle null, NaN and infinite sensor values."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeline.functions import ColumnOrName, as_column


def is_finite(*values: ColumnOrName) -> Column:
    """Return true where all values are finite. Relies on Spark ordering NaN above infinity."""
    return reduce(and_, (F.abs(value) < math.inf for value in values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def finite_columns(*names: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies :func:`finite_or_null` to the named columns."""
    return {name: finite_or_null(name) for name in names}


def is_non_constant(value: ColumnOrName) -> Column:
    """Return whether the group has at least two distinct values.

    Variance is unreliable for this check because merging partial aggregates introduces rounding error.
    """
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Compute the group mean, with no rounding error when all values are equal."""
    return F.when(is_non_constant(value), F.avg(value)).otherwise(F.min(value))


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the group's Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows. The built-in ``corr`` raises a division error on a constant
    column in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clamp(r, -1.0, 1.0))


def clamp(
    value: ColumnOrName, low: float = -math.inf, high: float = math.inf
) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def floor_as_double(value: Column) -> Column:
    """Return the floor as a double, avoiding the integer overflow of the built-in ``floor``."""
    rounded = F.rint(value)
    return rounded - (rounded > value).cast("double") + 0.0


def sum_of_squares(*values: Column) -> Column:
    """Return the row-wise sum of squares of the given columns."""
    first, *rest = (value * value for value in values)
    return sum(rest, first)

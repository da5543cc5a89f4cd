"""Detection of runs of consecutive equal values (gaps and islands).

Partial runs are found independently in each slice of a group. A run in the interior of a slice is already
complete. Only the first and last partial runs of each slice are merged across slices, so neither a large
group nor a long run ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeline.primitives.slices import SLICE, Slices


def find_runs(
    sliced_df: DataFrame,
    slices: Slices,
    tracked_exprs: Sequence[Column],
    wanted: Column | None = None,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in a group where a tracked expression is constant.

    The input must already have ``SLICE``, and the first sort column must be the timestamp. Each of
    ``tracked_exprs`` is evaluated independently, ignoring rows where it is null. ``wanted`` is a predicate
    on ``value`` that selects the runs to return.

    The result has the group columns, the sort columns of the run's first row, ``track`` (the index in
    ``tracked_exprs``), ``value``, ``last_at``, ``length``, and ``next_at`` and ``next_value`` from the row
    after the run, which are null if there is none.
    """
    run_filter = (F.col("length") >= min_length) & (
        F.lit(True) if wanted is None else wanted
    )
    partial_runs = _find_partial_runs(
        _with_neighbors(sliced_df, slices, tracked_exprs),
        slices,
        keep_lone_rows=min_length <= 1,
    )
    return _merge_partial_runs(
        partial_runs.filter(F.col("_at_edge") | run_filter), slices
    ).filter(run_filter)


def _with_neighbors(
    sliced_df: DataFrame, slices: Slices, tracked_exprs: Sequence[Column]
) -> DataFrame:
    """Return one row per non-null tracked value, with its row number, lag and lead within the slice.

    All tracked expressions share one shuffle and one sort; rows are exploded only afterwards.
    """
    exprs_by_name = {f"_track_{i}": expr for i, expr in enumerate(tracked_exprs)}
    slice_window = Window.partitionBy(*slices.by, SLICE).orderBy(*slices.order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_track_struct(index: int, name: str) -> Column:
        return F.struct(
            F.lit(index).alias("track"),
            F.col(name).alias("value"),
            F.count(name).over(running_window).alias("_number"),
            F.expr(f"lag({name}) IGNORE NULLS")
            .over(slice_window)
            .alias("_previous_value"),
            F.expr(f"lead({name}) IGNORE NULLS").over(slice_window).alias("next_value"),
            F.expr(f"lead(nvl2({name}, {slices.order[0]}, NULL)) IGNORE NULLS")
            .over(slice_window)
            .alias("next_at"),
        )

    return (
        sliced_df.withColumns(exprs_by_name)
        .withColumn(
            "_tracks",
            F.array(
                *(
                    build_track_struct(index, name)
                    for index, name in enumerate(exprs_by_name)
                )
            ),
        )
        .select(*slices.by, SLICE, *slices.order, F.inline("_tracks"))
        .filter(F.isnotnull("value"))
    )


def _find_partial_runs(
    values_df: DataFrame, slices: Slices, keep_lone_rows: bool
) -> DataFrame:
    """Return one row per run within a slice, built from the run's first and last rows."""
    is_run_start, is_run_end = (
        ~F.col("value").eqNullSafe(F.col(name))
        for name in ("_previous_value", "next_value")
    )
    first_in_slice = F.isnull("_previous_value")
    last_in_slice = F.isnull("next_value")
    endpoint_filter = (
        is_run_start | is_run_end
        if keep_lone_rows
        else (is_run_start != is_run_end) | first_in_slice | last_in_slice
    )
    current_row = F.struct(
        *slices.order, "_number", first_in_slice.alias("first_in_slice")
    )
    track_window = Window.partitionBy(*slices.by, SLICE, "track").orderBy(*slices.order)
    return (
        values_df.filter(endpoint_filter)
        .withColumn(
            "opening",
            F.when(is_run_start, current_row).otherwise(
                F.lag(current_row).over(track_window)
            ),
        )
        .filter(is_run_end)
        .select(
            *slices.by,
            SLICE,
            "track",
            "value",
            *(f"opening.{name}" for name in slices.order),
            F.col(slices.order[0]).alias("last_at"),
            (F.col("_number") - F.col("opening._number") + 1).alias("length"),
            "next_at",
            "next_value",
            (F.col("opening.first_in_slice") | last_in_slice).alias("_at_edge"),
        )
    )


def _merge_partial_runs(partial_runs: DataFrame, slices: Slices) -> DataFrame:
    """Merge each slice's last partial run with the next slice's first when their values are equal."""
    merge_keys = [*slices.by, "track", "_inside_of"]
    merge_window = Window.partitionBy(*merge_keys).orderBy(*slices.order)
    start_key = F.struct(*slices.order)
    previous_open_value = F.lag(F.when(F.isnull("next_value"), F.col("value"))).over(
        merge_window
    )
    merge_exprs = {
        "_starts_run": ~F.col("value").eqNullSafe(previous_open_value),
        "next_at": F.coalesce("next_at", F.lead(slices.order[0]).over(merge_window)),
        "next_value": F.coalesce("next_value", F.lead("value").over(merge_window)),
    }
    return (
        partial_runs.withColumn("_inside_of", F.when(~F.col("_at_edge"), F.col(SLICE)))
        .withColumns(merge_exprs)
        .withColumn("_run", F.count_if("_starts_run").over(merge_window))
        .groupBy(*merge_keys, "_run", "value")
        .agg(
            F.min(start_key).alias("start"),
            F.max("last_at").alias("last_at"),
            F.sum("length").alias("length"),
            F.max_by("next_at", start_key).alias("next_at"),
            F.max_by("next_value", start_key).alias("next_value"),
        )
        .select(
            *slices.by,
            "start.*",
            "track",
            "value",
            "last_at",
            "length",
            "next_at",
            "next_value",
        )
    )

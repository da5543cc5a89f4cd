"""Exact k-nearest-neighbor search in 2D, using grids that adapt to point density."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeline.functions.numeric import floor_as_double, sum_of_squares
from sondeline.primitives.joins import LookupTable, join_lookup
from sondeline.primitives.ordered import top_n_per_group
from sondeline.session import materialize

# Cell sizes of the nested grids, doubling at each level. The last grid covers the plane with a single cell.
_CELL_SIZES = [2.0**exponent for exponent in range(-32, 17)] + [math.inf]
_ROUNDING_MARGIN = 1e-6

_COORDINATES = ("x", "y")
_CELL_KEYS = ("cell_x", "cell_y", "side")


def nearest_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest other points for each point (``id``, ``x``, ``y``), breaking ties by lowest id.

    Returns the point's columns, ``position`` (1-based), ``distance`` and the ``neighbor`` as a struct.

    Points at the same location share one search, and only the lowest ids at a location are candidates. Each
    location searches the finest grid in which its own cell contains enough points. Few locations can select
    the same cell, so each point is compared a bounded number of times per grid.
    """
    min_points = k + 1
    candidates = materialize(
        top_n_per_group(points, _COORDINATES, ["id"], min_points).drop("position")
    )
    neighbors_by_location = (
        top_n_per_group(
            _find_candidate_neighbors(candidates, min_points),
            _COORDINATES,
            ["distance", "neighbor.id"],
            min_points,
        )
        .groupBy(*_COORDINATES)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "distance", "neighbor"))
            ).alias("nearest")
        )
    )
    neighbors_excluding_self = F.slice(
        F.filter("nearest", lambda entry: entry["neighbor"]["id"] != F.col("id")), 1, k
    )
    return (
        join_lookup(points, neighbors_by_location, _COORDINATES)
        .select(
            *points.columns,
            F.posexplode(neighbors_excluding_self).alias("index", "near"),
        )
        .select(
            *points.columns,
            (F.col("index") + 1).alias("position"),
            "near.distance",
            "near.neighbor",
        )
    )


def _find_candidate_neighbors(candidates: DataFrame, min_points: int) -> DataFrame:
    """Pair each location with every ``neighbor`` that could be among its ``min_points`` nearest, adding ``distance``."""
    queries = materialize(_choose_search_cell_sizes(candidates, min_points))
    cell_sizes = queries.agg(F.collect_set("side")).first()[0]
    indexed_candidates = _assign_grid_cells(candidates, cell_sizes).select(
        *_CELL_KEYS, F.struct(*candidates.columns).alias("neighbor")
    )
    queries = queries.withColumn("reach", _farthest_corner_distance())
    for axis in _COORDINATES:
        queries = queries.withColumn(
            f"cell_{axis}", F.explode(_cells_within_radius(axis))
        )
    distance = F.sqrt(
        sum_of_squares(
            *(F.col(axis) - F.col("neighbor")[axis] for axis in _COORDINATES)
        )
    )
    return (
        LookupTable(queries, _CELL_KEYS)
        .join(indexed_candidates)
        .filter(distance <= F.col("reach") * F.col("side"))
        .select(*_COORDINATES, "neighbor", distance.alias("distance"))
    )


def _assign_grid_cells(points: DataFrame, cell_sizes: list[float]) -> DataFrame:
    """Return one row per point and cell size, with the coordinates of the cell containing the point."""
    cell_exprs = {
        f"cell_{axis}": floor_as_double(F.col(axis) / F.col("side"))
        for axis in _COORDINATES
    }
    return points.withColumn(
        "side", F.explode(F.lit(cell_sizes).cast("array<double>"))
    ).withColumns(cell_exprs)


def _choose_search_cell_sizes(candidates: DataFrame, min_points: int) -> DataFrame:
    """Return the size of each location's smallest cell with at least ``min_points`` points.

    That cell is the parent of the location's largest cell with too few points.
    """
    top_per_cell = top_n_per_group(
        _assign_grid_cells(candidates, _CELL_SIZES[:-1]), _CELL_KEYS, ["id"], min_points
    )
    with_counts = top_per_cell.withColumn(
        "points", F.count("*").over(Window.partitionBy(*_CELL_KEYS))
    )
    parent_size = F.when(F.col("side") < _CELL_SIZES[-2], F.col("side") * 2).otherwise(
        math.inf
    )
    return (
        with_counts.filter(F.col("points") < min_points)
        .select(*_COORDINATES, parent_size.alias("side"))
        .union(candidates.select(*_COORDINATES, F.lit(_CELL_SIZES[0])))
        .groupBy(*_COORDINATES)
        .agg(F.max("side").alias("side"))
    )


def _farthest_corner_distance() -> Column:
    """Return the distance, in cell widths, from a location to the farthest corner of its cell.

    This radius covers the whole cell, so it contains enough points.
    """
    grid_coords = (F.col(axis) / F.col("side") for axis in _COORDINATES)
    return (
        F.hypot(
            *(
                F.abs(coord - floor_as_double(coord) - 0.5) + 0.5
                for coord in grid_coords
            )
        )
        + _ROUNDING_MARGIN
    )


def _cells_within_radius(axis: str) -> Column:
    """Return the cell indices along one axis within the search radius (``reach``) of a location.

    The radius is less than 1.5 cell widths, so there are at most four.
    """
    grid_coord = F.col(axis) / F.col("side")
    first_cell = floor_as_double(grid_coord - F.col("reach"))
    last_cell = floor_as_double(grid_coord + F.col("reach"))
    return F.array_distinct(
        F.array(*(F.least(first_cell + offset, last_cell) for offset in range(4)))
    )

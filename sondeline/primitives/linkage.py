"""Exact single-linkage clustering of 2D points, with an optional time dimension.

Enumerating all linked pairs would be quadratic in dense regions. Instead, points are assigned to grid
cells small enough that all points in a cell are linked, and links are only computed between nearby cells.
One linked pair of points confirms a link between two cells, and distant bounding boxes rule it out.
Unresolved cells are recursively subdivided into smaller boxes until one of the two checks applies.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.functions.numeric import floor_as_double, sum_of_squares
from sondeline.functions.times import SECOND, to_micros
from sondeline.primitives.components import connected_components
from sondeline.primitives.joins import join_lookup
from sondeline.primitives.ordered import top_n_per_group
from sondeline.session import materialize

# Cell side as a fraction of the radius: the diagonal is under one radius, and a radius spans at most two cells.
_CELL_SIDE = 0.7
# Number of subdivisions per axis when a box is split.
_SPLIT_FACTOR = 4
# Maximum locations per box to compare directly. Two boxes within this limit are resolved without splitting.
_MAX_REPRESENTATIVES = 16

# A cell is a grid square within one time bucket (``slab``), whose duration equals the gap.
_CELL_KEYS = ("slab", "cell_x", "cell_y")
# Cells are joined on blocks of this many cells per axis. A five-cell neighborhood spans exactly two blocks.
_BLOCK_SIZE = 4
_AXES = ("x", "y", "t")


@dataclass(frozen=True)
class LinkThreshold:
    """Two points are linked if they are at most ``radius`` apart and at most ``gap`` apart in time."""

    radius: float
    gap: timedelta = SECOND

    def spans(self, a: Column, b: Column) -> Column:
        """Return whether the nearest edges of two bounding boxes are within ``radius`` and ``gap``."""
        dx, dy, dt = (
            F.greatest(
                a[f"{axis}_low"] - b[f"{axis}_high"],
                b[f"{axis}_low"] - a[f"{axis}_high"],
                F.lit(0),
            )
            for axis in _AXES
        )
        return (sum_of_squares(dx, dy) <= self.radius**2) & (dt <= to_micros(self.gap))

    def index(self, axis: str, depth: int) -> Column:
        """Return a point's box index along one axis after ``depth`` splits; depth 0 gives its cell index."""
        return floor_as_double(
            F.col(axis) / (self.radius * _CELL_SIDE / _SPLIT_FACTOR**depth)
        )


def single_linkage(
    points: DataFrame, threshold: LinkThreshold, time: str | None = None
) -> DataFrame:
    """Label each point (``id``, ``x``, ``y``) with ``cluster``, the id of one point in its connected component."""
    t = F.unix_micros(time) if time else F.lit(0).cast("long")
    cell_exprs = (
        t - F.pmod(t, F.lit(to_micros(threshold.gap))),
        threshold.index("x", 0),
        threshold.index("y", 0),
    )
    binned_points = points.withColumns(dict(zip(_CELL_KEYS, cell_exprs)))
    # A time bucket is no longer than the gap, so two locations are linked if and only if their bounding boxes are.
    locations = materialize(
        binned_points.groupBy(*_CELL_KEYS, "x", "y")
        .agg(F.min("id").alias("id"), F.min(t).alias("t_low"), F.max(t).alias("t_high"))
        .withColumns(
            {
                f"{axis}_{bound}": F.col(axis)
                for axis in ("x", "y")
                for bound in ("low", "high")
            }
        )
    )
    cells = materialize(_aggregate_boxes(locations, threshold, depth=0))
    components = connected_components(_find_linked_cells(locations, cells, threshold))
    labels = cells.join(components, F.col("id") == F.col("node"), "left").select(
        *(F.col("box")[name].alias(name) for name in _CELL_KEYS),
        F.coalesce("component", "id").alias("cluster"),
    )
    return join_lookup(binned_points, labels, _CELL_KEYS).select(
        *points.columns, "cluster"
    )


def _box_key(threshold: LinkThreshold, depth: int) -> Column:
    return F.struct(
        *_CELL_KEYS,
        threshold.index("x", depth).alias("box_x"),
        threshold.index("y", depth).alias("box_y"),
    )


def _aggregate_boxes(
    locations: DataFrame, threshold: LinkThreshold, depth: int
) -> DataFrame:
    """Aggregate locations into one row per box at the given depth.

    Each row has the box's ``parent``, minimum ``id``, bounding box (``extent``), representative locations
    (``witnesses``) and whether it has more locations than representatives (``crowded``).
    """
    group_keys = ["parent", "box"]
    binned = locations.withColumns(
        {
            "parent": _box_key(threshold, max(depth - 1, 0)),
            "box": _box_key(threshold, depth),
        }
    )
    bound_aggs = {
        f"{axis}_{bound}": agg_fn
        for axis in _AXES
        for bound, agg_fn in (("low", F.min), ("high", F.max))
    }
    extents = binned.groupBy(group_keys).agg(
        F.min("id").alias("id"),
        F.struct(
            *(agg_fn(name).alias(name) for name, agg_fn in bound_aggs.items())
        ).alias("extent"),
        (F.count("*") > _MAX_REPRESENTATIVES).alias("crowded"),
    )
    representatives = (
        top_n_per_group(binned, group_keys, [F.xxhash64("id")], _MAX_REPRESENTATIVES)
        .groupBy(group_keys)
        .agg(F.collect_list(F.struct(*bound_aggs)).alias("witnesses"))
    )
    return extents.join(representatives, group_keys)


def _suffix_columns(boxes: DataFrame, suffix: str) -> DataFrame:
    return boxes.toDF(*(f"{name}_{suffix}" for name in boxes.columns))


def _find_candidate_cell_pairs(cells: DataFrame, threshold: LinkThreshold) -> DataFrame:
    """Return each pair of cells in nearby blocks once, with their ids as ``a`` and ``b``."""
    a = F.col("box_a")
    b = F.col("box_b")
    offset = F.col("step")
    offsets = F.lit(
        [
            list(deltas)
            for deltas in product((0, to_micros(threshold.gap)), (-2, 2), (-2, 2))
        ]
    )
    join_cond = [
        floor_as_double((a["cell_x"] + offset[1]) / _BLOCK_SIZE)
        == floor_as_double(b["cell_x"] / _BLOCK_SIZE),
        floor_as_double((a["cell_y"] + offset[2]) / _BLOCK_SIZE)
        == floor_as_double(b["cell_y"] / _BLOCK_SIZE),
        a["slab"] + offset[0] == b["slab"],
        a < b,
    ]
    pairs = (
        _suffix_columns(cells, "a")
        .withColumn("step", F.explode(offsets))
        .join(_suffix_columns(cells, "b"), join_cond)
    )
    return pairs.withColumnsRenamed({"id_a": "a", "id_b": "b"})


def _find_linked_cells(
    locations: DataFrame, cells: DataFrame, threshold: LinkThreshold
) -> DataFrame:
    """Return the cell id pairs (``a``, ``b``) connected by at least one linked pair of points."""
    is_linked = F.exists(
        "witnesses_a",
        lambda a: F.exists("witnesses_b", lambda b: threshold.spans(a, b)),
    )
    pairs = _find_candidate_cell_pairs(cells, threshold)
    links = []
    for depth in count(1):
        candidates = materialize(
            pairs.filter(threshold.spans(F.col("extent_a"), F.col("extent_b")))
            .withColumn("proven", is_linked)
            .filter(F.col("crowded_a") | F.col("crowded_b") | F.col("proven"))
            .select(
                "a",
                "b",
                "proven",
                F.col("box_a").alias("parent_a"),
                F.col("box_b").alias("parent_b"),
            )
        )
        links.append(candidates.filter("proven").select("a", "b"))
        unresolved = candidates.filter(~F.col("proven")).join(
            links[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.union, links)
        boxes_to_split = unresolved.select(
            F.explode(F.array("parent_a", "parent_b")).alias("parent")
        ).distinct()
        locations = locations.withColumn("parent", _box_key(threshold, depth - 1))
        locations = materialize(
            join_lookup(locations, boxes_to_split, ["parent"], "left_semi")
        )
        children = materialize(_aggregate_boxes(locations, threshold, depth))
        pairs = unresolved.join(_suffix_columns(children, "a"), "parent_a").join(
            _suffix_columns(children, "b"), "parent_b"
        )

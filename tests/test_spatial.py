"""Test nearest neighbors, clustering and connected components against brute-force pairwise results."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from sondeline.plans.fleet.jobs import sensor_zones, warning_incidents
from sondeline.plans.registry import expected_sql
from sondeline.primitives.components import TASK_EDGES_SETTING, connected_components
from sondeline.primitives.linkage import LinkThreshold, single_linkage
from sondeline.primitives.nearest import nearest_neighbors
from tests.support import assert_same_rows, at, collect_sorted_rows, run_sql, table

POINTS_SCHEMA = "id long, x double, y double"


def make_random_points(
    rng: random.Random, count: int, x: float, y: float, size: float
) -> list[tuple[float, float]]:
    return [(x + rng.random() * size, y + rng.random() * size) for _ in range(count)]


def make_arc_points(count: int, x: float, radius: float) -> list[tuple[float, float]]:
    return [
        (x + radius * math.cos(i / count), radius * math.sin(i / count))
        for i in range(count)
    ]


def group_ids_by_label(node_labels: list[tuple[int, int]]) -> set[frozenset[int]]:
    ids_by_label = {}
    for node, label in node_labels:
        ids_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, ids_by_label.values()))


def find_connected_components(adjacency: np.ndarray) -> set[frozenset[int]]:
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1)
    ):
        labels = min_labels
    return group_ids_by_label(list(enumerate(labels)))


def squared_distances(coords: list[tuple[float, float]]) -> np.ndarray:
    return ((np.array(coords)[:, None] - np.array(coords)) ** 2).sum(axis=2)


def test_nearest_neighbors_are_exact_for_dense_clusters_grids_and_outliers(spark):
    rng = random.Random(8)
    coords = (
        make_random_points(rng, 200, -50, -50, 100)
        + make_random_points(rng, 150, 3, 3, 1e-6)
        + [(7.0, 7.0)] * 120
    )
    coords += [(float(x), float(y)) for x in range(-2, 3) for y in range(-2, 3)] + [
        (1e18, 5.0),
        (-1e9, -1e9),
    ]
    rng.shuffle(coords)
    neighbors_df = nearest_neighbors(
        table(spark, POINTS_SCHEMA, [(i, *coord) for i, coord in enumerate(coords)]), 3
    )
    expected = []
    for i, distances in enumerate(np.sqrt(squared_distances(coords)).tolist()):
        nearest = sorted(
            (distance, j) for j, distance in enumerate(distances) if j != i
        )[:3]
        expected += [
            (i, position, j, distance)
            for position, (distance, j) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        collect_sorted_rows(
            neighbors_df.selectExpr(
                "id", "position", "neighbor.id AS other", "distance"
            )
        ),
        expected,
    )


@pytest.mark.parametrize("count", [1, 2, 3])
def test_nearest_neighbors_returns_all_other_points_for_small_inputs(spark, count):
    points_df = table(
        spark, POINTS_SCHEMA, [(i, -40.0 + 50 * i, 0.0) for i in range(count)]
    )
    assert nearest_neighbors(points_df, 3).count() == count * (count - 1)


def test_single_linkage_is_exact_for_dense_clusters_near_distance_threshold(spark):
    rng = random.Random(9)
    coords = (
        make_arc_points(300, 0, 2)
        + make_arc_points(300, 0, 3.001)
        + make_arc_points(300, 20, 2)
        + make_arc_points(300, 20, 3.001)
    )
    coords += [(20 + 2.002 * math.cos(0.5), 2.002 * math.sin(0.5))]
    coords += (
        make_random_points(rng, 200, 40, 40, 14)
        + [(-9.0, 0.0)] * 50
        + [(-10.0, 0.0), (-11.0000001, 0.0)]
    )
    clustered_df = single_linkage(
        table(spark, POINTS_SCHEMA, [(i, *coord) for i, coord in enumerate(coords)]),
        LinkThreshold(1.0),
    )
    clusters = group_ids_by_label(collect_sorted_rows(clustered_df, "id", "cluster"))
    assert clusters == find_connected_components(squared_distances(coords) <= 1)
    assert {frozenset(range(300)), frozenset(range(600, 1_201))} <= clusters


def test_single_linkage_applies_both_distance_and_time_thresholds(spark):
    rng = random.Random(10)
    coords = make_random_points(rng, 700, -3, -3, 6) + [(50.0, 50.0)] * 4
    seconds = [rng.randrange(0, 3_000, 20) for _ in range(700)] + [
        0,
        60,
        120,
        180.000001,
    ]
    rows = [
        (i, *coord, at(second))
        for i, (coord, second) in enumerate(zip(coords, seconds))
    ]
    points_df = table(spark, f"{POINTS_SCHEMA}, time timestamp", rows)
    clustered_df = single_linkage(
        points_df, LinkThreshold(1.0, timedelta(seconds=60)), "time"
    )
    close_in_time = np.abs(np.subtract.outer(seconds, seconds)) <= 60
    expected = find_connected_components(
        (squared_distances(coords) <= 1) & close_in_time
    )
    assert (
        group_ids_by_label(collect_sorted_rows(clustered_df, "id", "cluster"))
        == expected
    )


@pytest.mark.parametrize("task_edges", [0, 40, 10_000])
def test_connected_components_are_independent_of_contraction_threshold(
    spark, task_edges
):
    session = spark.newSession()
    session.conf.set(TASK_EDGES_SETTING, task_edges)
    chain = [(i, i + 1) for i in range(150)]
    star = [(500, leaf) for leaf in range(501, 540)]
    edges_df = table(
        session, "a long, b long", chain + star + [(900, 901), (901, 900), (950, 950)]
    )
    expected = {
        frozenset(nodes) for nodes in (range(151), range(500, 540), (900, 901), (950,))
    }
    assert (
        group_ids_by_label(collect_sorted_rows(connected_components(edges_df)))
        == expected
    )


@pytest.mark.parametrize("job", [sensor_zones, warning_incidents])
def test_jobs_match_reference_sql_when_single_task_edge_limit_is_zero(
    spark, odd_dir, job
):
    session = spark.newSession()
    session.conf.set(TASK_EDGES_SETTING, 0)
    assert_same_rows(
        collect_sorted_rows(job(session, odd_dir)),
        collect_sorted_rows(run_sql(odd_dir, expected_sql(job))),
    )

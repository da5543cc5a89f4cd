"""Tests for nearest neighbor search against brute-force inner products."""

import math

import numpy as np
import pytest

from sondeline.llm.neighbors import Block, Tile, find_nearest_neighbors
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows, table


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


def make_edge_case_matrix():
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(700, 24)) * np.exp(rng.normal(size=(700, 1)))
    matrix[::3] = matrix[0] * 9
    matrix[1:200:3] = matrix[1] * 9 + rng.normal(size=(67, 24)) * 1e-4
    matrix[5, 0], matrix[8] = 1e6, matrix[8] * 1e-30
    return matrix.astype(np.float32).astype(float)


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 11, "query_block_rows": 50}])
def test_neighbors_match_brute_force_with_ties_broken_by_smaller_id(spark, blocks):
    matrix = make_edge_case_matrix()
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    neighbors = find_nearest_neighbors(
        embeddings.filter("vec_id % 4 = 0"), embeddings, 20, **blocks
    )
    assert "Cartesian" not in get_physical_plan(
        neighbors
    ) and "Broadcast" not in get_physical_plan(neighbors)
    expected = []
    for query_id in range(0, 700, 4):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        ranked_ids = sorted(
            (vec_id for vec_id in range(700) if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:20], 1)
        ]
    assert collect_sorted_rows(neighbors) == expected


def test_quantization_error_bound_holds_and_is_small_relative_to_norms():
    matrix = make_edge_case_matrix()
    tile = Tile(Block.quantize(np.arange(700), matrix))
    estimates, bounds = tile.estimate(tile)
    norms = np.linalg.norm(matrix, axis=1)
    assert (np.abs(estimates - matrix @ matrix.T) <= bounds).all() and (
        bounds < 0.03 * np.outer(norms, norms)
    ).all()


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [3.0, 1.0]),
        (3, [3.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    embeddings = vectors(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    expected = [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -5.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -5.0),
    ]
    assert (
        collect_sorted_rows(find_nearest_neighbors(embeddings, embeddings, 5))
        == expected
    )


def test_empty_input_returns_no_neighbors(spark):
    non_empty = vectors(spark, [(1, [1.0])])
    empty = vectors(spark, [])
    assert (
        find_nearest_neighbors(non_empty, empty, 3).isEmpty()
        and find_nearest_neighbors(empty, non_empty, 3).isEmpty()
    )

"""Tests for nearest neighbour search against a brute-force comparison of all dense vector pairs."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException

from fraudprep.functions.vectors import VectorLayout
from fraudprep.operators.neighbours import NeighbourMode, find_nearest_neighbours
from fraudprep.sources.tables import create_small_df
from tests.support import brute_force


def mixed(random, size):
    categories = random.choice([-1, 3, 4], size), random.choice(
        [-1, *range(5, 12)], size
    )
    return np.column_stack([random.normal(size=(size, 3)), *categories]), VectorLayout(
        3, (2, 7)
    )


def wide(random, size):
    return random.normal(size=(size, 30)), VectorLayout(30)


def tied(random, size):
    points = random.integers(0, 6, (size, 3)).astype(float)
    points[::3] = points[0]
    return points, VectorLayout(3)


def far_apart(random, size):
    centres = random.choice([0.0, 1e6, -1e8], (size, 1), p=[0.6, 0.395, 0.005])
    return centres + random.normal(size=(size, 4)) * 1e-3, VectorLayout(4)


def spikes(random, size):
    """Generate scaled one-hot vectors, which fall into one cell because no axis splits them evenly."""
    return np.eye(size // 3) * random.uniform(1, 2, size // 3), VectorLayout(size // 3)


def search(
    session, points, layout, count=5, mode=NeighbourMode.EXACT, num_partitions=2
):
    points_df = create_small_df(
        session, enumerate(points.tolist()), "key bigint, features array<double>"
    )
    neighbours_df = find_nearest_neighbours(
        points_df.repartition(num_partitions), "key", layout, count, mode
    )
    neighbours_by_key = defaultdict(dict)
    for key, rank, neighbour_key, distance in sorted(neighbours_df.collect()):
        neighbours_by_key[key][neighbour_key] = distance
        assert rank == len(neighbours_by_key[key])
    return neighbours_by_key


def brute_force_neighbours(points, layout, count=5):
    dense = (points[:, layout.numeric :, None] == np.arange(layout.length)).sum(
        axis=1
    ) * 1.0
    dense[:, : layout.numeric] = points[:, : layout.numeric]
    return brute_force.nearest(dict(enumerate(dense)), count)


def assert_matches_brute_force(session, points, layout, count=5):
    actual = search(session, points, layout, count)
    for key, expected in brute_force_neighbours(points, layout, count).items():
        assert list(actual[key]) == list(expected)
        assert actual[key] == pytest.approx(expected)


@pytest.mark.parametrize("shape", [mixed, wide, tied, far_apart, spikes])
def test_exact_search_across_many_cells_matches_brute_force(strained, shape):
    assert_matches_brute_force(strained, *shape(np.random.default_rng(1), 450))


@pytest.mark.parametrize("shape", [mixed, wide, tied, far_apart])
def test_exact_search_within_one_large_tile_matches_brute_force(spark, shape):
    assert_matches_brute_force(spark, *shape(np.random.default_rng(2), 2500), count=7)


@pytest.mark.parametrize("size", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    assert_matches_brute_force(spark, *mixed(np.random.default_rng(3), size))


@pytest.mark.parametrize("shape", [mixed, wide])
def test_approximate_search_has_high_but_imperfect_recall(strained, shape):
    points, layout = shape(np.random.default_rng(4), 2600 if shape is mixed else 700)
    actual = search(strained, points, layout, mode=NeighbourMode.APPROXIMATE)
    expected = brute_force_neighbours(points, layout)
    assert all(len(actual[key]) == 5 for key in expected)
    assert (
        0.93
        <= np.mean(
            [
                neighbour_key in expected[key]
                for key in actual
                for neighbour_key in actual[key]
            ]
        )
        < 1
    )


def test_approximate_search_is_independent_of_partitioning(strained):
    points, layout = mixed(np.random.default_rng(5), 600)
    single_partition_result, multi_partition_result = (
        search(strained, points, layout, 5, NeighbourMode.APPROXIMATE, n)
        for n in (1, 5)
    )
    assert single_partition_result == multi_partition_result


def test_rejects_missing_values(spark):
    with pytest.raises(PythonException, match="none missing"):
        search(spark, np.array([[1.0], [np.nan]]), VectorLayout(1))

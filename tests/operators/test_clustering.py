"""Tests for clustering on skewed and degenerate point distributions."""

from fraudprep.operators.clustering import cluster_vectors
from fraudprep.sources.tables import create_small_df
from tests.support.frames import collect_tuples


def run_clustering(spark, coordinates):
    rows = [(key, [float(coordinate)]) for key, coordinate in enumerate(coordinates)]
    points_df = create_small_df(spark, rows, "key bigint, vector array<double>")
    return sorted(
        collect_tuples(cluster_vectors(points_df, "key", "vector", clusters=5))
    )


def test_returns_all_clusters_despite_outliers_and_duplicates(spark):
    rows = run_clustering(spark, [0] * 200 + [1, 1e3, 1e6, 1e9])
    assert {cluster_id for _, cluster_id, _, _ in rows} == {0, 200, 201, 202, 203}


def test_cluster_count_is_capped_by_distinct_vectors(spark):
    assert run_clustering(spark, [5, 7, 5]) == [
        (0, 0, 2, 0),
        (1, 1, 1, 0),
        (2, 0, 2, 0),
    ]
    assert run_clustering(spark, []) == []

"""Tests for graph operators on graphs where a naive traversal would take thousands of iterations."""

from fraudprep.operators.graphs import (
    connected_components,
    find_nearest_sources,
    propagate_scores,
)
from fraudprep.sources.tables import create_small_df
from tests.support.frames import collect_tuples


def chain(session, first_id, last_id):
    """Return the edges of a bipartite path graph where consecutive members share one `thing`."""
    members_df = session.range(first_id, last_id + 1)
    return members_df.selectExpr("id AS member", "explode(array(id, id + 1)) AS thing")


def test_long_chain_and_large_star_each_form_one_component(spark):
    star_df = spark.range(5000, 9000).selectExpr("id AS member", "-1L AS thing")
    components = connected_components(chain(spark, 0, 2999).union(star_df)).groupBy(
        "component"
    )
    assert sorted(collect_tuples(components.count().select("count"))) == [
        (3000,),
        (4000,),
    ]


def test_nearest_sources_has_no_hop_limit_and_breaks_ties_by_lowest_id(spark):
    edges_df = chain(spark, 0, 3000).union(chain(spark, 5000, 5020))
    nearest_df = find_nearest_sources(
        edges_df, create_small_df(spark, [(3000,), (0,)], "member bigint")
    )
    expected = [(n, 0, n) if n <= 1500 else (n, 3000, 3000 - n) for n in range(3001)]
    assert sorted(collect_tuples(nearest_df)) == expected


def test_component_too_large_for_one_task_uses_distributed_bfs(strained):
    nearest_df = find_nearest_sources(
        chain(strained, 0, 20), strained.range(1).toDF("member")
    )
    assert sorted(collect_tuples(nearest_df)) == [(n, 0, n) for n in range(21)]


def test_graph_without_edges_returns_empty_results(spark):
    edges_df = chain(spark, 0, -1)
    members_df = spark.range(3).selectExpr(
        "id AS member", "0.5d AS prior", "1L AS things"
    )
    assert connected_components(edges_df).isEmpty()
    assert propagate_scores(edges_df, members_df).isEmpty()
    assert find_nearest_sources(edges_df, members_df.limit(0)).isEmpty()

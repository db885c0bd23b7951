"""Tests for lookup joins and deduplication."""

import pytest
from pyspark.sql.functions import array, lit, repeat, struct
from fraudprep.operators.dedup import deduplicate_by_key, deduplicate_hot_keys
from fraudprep.operators.joins import Lookup, join_lookup
from fraudprep.sources.tables import create_small_df
from tests.support.frames import largest_partition_share, get_query_plan, collect_tuples


def make_skewed_df(session):
    key_expr = "CASE WHEN id % 2 = 0 THEN 6 WHEN id % 101 = 0 THEN NULL ELSE int(id) END AS key"
    return session.range(0, 8000, numPartitions=16).selectExpr("id", key_expr)


def names(session):
    return session.range(0, 8000, 3).selectExpr("id AS key", "'name ' || id AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(session, how):
    joined_df = join_lookup(make_skewed_df(session), names(session), ["key"], how)
    expected_df = (
        make_skewed_df(session)
        .join(names(session), "key", how)
        .select(joined_df.columns)
    )
    assert sorted(collect_tuples(joined_df)) == sorted(collect_tuples(expected_df))


def test_large_lookup_avoids_broadcast_and_distributes_hot_key(spread_out):
    joined_df = join_lookup(make_skewed_df(spread_out), names(spread_out), ["key"])
    assert "Broadcast" not in get_query_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.2


def test_lookup_size_estimate_includes_nested_strings(strained):
    def make_lookup(text_length):
        text_col = repeat(lit("x"), text_length).alias("text")
        return Lookup.of(
            strained.range(1).select(array(struct(text_col)).alias("nested"))
        )

    assert make_lookup(10).is_small
    assert not make_lookup(10_000).is_small
    assert Lookup.of(strained.range(0)).is_empty


def test_deduplicates_within_partitions_before_shuffle(spark):
    deduplicated_df = deduplicate_by_key(
        spark.range(100).selectExpr("id % 7 AS key", "id % 7 + 1 AS x"), "key"
    )
    assert sorted(collect_tuples(deduplicated_df)) == [
        (key, key + 1) for key in range(7)
    ]
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)


def test_deduplicate_hot_keys_leaves_other_keys_unchanged(strained):
    df = create_small_df(strained, [(1,)] * 500 + [(2,), (2,), (3,)], "key bigint")
    assert sorted(collect_tuples(deduplicate_hot_keys(df, "key"))) == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]

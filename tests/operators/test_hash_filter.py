"""Tests that the size-bounded hash filter has no false negatives."""

import pytest
from pyspark.sql.functions import xxhash64

from fraudprep.operators.hash_filter import HashFilter


@pytest.mark.parametrize(
    ("limit", "most_words", "most_strangers"),
    [(0, 1, 9000), (4800, 200, 450), (2**25, 1000, 0)],
)
def test_no_false_negatives_at_any_load_factor(
    spark, limit, most_words, most_strangers
):
    session = spark.newSession()
    hash_col = xxhash64("id")
    session.conf.set("spark.fraudprep.broadcastBytes", str(limit))
    hash_filter = HashFilter.of(session.range(1000), hash_col)
    marked_df = hash_filter.mark(session.range(10_000), hash_col, "is_member")
    matched_keys = sorted(key for key, is_member in marked_df.collect() if is_member)
    assert hash_filter.words.count() <= most_words
    assert (
        matched_keys[:1000] == list(range(1000))
        and len(matched_keys[1000:]) <= most_strangers
    )


def test_empty_filter_matches_nothing(spark):
    hash_col = xxhash64("id")
    marked_df = HashFilter.of(spark.range(0), hash_col).mark(
        spark.range(3), hash_col, "is_member"
    )
    assert [row.is_member for row in marked_df.collect()] == [False] * 3

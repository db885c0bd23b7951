"""Tests for stratified train/test splits and fold assignment."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from fraudprep.operators.splits import (
    assign_stratified_folds,
    stratified_split,
    compute_train_counts,
)
from tests.support import brute_force
from tests.support.frames import get_query_plan, collect_tuples


def labelled(session, row_count=1000, label_expr="int(id % 10 = 0)"):
    return session.range(row_count).selectExpr("id", f"{label_expr} AS label")


def get_test_keys(df, seed=42):
    split_df = stratified_split(df, "id", "label", seed=seed).rows
    return {row.id for row in split_df.filter("split = 'test'").collect()}


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [
        ([90, 10], [72, 8]),
        ([9, 2], [7, 1]),
        ([2, 2, 2, 14], [2, 2, 1, 11]),
        ([6, 6], [5, 4]),
    ],
)
def test_train_counts_use_largest_remainder_with_ties_to_smaller_label(counts, quotas):
    assert compute_train_counts(dict(enumerate(counts)), 0.2) == dict(enumerate(quotas))


@given(zeros=st.integers(4, 3000), ones=st.integers(2, 3000))
def test_train_counts_match_reference_for_binary_labels(zeros, ones):
    expected = brute_force.compute_training_sizes([0] * zeros + [1] * ones)
    assert compute_train_counts({0: zeros, 1: ones}, 0.2) == expected


@pytest.mark.parametrize(
    ("size", "label", "complaint"),
    [
        (10, "int(id = 0)", "single row"),
        (4, "int(id % 2)", "too few"),
        (10, "nullif(int(id % 2), 1)", "null"),
        (500, "int(id / 2)", "too many"),
    ],
)
def test_raises_when_labels_cannot_be_stratified(spark, size, label, complaint):
    with pytest.raises(ValueError, match=complaint):
        stratified_split(labelled(spark, size, label), "id", "label")


def test_large_split_matches_train_counts_without_shuffle(session):
    split_df, train_counts = stratified_split(labelled(session, 200_003), "id", "label")
    assert train_counts == {0: 144_001, 1: 16_001}
    assert (
        dict(
            collect_tuples(split_df.filter("split = 'train'").groupBy("label").count())
        )
        == train_counts
    )
    assert "Exchange" not in get_query_plan(split_df)
    bucket_counts_df = (
        split_df.filter("split = 'test'").groupBy(expr("id DIV 20001")).count()
    )
    assert [count for _, count in bucket_counts_df.collect()] == pytest.approx(
        [4000] * 10, rel=0.06
    )


def test_rare_class_can_be_assigned_entirely_to_train(spark):
    split_df, train_counts = stratified_split(
        labelled(spark, 100, "int(id < 2)"), "id", "label"
    )
    assert train_counts == {0: 78, 1: 2}
    assert collect_tuples(
        split_df.filter("split = 'test'").groupBy("label").count()
    ) == [(0, 20)]


def test_split_depends_on_seed_but_not_on_partitioning_or_limits(spark, strained):
    keys = get_test_keys(labelled(spark))
    assert get_test_keys(labelled(strained).repartition(5)) == keys
    assert get_test_keys(labelled(spark), seed=1) != keys


def test_fold_sizes_are_equal_within_each_class(session):
    folds_df = assign_stratified_folds(
        labelled(session, 50_000), "id", "label", folds=4
    )
    expected = Counter(
        {(0, fold): 11_250 for fold in range(4)} | {(1, n): 1250 for n in range(4)}
    )
    assert {
        row[:2]: row[2]
        for row in collect_tuples(folds_df.groupBy("label", "fold").count())
    } == expected

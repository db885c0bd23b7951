"""Tests for quartiles, box plots and correlations, using NumPy and pandas as references."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fraudprep.operators.box_plots import (
    find_outliers,
    compute_box_stats,
    compute_quartiles,
)
from fraudprep.operators.correlation import pairwise_correlation
from fraudprep.sources.tables import create_small_df
from tests.support.frames import collect_tuples


def make_groups_df(session, groups):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return create_small_df(
        session, [*rows, ("only nulls", None)], "name string, x double"
    )


def test_box_stats_and_outliers_for_small_group(spark):
    df = make_groups_df(spark, {"six": [1, 2, 3, 4, 5, 100]})
    assert collect_tuples(compute_box_stats(df, ["name"], "x")) == [
        ("six", 6, 2.25, 3.5, 4.75, 1, 5, 1)
    ]
    assert collect_tuples(find_outliers(df, ["name"], "x")) == [
        ("six", 100, "high", 8.5)
    ]


def test_whisker_is_clamped_to_quartile(spark):
    stats = compute_box_stats(
        make_groups_df(spark, {"lopsided": [-100, 0, 0, 0]}), ["name"], "x"
    ).first()
    assert (stats.whisker_low, stats.q1, stats.outlier_count) == (-25, -25, 1)


def test_quartiles_are_exact_at_any_scale_and_spread(session):
    rng = np.random.default_rng(1)
    groups = {
        "single": [3.5],
        "constant": [2.0] * 300,
        "mostly zero": [0.0] * 200 + [-0.0] * 100 + list(range(-20, 200)),
        "narrow": 1e9 + rng.normal(size=3000) * 1e-4,
        "adjacent": [1.0, np.nextafter(1.0, 2)] * 100,
        "vast": rng.choice([-1, 1], 1001) * 10.0 ** rng.uniform(-300, 300, 1001),
    }
    actual = compute_quartiles(make_groups_df(session, groups), ["name"], "x").collect()
    assert {name: stats for name, *stats in actual} == {
        name: pytest.approx(
            [len(values), *np.percentile(values, [25, 50, 75])], rel=1e-15, abs=0
        )
        for name, values in groups.items()
    }


def test_correlations_drop_nulls_pairwise(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.normal(size=(25_000, 3)).cumsum(axis=1), columns=[*"abc"])
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf = pdf.assign(constant=0.1, empty=np.nan, flag=pdf.a.isna() * 1.0)
    shifted_df = spark.createDataFrame(
        pa.Table.from_pandas(pdf.assign(b=pdf.b + 1e8))
    ).coalesce(2)

    actual = collect_tuples(pairwise_correlation(shifted_df, list(pdf)))
    expected = pdf.corr()
    assert len(actual) == 15
    for a, b, pair_count, correlation in actual:
        complete_pairs = pdf[[a, b]].dropna()
        assert pair_count == len(complete_pairs)
        has_variance = complete_pairs.nunique().min() > 1
        assert correlation == (
            pytest.approx(expected[a][b], abs=1e-8) if has_variance else None
        )

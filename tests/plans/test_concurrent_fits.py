"""Tests for concurrent model fitting, as used by monthly backtests, on synthetic data."""

import threading
from urllib.parse import urlparse

import pyarrow.parquet as pq

from fraudprep.plans.classifiers import FraudModel
from fraudprep.plans.training_sets import build_training_set
from fraudprep.schemas import Dataset
from fraudprep.session import map_concurrently


class ConcurrencyProbe:
    """Stub estimator whose fit result reports whether another fit ran concurrently."""

    def __init__(self, seconds):
        self.barrier = threading.Barrier(2, timeout=seconds)

    def fit(self, vectors_df):
        try:
            self.barrier.wait()
        except threading.BrokenBarrierError:
            return "alone"
        return "together"


def test_large_fits_run_sequentially_and_small_fits_concurrently(spark):
    session = spark.newSession()
    row_limit = 10 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.fraudprep.fitRows", "10")

    def fit_twice(row_count, estimator):
        def fit(vectors_df):
            return FraudModel.fit(vectors_df, None, estimator).classifier

        return map_concurrently(session, fit, [session.range(row_count)] * 2)

    assert fit_twice(row_limit, ConcurrencyProbe(seconds=120)) == ["together"] * 2
    assert fit_twice(row_limit + 1, ConcurrencyProbe(seconds=2)) == ["alone"] * 2


def test_training_vectors_are_written_without_parquet_statistics(spark):
    df = spark.range(40).selectExpr("id txn_id", "int(id % 2) class", "double(id) x")
    vectors_df = build_training_set(df, Dataset("line", ("x",))).training_vectors()
    footers = [
        pq.read_metadata(urlparse(uri).path).to_dict()
        for uri in vectors_df.inputFiles()
    ]
    row_groups = [group for footer in footers for group in footer["row_groups"]]
    assert sum(group["num_rows"] for group in row_groups) == 32
    assert not any(
        column["is_stats_set"] for group in row_groups for column in group["columns"]
    )

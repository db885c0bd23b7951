"""Tests for column expressions against hand-computed cases. The malformed strings are synthetic."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from fraudprep.functions import addresses, draws, times, values
from fraudprep.functions.vectors import VectorLayout, with_vector_type
from fraudprep.operators.checkpoints import materialize_to_parquet
from fraudprep.sources.tables import create_small_df


def assert_expression_results(session, input_type, expression, cases):
    df = create_small_df(session, [(value,) for value in cases], f"x {input_type}")
    assert (
        dict(zip(cases, (row[0] for row in df.select(expression).collect()))) == cases
    )


def test_ipv4_to_long_requires_four_valid_octets(spark):
    cases = {
        f"0.0.0.{n:0{width}}": n if n < 256 else None
        for n in range(1000)
        for width in (1, 3)
    }
    cases |= {
        "1.2.3.4": 16909060,
        " 010.0.0.1  ": 167772161,
        "255.255.255.255": 2**32 - 1,
    }
    cases |= dict.fromkeys(
        [None, "", "1.2.3", "1.2.3.4.5", "a.b.c.d", "1. 2.3.4", "1.2.3.4\n"]
    )
    assert_expression_results(spark, "string", addresses.ipv4_to_long("x"), cases)


def test_formats_longs_as_ipv4_addresses_and_cidr_blocks(spark):
    ipv4_cases = {
        0: "0.0.0.0",
        3232235777: "192.168.1.1",
        -1: None,
        2**32: None,
        None: None,
    }
    assert_expression_results(
        spark, "bigint", addresses.long_to_ipv4(col("x")), ipv4_cases
    )
    cidr_cases = {3232235777: "192.168.0.0/16"}
    assert_expression_results(
        spark, "bigint", addresses.address_block(col("x")), cidr_cases
    )


def test_parse_timestamp_requires_valid_datetime_without_time_zone(session):
    cases = {
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00.5 ": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2023-02-29 00:00:00": None,
        "0000-01-01 00:00:00": None,
        "2024-01-01 00:00": None,
        "2024-01-01 00:00:00.": None,
        "2024-01-01 00:00:00+01:00": None,
    }
    assert_expression_results(session, "string", times.parse_timestamp("x"), cases)


def test_parse_timestamp_accepts_custom_format(session):
    cases = {"10/03/2024, 02:30": datetime(2024, 3, 10, 2, 30)}
    cases |= dict.fromkeys(["31/02/2024, 02:30", "soon", "", None])
    assert_expression_results(
        session, "string", times.parse_timestamp("x", "dd/MM/yyyy, HH:mm"), cases
    )


def test_time_arithmetic_uses_wall_clock_time_across_dst(session):
    timestamp = col("x").cast("timestamp_ntz")
    start = expr("TIMESTAMP_NTZ '2024-03-10 01:00:00'")
    hour_cases = {
        "2024-03-10 02:30:00": 1.5,
        "2024-03-10 04:00:00": 3,
        "2024-03-10 00:30:00": -0.5,
    }
    assert_expression_results(
        session, "string", times.hours_between(start, timestamp), hour_cases
    )
    truncation_cases = {"2024-03-10 02:59:59.9": datetime(2024, 3, 10, 2)}
    assert_expression_results(
        session, "string", times.truncate_to_hour(timestamp), truncation_cases
    )
    bucket_cases = {
        "1969-12-31 23:59:59": -1,
        "1970-01-01 00:29:59": 0,
        "1970-01-02 00:30:00": 49,
    }
    assert_expression_results(
        session,
        "string",
        times.time_bucket(timestamp, timedelta(minutes=30)),
        bucket_cases,
    )


def test_labels_truncate_toward_zero(spark):
    cases = {0.0: 0, -0.9: 0, 1.0: 1, 1.9: 1}
    cases |= dict.fromkeys([None, -1.0, 2.0, 1e300, math.nan, math.inf])
    assert_expression_results(spark, "double", values.to_binary_label("x"), cases)


def test_random_fraction_is_uniform_and_independent_across_seeds_and_salts(spark):
    seed_salt_pairs = [(42, "one"), (42, "other"), (43, "one")]
    columns = (draws.random_fraction("id", *pair) for pair in seed_salt_pairs)
    samples = np.array(spark.range(50_000).select(*columns).toArrow().columns)
    for sample in samples:
        assert np.histogram(sample, bins=10, range=(0, 1))[0] == pytest.approx(
            5000, rel=0.06
        )
    assert np.corrcoef([*samples, np.arange(50_000)]) == pytest.approx(
        np.eye(4), abs=0.02
    )


@pytest.mark.parametrize("block_widths", [(), (2, 0, 1)])
def test_vector_representations_are_equivalent(spark, block_widths):
    layout = VectorLayout(2, block_widths)
    cases = [
        ([-1.0, 0.0, 2.0, -1.0, 4.0], [-1, 0, 1, 0, 1]),
        ([3.0, 8.0, 3.0, -1.0, -1.0], [3, 8, 0, 1, 0]),
        ([0.0, 4.0, -1.0, -1.0, 4.0], [0, 4, 0, 0, 1]),
    ]
    compact = [vector[: layout.compact_length] for vector, _ in cases]
    dense = np.array([vector[: layout.length] for _, vector in cases])
    pairs = [(i, j, compact[i], compact[j], 0.25) for i in range(3) for j in range(3)]
    df = create_small_df(
        spark, pairs, "i int, j int, a array<double>, b array<double>, step double"
    )
    df = df.withColumns(
        {
            "dense": layout.dense("a"),
            "own": layout.stored("a"),
            "between": layout.stored_between("a", "b", "step"),
        }
    )
    vector_schema = with_vector_type(with_vector_type(df.schema, "own"), "between")
    for row in materialize_to_parquet(df, vector_schema).collect():
        assert row.dense == row.own.toArray().tolist() == dense[row.i].tolist()
        assert row.between.toArray() == pytest.approx(
            0.75 * dense[row.i] + 0.25 * dense[row.j]
        )

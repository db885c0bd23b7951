"""Pearson correlation for all column pairs, with pairwise deletion of nulls.

Thirty columns produce over 400 pairs, too many for ``corr`` aggregates, and MLlib's correlation
does not support pairwise deletion. Instead, each task reduces its partition to per-pair moments
with a few matrix products, and Spark merges them (Chan, Golub and LeVeque, 1979).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from fraudprep.functions.values import quoted
from fraudprep.operators.reshape import get_name_at_position

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each ``column_a`` < ``column_b`` in one pass.

    The correlation is null if either column is constant over the rows where both are non-null.
    """
    sorted_cols = sorted(columns)
    pair_window = Window.partitionBy("a", "b")

    def offset_from_global_mean(mean_col: str) -> Column:
        global_mean = try_divide(
            F.sum(col("n") * col(mean_col)).over(pair_window),
            F.sum("n").over(pair_window),
        )
        return col(mean_col) - global_mean

    def sum_comoments(x: str, y: str) -> Column:
        return expr(f"sum({x}{y} + n * offset_{x} * offset_{y})")

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    denominator = sqrt(sum_comoments("a", "a")) * sqrt(sum_comoments("b", "b"))
    coefficient = least(
        greatest(sum_comoments("a", "b") / denominator, lit(-1.0)), lit(1.0)
    )
    correlations_df = (
        _compute_partition_moments(df, sorted_cols)
        .withColumns(
            {
                "offset_a": offset_from_global_mean("mean_a"),
                "offset_b": offset_from_global_mean("mean_b"),
            }
        )
        .groupBy("a", "b")
        .agg(
            F.sum("n").cast("bigint").alias("pair_count"),
            when(both_vary & (denominator > 0), coefficient).alias("correlation"),
        )
    )
    all_pairs_df = df.sparkSession.range(
        0, len(sorted_cols) - 1, numPartitions=1
    ).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id) + 1, {len(sorted_cols) - 1})) AS b"
    )
    return all_pairs_df.join(correlations_df, ["a", "b"], "left").select(
        get_name_at_position(sorted_cols, "a").alias("column_a"),
        get_name_at_position(sorted_cols, "b").alias("column_b"),
        coalesce("pair_count", lit(0)).alias("pair_count"),
        "correlation",
    )


def _compute_partition_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of moments per partition and column pair with a complete observation.

    Entry ``[a, b]`` of each matrix below describes column ``a`` over rows where ``b`` is non-null.
    """

    def compute_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
        not_null = ~np.isnan(values)
        weights = not_null.astype(float)
        # Centre on the median to avoid losing precision in the sums of squares.
        median = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
        centred = np.where(not_null, values - median, 0.0)
        n = weights.T @ weights
        mean = centred.T @ weights / np.maximum(n, 1)
        m2 = np.square(centred).T @ weights - n * mean * mean
        comoments = centred.T @ centred - n * mean * mean.T
        mins, maxs = np.empty_like(n), np.empty_like(n)
        for col_idx, has_value in enumerate(not_null.T):
            valid_rows = values[has_value]
            mins[:, col_idx] = np.fmin.reduce(valid_rows, initial=np.inf)
            maxs[:, col_idx] = np.fmax.reduce(valid_rows, initial=-np.inf)
        return n, mean + median[:, None], m2, comoments, mins, maxs

    def merge_moments(left: tuple, right: tuple) -> tuple[np.ndarray, ...]:
        (n, mean, m2, comoments, mins, maxs), (right_n, right_mean, *right_stats) = (
            left,
            right,
        )
        delta = right_mean - mean
        right_weight = right_n / np.maximum(n + right_n, 1)
        return (
            n + right_n,
            mean + delta * right_weight,
            m2 + right_stats[0] + n * right_weight * delta * delta,
            comoments + right_stats[1] + n * right_weight * delta * delta.T,
            np.minimum(mins, right_stats[2]),
            np.maximum(maxs, right_stats[3]),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            values = np.column_stack(
                [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            )
            state = (
                merge_moments(state, compute_moments(values))
                if state
                else compute_moments(values)
            )
        if state:
            n, mean, m2, comoments, mins, maxs = state
            a, b = np.nonzero(np.triu(n, 1))
            matrices = (
                n,
                mean,
                mean.T,
                m2,
                m2.T,
                comoments,
                mins,
                maxs,
                mins.T,
                maxs.T,
            )
            pairs = {"a": a.astype(np.int32), "b": b.astype(np.int32)}
            yield pa.record_batch(
                pairs | {k: m[a, b] for k, m in zip(_MOMENTS, matrices)}
            )

    schema = ", ".join(["a int", "b int", *(f"{name} double" for name in _MOMENTS)])
    return df.selectExpr(*(f"double({quoted(name)})" for name in columns)).mapInArrow(
        aggregate_partition, schema
    )

"""Exact order statistics per group, without sorting or shuffling the input rows.

Spark's ``percentile`` collects all values of a group in one task. This module instead uses a
histogram to locate the bin containing each target rank, then refines only those bins until each
holds one distinct value. Two passes suffice for millions of rows per group, and four for trillions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    floor,
    get,
    log2,
    signum,
    struct,
    transform,
    when,
)

from fraudprep.operators.joins import Lookup
from fraudprep.settings import SLICE_ROWS

BINS_PER_DOUBLING = 64
REFINEMENT_BINS = 4096


def values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, ranks: Column
) -> DataFrame:
    """Return one row per group with ``value_count`` and ``picked``, the values at the given ranks.

    ``ranks`` is an array of zero-based indices into the sorted values. It may reference the group
    columns and ``value_count``. An out-of-range rank yields null. Group keys must not be null and
    values must be finite numbers. ``df`` is read once per pass, so it should be cheap to read.
    """
    df = df.select(*group_cols, col(value_col).alias("_value"))
    max_sort_rows = SLICE_ROWS.read(df.sparkSession)
    has_target_rank = exists(
        ranks, lambda rank: _bin_contains_rank(col("_below"), col("_inside"), rank)
    )
    is_unresolved = col("_low") < col("_high")

    bins_df = _build_coarse_bins(df, group_cols).filter(has_target_rank)
    while True:
        target_bins = Lookup.of(bins_df)
        unresolved_bins = target_bins.reshaped(
            lambda lookup_df: lookup_df.filter(is_unresolved)
        )
        refined_df = _refine_bins(
            df, group_cols, unresolved_bins, max_sort_rows
        ).filter(has_target_rank)
        bins_df = target_bins.table.filter(~is_unresolved).unionByName(refined_df)
        if unresolved_bins.table.filter(col("_inside") > max_sort_rows).isEmpty():
            break

    def get_value_at_rank(rank: Column) -> Column:
        matching_bins = F.filter(
            "_bins", lambda b: _bin_contains_rank(b["_below"], b["_inside"], rank)
        )
        return get(matching_bins, 0)["_low"]

    return (
        bins_df.groupBy(*group_cols, "value_count")
        .agg(collect_list(struct("_below", "_inside", "_low")).alias("_bins"))
        .select(
            *group_cols,
            "value_count",
            transform(ranks, get_value_at_rank).alias("picked"),
        )
    )


def _bin_contains_rank(start_rank: Column, bin_count: Column, rank: Column) -> Column:
    return (start_rank <= rank) & (rank < start_rank + bin_count)


def _build_histogram(
    df: DataFrame, parent_cols: Sequence[str], *bin_exprs: Column
) -> DataFrame:
    """Return each bin's count, min, max and ``_earlier``, the count in its parent's lower bins."""
    cumulative_spec = Window.partitionBy(*parent_cols).orderBy("_low")
    bin_keys = [expr.alias(f"_bin_{i}") for i, expr in enumerate(bin_exprs)]
    return (
        df.groupBy(*parent_cols, *bin_keys)
        .agg(
            count("*").alias("_inside"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .select(*parent_cols, "_inside", "_low", "_high")
        .withColumn("_earlier", F.sum("_inside").over(cumulative_spec) - col("_inside"))
    )


def _build_coarse_bins(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build logarithmic bins, which fit any scale without an extra pass to find the value range."""
    magnitude = floor(log2(F.abs(col("_value").cast("double"))) * BINS_PER_DOUBLING)
    return (
        _build_histogram(df, group_cols, signum("_value"), magnitude)
        .withColumnRenamed("_earlier", "_below")
        .withColumn(
            "value_count", F.sum("_inside").over(Window.partitionBy(*group_cols))
        )
    )


def _refine_bins(
    df: DataFrame, group_cols: Sequence[str], bins: Lookup, max_sort_rows: int
) -> DataFrame:
    """Split each bin into equal-width sub-bins, or into distinct values if one task can sort it."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    is_small = col("_inside") <= max_sort_rows
    sub_bin = floor((value - low) / (high - low) * REFINEMENT_BINS)
    return (
        _build_histogram(
            bins.join_onto(df, group_cols, "inner", value.between(low, high)),
            [*group_cols, "value_count", "_below"],
            when(is_small, value),
            when(~is_small, sub_bin),
        )
        .withColumn("_below", col("_below") + col("_earlier"))
        .drop("_earlier")
    )

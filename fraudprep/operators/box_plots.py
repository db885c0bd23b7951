"""Exact box plot statistics per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    first,
    floor,
    get,
    greatest,
    least,
    when,
)

from fraudprep.operators.joins import join_lookup
from fraudprep.operators.order_statistics import values_at_ranks

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# Values within this distance of a fence are inliers, so rounding errors cannot create outliers.
FENCE_TOLERANCE = 1e-9


def compute_quartiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``value_count`` and linearly interpolated ``q1``, ``median`` and ``q3`` per group."""
    positions = [(col("value_count") - 1) * quantile for quantile in QUARTILES.values()]
    ranks = array(
        *(
            round_func(position)
            for position in positions
            for round_func in (floor, ceil)
        )
    )

    def interpolate(index: int) -> Column:
        lower = get("picked", 2 * index)
        upper = get("picked", 2 * index + 1)
        return lower + (upper - lower) * (positions[index] % 1)

    return values_at_ranks(df, group_cols, value_col, ranks).select(
        *group_cols,
        "value_count",
        *(interpolate(index).alias(name) for index, name in enumerate(QUARTILES)),
    )


def compute_box_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the quartiles, whiskers and ``outlier_count`` for each group with non-null values.

    Each whisker extends to the most extreme value within its fence, but never ends inside the box.
    """
    inlier = when(col("side").isNull(), col(value_col))
    return (
        _with_outlier_fences(df.select(*group_cols, value_col), group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            *(first(name).alias(name) for name in ("value_count", *QUARTILES)),
            least(F.min(inlier), first("q1")).alias("whisker_low"),
            greatest(F.max(inlier), first("q3")).alias("whisker_high"),
            count("side").alias("outlier_count"),
        )
    )


def find_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows outside their group's IQR fences, with ``side`` (low or high) and ``fence``."""
    outliers_df = _with_outlier_fences(df, group_cols, value_col).filter(
        col("side").isNotNull()
    )
    return outliers_df.drop("value_count", *QUARTILES)


def _with_outlier_fences(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Drop null values, then add the group's quartiles and each outlier's ``side`` and ``fence``."""
    df = df.filter(col(value_col).isNotNull())
    fence_offset = (col("q3") - col("q1")) * IQR_MULTIPLIER
    low_fence = col("q1") - fence_offset
    high_fence = col("q3") + fence_offset
    is_low = low_fence - col(value_col) > FENCE_TOLERANCE
    is_high = col(value_col) - high_fence > FENCE_TOLERANCE
    return join_lookup(
        df, compute_quartiles(df, group_cols, value_col), group_cols, "inner"
    ).withColumns(
        {
            "side": when(is_low, "low").when(is_high, "high"),
            "fence": when(is_low, low_fence).when(is_high, high_fence),
        }
    )

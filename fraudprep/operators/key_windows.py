"""Per-key window aggregates that stay parallel under heavy key skew.

A plain window sends all rows of a key to one task. This module samples the input to detect hot
keys and range-partitions each into slices of roughly equal size by sort order. Windows are
evaluated per slice, then merged with a small table of partial aggregates from the other slices.
Sampling only determines the slice boundaries, so results are exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from fraudprep.functions.draws import random_fraction
from fraudprep.functions.values import is_in_numbers, quoted
from fraudprep.operators.checkpoints import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)
from fraudprep.operators.dedup import deduplicate_by_key
from fraudprep.operators.reshape import with_expensive_columns
from fraudprep.operators.skew import SkewSamplingConfig, key_hash_sql


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation: ``merge`` combines two partial results."""

    column: str | None
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    of_nothing: int | None = None

    def of_rows(self) -> Column:
        return self.aggregate(self.column or lit(1))


def total(column: str | None) -> MergeableAggregate:
    """Return a sum aggregate, which is 0 if there are no values."""
    return MergeableAggregate(
        column, F.sum, lambda a, b: coalesce(a + b, a, b), of_nothing=0
    )


def row_count() -> MergeableAggregate:
    """Return a row count aggregate."""
    return total(None)


def min_aggregate(column: str) -> MergeableAggregate:
    """Return a min aggregate, which is null if there are no non-null values."""
    return MergeableAggregate(column, F.min, least)


def max_aggregate(column: str) -> MergeableAggregate:
    """Return a max aggregate. Over preceding rows, ``max_aggregate(time)`` acts as ``lag``."""
    return MergeableAggregate(column, F.max, greatest)


@dataclass(frozen=True)
class KeyWindow:
    """Aggregates partitioned by ``key``, over preceding rows (``before``) or all rows (``whole``)."""

    key: str
    before: Mapping[str, MergeableAggregate] = field(default_factory=dict)
    whole: Mapping[str, MergeableAggregate] = field(default_factory=dict)

    @property
    def folds(self) -> dict[str, MergeableAggregate]:
        return {**self.before, **self.whole}

    def frame(self, name: str, window_spec: WindowSpec) -> WindowSpec:
        frame_end = -1 if name in self.before else Window.unboundedFollowing
        return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)


def with_key_windows(
    df: DataFrame,
    order_by: Sequence[str],
    *windows: KeyWindow,
    size: int | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Add each window's aggregate columns. Rows with a null key are not grouped and get nulls.

    ``order_by`` must be unique within a key, because tied rows share a slice. The input is read up
    to three times, so it is checkpointed first unless one of these is passed to mark it as cheap:

    - ``size`` is the approximate row count.
    - ``row_key`` is a column of ``order_by`` that only duplicates share. Deduplication reuses the
      first window's shuffle. Heavily duplicated rows need ``deduplicate_hot_keys`` first.
    """
    if size is None and row_key is None:
        df, size = checkpoint_with_count(df)
    bounds = _Cuts.find(df, [window.key for window in windows], order_by, size, row_key)
    hot_df = bounds.busy_rows(df, windows, row_key) if bounds.busy and row_key else df

    for window in windows:
        df = bounds.with_slice(df, window.key)
        slice_spec = Window.partitionBy(window.key, "_slice")
        if row_key and window is windows[0]:
            is_duplicate = (
                lag(row_key)
                .over(slice_spec.orderBy(*order_by))
                .eqNullSafe(col(row_key))
            )
            df = (
                df.withColumn("_is_copy", is_duplicate)
                .filter("NOT _is_copy")
                .drop("_is_copy")
            )
        df = _apply_window_aggregates(
            df, window, slice_spec.orderBy(*order_by) if window.before else slice_spec
        )
        if window.key in bounds.busy:
            df = _merge_partial_aggregates(
                df, bounds.with_slice(hot_df, window.key, "inner"), window
            )
        df = _fill_aggregate_defaults(df.drop("_slice"), window)
    return df


def with_window_and_counts(
    df: DataFrame,
    order_by: Sequence[str],
    window: KeyWindow,
    count_cols: Mapping[str, str],
    row_key: str,
    num_partitions_fn: Callable[[int], int] | None = None,
) -> DataFrame:
    """Like :func:`with_key_windows` with a ``row_key``, but shuffle the full rows only once.

    ``count_cols`` maps additional key columns to output columns for their per-key row counts. The
    counts are computed from the key columns alone and attached during the shuffle for ``window``.

    ``num_partitions_fn`` maps the approximate row count to a partition count. If given, the output
    is range-partitioned by the window's key (nulls last) and then by ``order_by``.
    """
    bounds = _Cuts.find(df, [window.key], order_by, None, row_key)
    sliced_df = bounds.with_slice(df, window.key, scatters_nulls=False)
    counts_df = _count_shared_keys(sliced_df, window.key, count_cols, row_key)
    union_df = sliced_df.unionByName(counts_df, allowMissingColumns=True)
    if num_partitions_fn:
        union_df = union_df.repartitionByRange(
            num_partitions_fn(bounds.size), asc_nulls_last(window.key), "_slice"
        )

    # Each data row sorts directly after its counts row, if any, and before its duplicates.
    slice_spec = Window.partitionBy(window.key, "_slice")
    row_key_spec = slice_spec.orderBy(row_key, desc("_counts"))
    is_first = ~lag(row_key).over(row_key_spec).eqNullSafe(col(row_key))
    count_exprs = {
        name: when(col(key).isNotNull(), coalesce(col("_own")[name], lit(1)))
        for key, name in count_cols.items()
    }
    counted_df = (
        union_df.withColumns(
            {"_own": lag("_counts").over(row_key_spec), "_is_first": is_first}
        )
        .filter("_counts IS NULL AND (_is_first OR _own IS NOT NULL)")
        .withColumns(count_exprs)
        .drop("_counts", "_own", "_is_first")
    )
    aggregated_df = _apply_window_aggregates(
        counted_df, window, slice_spec.orderBy(*order_by)
    )
    if bounds.busy:
        hot_df = bounds.with_slice(
            bounds.busy_rows(df, [window], row_key), window.key, "inner"
        )
        aggregated_df = _merge_partial_aggregates(aggregated_df, hot_df, window)
    return _fill_aggregate_defaults(aggregated_df.drop("_slice"), window)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    size: int | None = None,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows of the table, without a single-partition sort."""
    keyed_df = df.withColumn("_all", lit(0))
    return with_key_windows(
        keyed_df, order_by, KeyWindow("_all", aggregates), size=size
    ).drop("_all")


@dataclass(frozen=True)
class _Cuts:
    """The sort-order boundaries that split hot keys into slices.

    There are at most a few boundaries per shuffle partition, regardless of table size. This limits
    the size of everything this module collects or broadcasts.
    """

    order: Sequence[str]
    # Approximate row count of the input.
    size: int
    # Hot key hashes, for each key column that has any.
    busy: Mapping[str, list[int]] = field(default_factory=dict)
    table: DataFrame | None = None
    most_per_key: int = 0

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: int | None,
        row_key: str | None,
    ) -> "_Cuts":
        config = SkewSamplingConfig(df.sparkSession)
        if size is not None and size <= 2 * config.slice_rows:
            return cls(order_by, size)
        # Spark pushes a filter on the row key down to the scan, ahead of any expensive step.
        random_value = random_fraction(row_key or struct(*keys, *order_by), 0, "cuts")
        sample_keys_df = df.filter(random_value < config.fraction).select(
            *keys, struct(*order_by).alias("_place")
        )
        sample_df, sample_size = checkpoint_with_count(sample_keys_df)
        size = round(sample_size / config.fraction)
        if sample_size <= 2 * config.per_slice:
            return cls(order_by, size)

        stack_args = ", ".join(f"'{key}', {key_hash_sql([key])}" for key in keys)
        group_cols = ["_column", "_fingerprint"]
        bounds_df, *hot_hashes, max_bounds_per_key = checkpoint_with_metrics(
            sample_df.sample(
                min(1.0, config.most_slices * config.per_slice / sample_size), seed=0
            )
            .selectExpr(
                "_place", f"stack({len(keys)}, {stack_args}) AS (_column, _fingerprint)"
            )
            .withColumn(
                "_number",
                row_number().over(Window.partitionBy(group_cols).orderBy("_place")),
            )
            .filter(f"_number % {config.per_slice} = 0")
            .groupBy(group_cols)
            .agg(sort_array(collect_list("_place")).alias("_cuts")),
            *(
                expr(f"collect_list(IF(_column = '{key}', _fingerprint, NULL))")
                for key in keys
            ),
            F.max(F.size("_cuts")),
        )
        hot_hashes = {key: hashes for key, hashes in zip(keys, hot_hashes) if hashes}
        return cls(order_by, size, hot_hashes, bounds_df, max_bounds_per_key)

    def is_busy(self) -> Column:
        """Return a predicate that matches rows with a hot key in any key column."""
        conditions = (
            is_in_numbers(key_hash_sql([key]), hashes)
            for key, hashes in self.busy.items()
        )
        return reduce(or_, conditions)

    def busy_rows(
        self, df: DataFrame, windows: Sequence[KeyWindow], row_key: str
    ) -> DataFrame:
        """Return the deduplicated hot-key rows, with only the columns that the windows read."""
        input_cols = (
            agg.column or row_key for window in windows for agg in window.folds.values()
        )
        columns = dict.fromkeys([*self.busy, *self.order, *input_cols])
        return checkpoint(
            deduplicate_by_key(df.filter(self.is_busy()).select(*columns), row_key)
        )

    def with_slice(
        self, df: DataFrame, key: str, how: str = "left", scatters_nulls: bool = True
    ) -> DataFrame:
        """Add ``_slice``, the number of its key's boundaries below the row. ``inner`` keeps hot keys."""
        # Null keys need no window, so they are salted to keep them from landing in one task.
        is_salted = col(key).isNull() & lit(scatters_nulls)
        null_salt = when(is_salted, F.hash(*self.order))
        if key not in self.busy:
            return df.withColumn("_slice", null_salt.otherwise(0))

        hashed_df = with_expensive_columns(
            df, {"_own_fingerprint": expr(key_hash_sql([key]))}
        )
        key_matches = expr(f"_column = '{key}' AND _fingerprint = _own_fingerprint")
        sliced_df = hashed_df.join(broadcast(self.table), key_matches & ~is_salted, how)
        sliced_df = sliced_df.withColumn("_slice", null_salt.otherwise(0))
        sort_key = f"struct({', '.join(self.order)})"
        for power in reversed(range(self.most_per_key.bit_length())):
            is_past_bound = f"try_element_at(_cuts, _slice + {2**power}) < {sort_key}"
            sliced_df = sliced_df.withColumn(
                "_slice", expr(f"_slice + IF({is_past_bound}, {2**power}, 0)")
            )
        return sliced_df.select(*map(quoted, df.columns), "_slice")


def _count_shared_keys(
    sliced_df: DataFrame, key: str, count_cols: Mapping[str, str], row_key: str
) -> DataFrame:
    """Return ``_counts`` and ``_slice`` for each row that shares a counted key with another row."""
    keys_df = sliced_df.select(row_key, key, col("_slice").alias("_home"), *count_cols)
    windows = (
        KeyWindow(count_key, whole={name: row_count()})
        for count_key, name in count_cols.items()
    )
    return (
        with_key_windows(keys_df, [row_key], *windows, row_key=row_key)
        .filter(reduce(or_, (col(name) > 1 for name in count_cols.values())))
        .withColumn("_counts", struct(*count_cols.values()))
        .select(row_key, key, col("_home").alias("_slice"), "_counts")
    )


def _apply_window_aggregates(
    df: DataFrame, window: KeyWindow, slice_spec: WindowSpec
) -> DataFrame:
    aggregates = window.folds.items()
    return df.withColumns(
        {
            name: agg.of_rows().over(window.frame(name, slice_spec))
            for name, agg in aggregates
        }
    )


def _merge_partial_aggregates(
    aggregated_df: DataFrame, hot_df: DataFrame, window: KeyWindow
) -> DataFrame:
    """Merge each hot key's per-slice results with the partial aggregates of its other slices."""
    aggregates = window.folds
    cross_slice_spec = Window.partitionBy(window.key).orderBy("_slice")
    carry_struct = struct(
        *(
            agg.aggregate(name).over(window.frame(name, cross_slice_spec)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    carry_df = (
        hot_df.groupBy(window.key, "_slice")
        .agg(*(agg.of_rows().alias(name) for name, agg in aggregates.items()))
        .select(window.key, "_slice", carry_struct.alias("_carry"))
    )
    carry = col("_carry")
    running_exprs = {
        name: agg.merge(carry[name], col(name)) for name, agg in window.before.items()
    }
    whole_key_exprs = {name: coalesce(carry[name], name) for name in window.whole}
    return (
        aggregated_df.join(broadcast(carry_df), [window.key, "_slice"], "left")
        .withColumns(running_exprs | whole_key_exprs)
        .select(*map(quoted, aggregated_df.columns))
    )


def _fill_aggregate_defaults(df: DataFrame, window: KeyWindow) -> DataFrame:
    has_key = col(window.key).isNotNull()
    return df.withColumns(
        {
            name: when(has_key, coalesce(name, lit(agg.of_nothing)))
            for name, agg in window.folds.items()
        }
    )

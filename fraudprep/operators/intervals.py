"""Range and as-of joins on an integer key, implemented as hash joins.

Both first convert the right-hand table into *segments*: disjoint intervals ``[first, last]``
that each map to one value. A point then matches at most one segment, so the join never fans out
and also works on streaming DataFrames.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fraudprep.functions.values import is_in_numbers
from fraudprep.operators.checkpoints import checkpoint_with_metrics
from fraudprep.operators.dedup import top_n_per_key
from fraudprep.operators.joins import Lookup, estimate_table_bytes
from fraudprep.operators.key_windows import (
    KeyWindow,
    max_aggregate,
    total,
    with_key_windows,
    with_running_aggregates,
)

SEGMENTS_PER_BATCH = 10_000
MAX_HOT_BUCKETS = 4096


def split_at_buckets(ranges_df: DataFrame, bucket_bits: int) -> DataFrame:
    """Split ranges at every multiple of ``2 ** bucket_bits`` and add each subrange's ``_bucket``."""
    buckets = sequence(
        shiftright("first", bucket_bits), shiftright("last", bucket_bits)
    )
    bucket_start = shiftleft("_bucket", bucket_bits)
    return ranges_df.withColumn("_bucket", explode(buckets)).withColumns(
        {
            "first": greatest("first", bucket_start),
            "last": least("last", bucket_start + (2**bucket_bits - 1)),
        }
    )


def resolve_overlapping_ranges(
    ranges_df: DataFrame, value_col: str, bucket_bits: int = 24
) -> DataFrame:
    """Resolve overlapping ``(first, last, value_col)`` ranges into segments with the same columns.

    Where ranges overlap, precedence goes to the latest start, then the earliest end, then the
    smallest value, nulls last. An outer range resumes after a nested range ends.

    Ranges are partitioned by bucket and sorted, and each task runs a single sweep-line pass with a
    stack of open ranges. A self-join would be quadratic in the nesting depth. With the default
    bucket width, a range of 32-bit keys splits into at most 256 subranges.
    """
    ranges_df = ranges_df.select(
        col("first").cast("bigint"), col("last").cast("bigint"), value_col
    )
    ascending_precedence = [
        "_bucket",
        "_start",
        desc("_end"),
        desc_nulls_first(value_col),
    ]
    bucketed_df = split_at_buckets(
        ranges_df.withColumns({"_start": col("first"), "_end": col("last")}),
        bucket_bits,
    )

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def iter_segments(sorted_ranges: Iterator[tuple]) -> Iterator[tuple]:
        open_ranges, position = [], None
        for first, last, value in sorted_ranges:
            while open_ranges and position < first:
                open_last, open_value = open_ranges[-1]
                end = min(open_last, first - 1)
                yield position, end, open_value
                position = end + 1
                if end == open_last:
                    open_ranges.pop()
            while open_ranges and open_ranges[-1][0] <= last:
                open_ranges.pop()
            open_ranges.append((last, value))
            position = first
        for open_last, open_value in reversed(open_ranges):
            yield position, open_last, open_value
            position = open_last + 1

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = iter_segments(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(segments, SEGMENTS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    arrow_schema = to_arrow_schema(ranges_df.schema)
    return (
        bucketed_df.repartition("_bucket")
        .sortWithinPartitions(*ascending_precedence)
        .select(*ranges_df.columns)
        .mapInArrow(sweep_partition, ranges_df.schema)
    )


def build_forward_asof_segments(
    df: DataFrame, key: str, min_point: int, tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Build segments for a forward as-of join, matching a point to the nearest key at or above it.

    For duplicate keys, the first row by ``tie_breakers`` is kept. Segments start at ``min_point``.
    """
    deduplicated_df = with_running_aggregates(
        top_n_per_key(df, [key], tie_breakers), [key], _previous=max_aggregate(key)
    )
    segment_start = coalesce(col("_previous") + 1, lit(min_point))
    return deduplicated_df.withColumns({"first": segment_start, "last": col(key)}).drop(
        "_previous"
    )


def merge_adjacent_segments(
    segments_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent segments that have the same values, using null-safe equality."""
    length = expr("last - first + 1 AS _length")
    coverage_df = with_key_windows(
        segments_df.select(
            "first", "last", length, struct(*value_cols).alias("_values")
        ),
        ["first"],
        KeyWindow("_values", before={"_covered": total("_length")}),
    )
    # Gaps and islands: the count of earlier points without these values identifies a contiguous run.
    run_id = (col("first") - col("_covered")).alias("_run")
    return (
        coverage_df.groupBy("_values", run_id)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("first", "last", "_values.*")
    )


def find_gaps(segments_df: DataFrame, min_point: int, max_point: int) -> DataFrame:
    """Return the maximal uncovered intervals ``(first, last)`` in ``[min_point, max_point]``."""
    sentinel_df = segments_df.sparkSession.range(
        max_point + 1, max_point + 2, numPartitions=1
    )
    bounds_df = segments_df.select("first", "last").union(
        sentinel_df.select("id", "id")
    )
    return (
        with_running_aggregates(bounds_df, ["first"], _previous=max_aggregate("last"))
        .select(
            coalesce(col("_previous") + 1, lit(min_point)).alias("first"),
            (col("first") - 1).alias("last"),
        )
        .where(col("first") <= col("last"))
    )


class SegmentIndex:
    """Segments indexed by bucket, so that looking up a point's segment is an equi-join.

    With the default bucket width, bucketing adds at most 65,536 rows to disjoint segments over
    32-bit keys. A point is compared with every segment in its bucket, so hot buckets are subdivided.
    """

    def __init__(self, segments_df: DataFrame, bucket_bits: int = 16):
        self._bucket_bits = bucket_bits
        self._fine_bits = bucket_bits // 2
        bucketed_df = split_at_buckets(segments_df, bucket_bits)
        top_buckets_sql = (
            f"approx_top_k(_bucket, {MAX_HOT_BUCKETS}, {32 * MAX_HOT_BUCKETS})"
        )
        hot_buckets = expr(
            f"filter({top_buckets_sql}, bucket -> bucket.count > {2**self._fine_bits}).item"
        )
        bucketed_df, size_bytes, self._crowded = checkpoint_with_metrics(
            bucketed_df, estimate_table_bytes(bucketed_df), hot_buckets
        )
        if self._crowded:
            is_hot_bucket = is_in_numbers("_bucket", self._crowded)
            subdivided_df = split_at_buckets(
                bucketed_df.where(is_hot_bucket), self._fine_bits
            )
            bucketed_df = bucketed_df.where(~is_hot_bucket).union(subdivided_df)
            bucketed_df, size_bytes = checkpoint_with_metrics(
                bucketed_df, estimate_table_bytes(bucketed_df)
            )
        indexed_df = bucketed_df.withColumn("_bucket", self._bucket_of("first"))
        self._pieces = Lookup(
            indexed_df.withColumnsRenamed({"first": "_first", "last": "_last"}),
            size_bytes,
        )

    def join_onto(self, df: DataFrame, point_col: str, how: str = "inner") -> DataFrame:
        """Join each row to the segment containing ``point_col``, adding the segment's value columns."""
        bucketed_df = df.withColumn("_bucket", self._bucket_of(point_col))
        range_condition = expr(f"{point_col} BETWEEN _first AND _last")
        joined_df = self._pieces.join_onto(
            bucketed_df, ["_bucket"], how, range_condition
        )
        return joined_df.drop("_bucket", "_first", "_last")

    def _bucket_of(self, point_col: str) -> Column:
        """Return the point's bucket id: odd for fine buckets and even for coarse buckets."""
        coarse_sql, fine_sql = (
            f"shiftright({point_col}, {bits})"
            for bits in (self._bucket_bits, self._fine_bits)
        )
        fine_bucket_id = when(
            is_in_numbers(coarse_sql, self._crowded), expr(f"2 * {fine_sql} + 1")
        )
        return fine_bucket_id.otherwise(expr(f"2 * {coarse_sql}"))

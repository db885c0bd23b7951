"""Tests for range and as-of joins against a brute-force scan of all ranges for each point."""

from itertools import groupby

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last

from fraudprep.operators import intervals
from fraudprep.sources.tables import create_small_df
from tests.support.frames import collect_tuples

POINTS = range(64)
BUCKET_BITS = 4

_bounds_strategy = st.tuples(st.sampled_from(POINTS), st.sampled_from(POINTS)).map(
    sorted
)
_range_strategy = st.builds(
    lambda bounds, name: (*bounds, name),
    _bounds_strategy,
    st.sampled_from(["a", "B", None]),
)
given_ranges = given(ranges=st.lists(_range_strategy, min_size=3, max_size=25))
fast_settings = settings(max_examples=6, deadline=None, derandomize=True, database=None)

DEEPLY_NESTED_RANGES = [(n, 60 - n, "aB"[n % 2]) for n in range(30)]


def make_ranges_df(spark, ranges):
    return create_small_df(spark, ranges, "first bigint, last bigint, name string")


def find_innermost_range(ranges, point):
    containing_ranges = [row for row in ranges if row[0] <= point <= row[1]]
    return min(
        containing_ranges,
        key=lambda row: (-row[0], row[1], row[2] is None, row[2]),
        default=None,
    )


@fast_settings
@given_ranges
@example(ranges=[])
@example(ranges=DEEPLY_NESTED_RANGES)
def test_range_join_matches_only_innermost_range(spark, ranges):
    segments_df = intervals.resolve_overlapping_ranges(
        make_ranges_df(spark, ranges), "name", BUCKET_BITS
    )
    joined_df = intervals.SegmentIndex(segments_df, BUCKET_BITS).join_onto(
        spark.range(64), "id"
    )
    expected = [
        (point, match[2])
        for point in POINTS
        if (match := find_innermost_range(ranges, point))
    ]
    assert sorted(collect_tuples(joined_df)) == expected


@fast_settings
@given_ranges
def test_forward_asof_join_matches_next_start_at_or_after_point(spark, ranges):
    ranges_df = make_ranges_df(spark, ranges).toDF("start", "end", "name")
    segments_df = intervals.build_forward_asof_segments(
        ranges_df, "start", 0, ["end", asc_nulls_last("name")]
    )
    joined_df = intervals.SegmentIndex(segments_df, BUCKET_BITS).join_onto(
        spark.range(64), "id", "left"
    )
    sorted_ranges = sorted(
        ranges, key=lambda row: (row[0], row[1], row[2] is None, row[2])
    )
    matches = (
        next((row for row in sorted_ranges if row[0] >= point), [None] * 3)
        for point in POINTS
    )
    assert sorted(collect_tuples(joined_df)) == [
        (point, *match) for point, match in zip(POINTS, matches)
    ]


@fast_settings
@given_ranges
@example(ranges=[])
def test_merged_segments_and_gaps_cover_every_point_once(spark, ranges):
    segments_df = intervals.resolve_overlapping_ranges(
        make_ranges_df(spark, ranges), "name", BUCKET_BITS
    )
    merged_segments = collect_tuples(
        intervals.merge_adjacent_segments(segments_df, ["name"])
    )
    gaps = collect_tuples(intervals.find_gaps(segments_df, POINTS[0], POINTS[-1]))
    groups = groupby(
        POINTS, key=lambda point: (find_innermost_range(ranges, point) or ())[2:]
    )
    expected_runs = [(list(points), label) for label, points in groups]
    assert sorted(merged_segments + gaps) == [
        (run[0], run[-1], *label) for run, label in expected_runs
    ]

"""Per-key row counts over trailing time windows.

A sliding window frame is recomputed for every row, which is quadratic. Instead, each count is the
difference between the cumulative counts at the end and the start of the window.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from fraudprep.functions.times import interval, interval_sql
from fraudprep.functions.values import is_in_numbers
from fraudprep.operators.checkpoints import checkpoint_with_count
from fraudprep.operators.key_windows import KeyWindow, total, with_key_windows
from fraudprep.operators.skew import find_hot_key_hashes, key_hash_sql


def with_trailing_counts(
    df: DataFrame, key: str, time_col: str, durations: Mapping[str, timedelta]
) -> DataFrame:
    """Add one count column per named duration. Windows exclude their start and include their end.

    ``df`` must have no duplicate rows or null keys. It should be narrow and cheap to scan.
    """
    hot_key_hashes = find_hot_key_hashes(df, [key])
    is_hot_key = is_in_numbers(key_hash_sql([key]), hot_key_hashes)
    counts_df = _count_with_cumulative_windows(
        df.filter(~is_hot_key), key, time_col, durations
    )
    return (
        counts_df.union(
            _count_with_boundary_markers(
                df.filter(is_hot_key), key, time_col, durations
            )
        )
        if hot_key_hashes
        else counts_df
    )


def _count_with_cumulative_windows(
    df: DataFrame, key: str, time_col: str, durations: Mapping[str, timedelta]
) -> DataFrame:
    def count_up_to(frame_end: str) -> Column:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return expr(f"count(*) OVER (PARTITION BY {key} ORDER BY {time_col} {frame})")

    start_counts = {
        name: count_up_to(f"{interval_sql(duration)} PRECEDING")
        for name, duration in durations.items()
    }
    return df.withColumns(
        {
            name: count_up_to("CURRENT ROW") - start_count
            for name, start_count in start_counts.items()
        }
    )


def _count_with_boundary_markers(
    df: DataFrame, key: str, time_col: str, durations: Mapping[str, timedelta]
) -> DataFrame:
    """Count using marker rows at window boundaries, as a frame cannot span a hot key's slices."""
    df, num_rows = checkpoint_with_count(df)
    # Event 0 is the original row. Markers sort after it, so they count rows at the same timestamp.
    offsets = [timedelta(0), timedelta(0), *durations.values()]
    event_times = array(*(col(time_col) - interval(offset) for offset in offsets))
    events_df = df.select("*", posexplode(event_times).alias("_event", "_time"))
    cumulative_df = with_key_windows(
        events_df.withColumn("_is_row", expr("int(_event = 0)")),
        ["_time", "_event", *df.drop(key, time_col).columns],
        KeyWindow(key, before={"_so_far": total("_is_row")}),
        size=num_rows * len(offsets),
    )

    def count_at_marker(event: int) -> Column:
        return expr(f"max(_so_far) FILTER (WHERE _event = {event})")

    count_exprs = (
        (count_at_marker(1) - count_at_marker(event)).alias(name)
        for event, name in enumerate(durations, 2)
    )
    return cumulative_df.filter("_event > 0").groupBy(df.columns).agg(*count_exprs)

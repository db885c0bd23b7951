"""Tests for late-arriving purchases that update previously written stream output."""

import shutil
from datetime import datetime

import pytest

from fraudprep.errors import InputError
from fraudprep.queries import streams
from fraudprep.schemas import RAW_PURCHASES, RAW_RANGES
from tests.support.frames import collect_tuples
from tests.support.tables import write_table


def write_purchases_file(data_dir, *purchases):
    """Write a Parquet file of purchases, each given as ``(txn_id, user_id, time of day)``."""
    defaults = {
        "signup_time": "2024-01-01 00:00:00",
        "device_id": "D",
        "ip_address": "1.0.0.1",
    }
    rows = [
        defaults
        | {
            "txn_id": txn_id,
            "user_id": user_id,
            "purchase_time": f"2024-03-10 {time}",
            "class": 0,
        }
        for txn_id, user_id, time in purchases
    ]
    path = data_dir / "shop_purchases.parquet" / f"{purchases[0][0]}.parquet"
    write_table(path, rows, RAW_PURCHASES)


def test_late_purchase_merges_only_adjacent_bursts(strained, tmp_path):
    def run_bursts_stream():
        bursts_df = streams.stream_device_bursts(
            strained, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(
            collect_tuples(
                bursts_df.select("first_purchase_time", "purchases", "user_count")
            )
        )

    times = ["02:00:00", "03:00:00", "03:30:00.000001"]
    write_purchases_file(
        tmp_path,
        *(
            (3 * n + user_id, user_id, times[n])
            for n in range(3)
            for user_id in range(3)
        ),
    )
    first, second, third = (
        datetime.fromisoformat(f"2024-03-10 {time}") for time in times
    )
    assert run_bursts_stream() == [(first, 3, 3), (second, 3, 3), (third, 3, 3)]
    write_purchases_file(tmp_path, (100, None, "02:30:00"))
    assert run_bursts_stream() == [(first, 7, 3), (third, 3, 3)]


def test_late_purchase_updates_gap_of_next_purchase(strained, tmp_path):
    def run_gaps_stream():
        gaps_df = streams.stream_user_gaps(
            strained, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(collect_tuples(gaps_df.drop("user_id", "purchase_time")))

    ip_range = dict(zip(RAW_RANGES, ("1.0.0.0", "1.0.0.255", "Peru")))
    write_table(tmp_path / "ip_ranges.parquet", [ip_range], RAW_RANGES)
    write_purchases_file(tmp_path, (1, 7, "02:00:00"), (2, 7, "06:00:00"))
    assert run_gaps_stream() == [(1, None, 999), (2, 1, 4)]
    write_purchases_file(
        tmp_path, (3, 7, "01:00:00"), (0, 7, "06:00:00"), (1, 7, "02:00:00")
    )
    assert run_gaps_stream() == [(0, 1, 4), (1, 3, 1), (2, 0, 0), (3, None, 999)]


@pytest.mark.parametrize(
    "stream", [streams.stream_user_gaps, streams.stream_device_bursts]
)
def test_rejects_output_dir_with_missing_history(spark, tmp_path, stream):
    ip_range = dict(zip(RAW_RANGES, ("1.0.0.0", "1.0.0.255", "Peru")))
    write_table(tmp_path / "ip_ranges.parquet", [ip_range], RAW_RANGES)
    write_purchases_file(
        tmp_path, *((user_id, user_id, "02:00:00") for user_id in range(3))
    )
    stream(spark, str(tmp_path), str(tmp_path / "out"))
    shutil.copytree(
        tmp_path / "out", tmp_path / "part", ignore=shutil.ignore_patterns("history")
    )
    with pytest.raises(InputError, match="without their history"):
        stream(spark, str(tmp_path), str(tmp_path / "part"))

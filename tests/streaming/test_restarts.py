"""Tests that stream output matches the batch result regardless of input splits and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fraudprep.queries import streams
from tests.support.tables import assert_same_rows

STREAMED_TABLES = {
    streams.stream_clean_and_geolocate: "shop_purchases",
    streams.stream_daily_class_balance: "shop_purchases",
    streams.stream_usage_counts: "shop_purchases",
    streams.stream_user_gaps: "shop_purchases",
    streams.stream_device_bursts: "shop_purchases",
    streams.stream_feed_upsert: "purchase_feed",
    streams.stream_feed_health: "purchase_feed",
    streams.stream_feed_features: "purchase_feed",
    streams.stream_score_feed: "purchase_feed",
}


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    (commits_dir,) = output_dir.glob("streams/*/progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def run_in_three_parts(spark, stream, source: Path, folder: Path):
    filename = f"{STREAMED_TABLES[stream]}.parquet"
    data_dir = shutil.copytree(
        source, folder / "data", ignore=shutil.ignore_patterns(filename)
    )
    (data_dir / filename).mkdir()
    source_table = pq.read_table(source / filename)
    for part in range(3):
        pq.write_table(
            source_table[part::3], data_dir / filename / f"part-{part}.parquet"
        )
        result_df = stream(spark, str(data_dir), str(folder / "out"))
        if part == 1:
            delete_last_commit(folder / "out")
    return result_df.toArrow()


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward, query_pool, tmp_path_factory):
    tests = (
        item for item in request.session.items if "interrupted" in item.fixturenames
    )
    selected_streams = [test.callspec.params["stream"] for test in tests]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.fraudprep.bucketRows", "100")
    session.conf.set("spark.fraudprep.compactAfter", "2")
    return {
        stream: query_pool.submit(
            run_in_three_parts,
            session,
            stream,
            awkward.folder,
            tmp_path_factory.mktemp("stream"),
        )
        for stream in reversed(selected_streams)
    }


@pytest.mark.parametrize("stream", STREAMED_TABLES)
def test_result_is_unaffected_by_late_rows_duplicates_and_batch_replay(
    awkward, interrupted, stream
):
    assert_same_rows(interrupted[stream].result(), awkward.result(stream))

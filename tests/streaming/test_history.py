"""Tests that stream history reads scale with the batch size rather than the history size."""

from fraudprep.sources.tables import create_small_df
from fraudprep.streaming.history import UserHistory
from fraudprep.streaming.runner import StreamOutput
from tests.support.frames import get_query_plan, collect_tuples


def test_partition_pruning_bounds_rows_scanned_as_history_grows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.fraudprep.bucketRows", "200")
    batch_df, rows_scanned = session.range(2), []
    for size in (1000, 10_000):
        table = StreamOutput(session, str(tmp_path)).bucketed_table(
            f"{size}", batch_df.schema, ["id"]
        )
        table.write_batch(session.range(size), 0)
        assert sorted(collect_tuples(table.matching(batch_df))) == [(0,), (1,)]
        assert "PartitionFilters" in get_query_plan(table.buckets_of(batch_df))
        rows_scanned.append(table.buckets_of(batch_df).count())
    assert max(rows_scanned) <= 2 * 200


def test_key_lookup_across_batch_sizes_replays_and_compaction(strained, tmp_path):
    keys_df = create_small_df(strained, [(1,), (1,), (50,), (None,)], "id int")
    output = StreamOutput(strained, str(tmp_path))
    table = output.bucketed_table("ids", strained.range(0).schema, ["id"])
    assert table.matching(keys_df).isEmpty()
    batches = [
        (0, 250, [1, 50]),
        (1, 2, [1, 1, 50]),
        (2, 0, [1, 1, 50]),
        (1, 2, [1, 1, 50]),
    ]
    for batch_id, size, expected in batches:
        table.write_batch(strained.range(size), batch_id)
        assert sorted(row.id for row in table.matching(keys_df).collect()) == expected
    assert len(table.live()) == 1
    assert table.read().count() == 252


def test_fetches_individual_purchases_only_for_affected_time_bucket(spark, tmp_path):
    def make_purchases(start, stop, step=1):
        time_expr = "TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(0, 0, int(id)) purchase_time"
        minutes_df = spark.range(start, stop, step)
        return minutes_df.selectExpr("7L user_id", time_expr, "1L ip_int", "id txn_id")

    history = UserHistory(StreamOutput(spark, str(tmp_path)), make_purchases(0, 0))
    for batch_id in (0, 1):
        history.add(make_purchases(batch_id, 30, 2), batch_id)
    boundary_exprs = "first.txn_id AS first", "last.txn_id AS last"
    runs_df = history.around(make_purchases(15, 16)).selectExpr(
        *boundary_exprs, "purchases"
    )
    assert sorted(collect_tuples(runs_df)) == [
        (0, 9, 10),
        *((n, n, 1) for n in range(10, 20)),
        (20, 29, 10),
    ]

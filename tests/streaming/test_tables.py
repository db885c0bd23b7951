"""Tests for streaming sink tables."""

from pyspark.sql.types import StructType

from fraudprep.sources.tables import create_small_df
from fraudprep.streaming.runner import STATE_STORE_DEFAULTS, StreamOutput
from tests.support.frames import collect_tuples

SCHEMA = "key string, version int"


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    table = StreamOutput(spark, str(tmp_path)).append_table(
        "rows", StructType.fromDDL(SCHEMA)
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.write_batch(create_small_df(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert sorted(collect_tuples(table.read())) == [("a", 0), ("a", 1)]


def test_compaction_preserves_upserts_and_deletes(strained, tmp_path):
    output = StreamOutput(strained, str(tmp_path))
    table, expected = (
        output.upsert_table("rows", StructType.fromDDL(SCHEMA), ["key"]),
        {},
    )
    batches = [
        (["a", "b", None], []),
        (["a"], ["b"]),
        ([None, "c"], []),
        (["b"], ["a", "z"]),
    ]
    for batch_id, (upserted_keys, deleted_keys) in enumerate(batches):
        upserts_df = create_small_df(
            strained, [(key, batch_id) for key in upserted_keys], SCHEMA
        )
        table.write_batch(
            upserts_df,
            batch_id,
            create_small_df(strained, zip(deleted_keys), "key string"),
        )
        expected |= dict.fromkeys(upserted_keys, batch_id)
        expected = {
            key: version for key, version in expected.items() if key not in deleted_keys
        }
        assert sorted(collect_tuples(output.read("rows")), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(table.live()) == 2


def test_upsert_keeps_latest_version_on_out_of_order_arrival(strained, tmp_path):
    output = StreamOutput(strained, str(tmp_path))
    table = output.upsert_table(
        "rows", StructType.fromDDL(SCHEMA), ["key"], newest_by=["version"]
    )
    for batch_id, version in enumerate([2, 9, 3, 1]):
        table.write_batch(create_small_df(strained, [("a", version)], SCHEMA), batch_id)
    assert (
        collect_tuples(table.read())
        == collect_tuples(output.read("rows"))
        == [("a", 9)]
    )


def test_stream_with_trigger_interval_keeps_running_and_restores_session_conf(
    spark, tmp_path
):
    session = spark.newSession()
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    counts_df = (
        session.readStream.schema(SCHEMA).parquet(str(input_dir)).groupBy("key").count()
    )
    output = StreamOutput(session, str(tmp_path / "out"), interval="100 milliseconds")
    active_stream = output.maintain("counts", counts_df, ["key"])
    try:
        for expected in (1, 2):
            create_small_df(session, [("a", 0)], SCHEMA).write.mode("append").parquet(
                str(input_dir)
            )
            active_stream.query.processAllAvailable()
            assert collect_tuples(active_stream.table.read()) == [("a", expected)]
    finally:
        active_stream.query.stop()
    assert all(
        session.conf.get(conf_key, None) is None for conf_key in STATE_STORE_DEFAULTS
    )

"""Recovery from a partially written micro-batch must not lose or duplicate records."""

import itertools

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.classic.dataframe import DataFrame

from reshelve import Migration
from reshelve.errors import MissingCollectionError
from reshelve.jobs import equivalent_sql, streams
from reshelve.operators.lookup import Lookup
from reshelve.streaming import runner, upkeep
from tests.helpers import assert_same_rows, collect_records, run_sql


def assert_stream_matches_sql(spark, data_dir, job_name):
    _, expected = run_sql(equivalent_sql(job_name), data_dir)
    assert_same_rows(
        collect_records(getattr(streams, job_name)(spark, data_dir)), expected
    )


@pytest.mark.parametrize("name", ["stream_enrich_changes", "stream_match_acks"])
def test_recovers_from_partially_written_batch(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    """While the failure flag is set, the last partition's task fails after others have written."""
    failure_flag = tmp_path / "trap"
    write_stream = DataFrame.writeStream
    batch_counter = itertools.count()
    last_partition = int(spark.conf.get("spark.sql.shuffle.partitions")) - 1

    def fail_if_flag_set(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == last_partition
            and failure_flag.read_text()
        ):
            raise OSError("a crash, made up for the test")

    def write_stream_with_failure(df):
        return write_stream.fget(df.mapInArrow(fail_if_flag_set, df.schema))

    def replay_with_failure(start_query, *tables):
        def start(*query_args):
            if next(batch_counter) == 1:
                failure_flag.write_text("set")
                with pytest.raises(
                    StreamingQueryException, match="made up for the test"
                ):
                    start_query(*query_args).awaitTermination()
            failure_flag.write_text("")
            return start_query(*query_args)

        runner.rehearse(start, *tables)

    monkeypatch.setattr(DataFrame, "writeStream", property(write_stream_with_failure))
    monkeypatch.setattr(streams, "rehearse", replay_with_failure)
    assert_stream_matches_sql(spark, awkward_dir, name)


def test_enriches_stream_when_lookup_exceeds_broadcast_threshold(
    spark, awkward_dir, monkeypatch, as_at_scale
):
    monkeypatch.setattr(
        streams, "Lookup", lambda *args: Lookup(*args, max_broadcast_bytes=0)
    )
    assert_stream_matches_sql(spark, awkward_dir, "stream_enrich_changes")


def test_migrate_stream_keeps_latest_version_per_id_in_batch(spark, store, tmp_path):
    versions_df = spark.createDataFrame(
        [("1", None), ("1", 2), ("1", 1), ("2", None)], "_id string, n int"
    )
    replay = runner.TableReplay(versions_df, deliveries=1)
    target = store.save("target", versions_df.limit(0))
    replay.deliver(0)
    checkpoint = str(tmp_path / "progress")
    upkeep.migrate_stream(
        replay.stream(), Migration(), target, checkpoint, "n"
    ).awaitTermination()
    assert sorted(target.read().collect()) == [("1", 2), ("2", None)]


def test_running_query_applies_late_changes_in_sequence_order(spark, store, tmp_path):
    changes = [
        (5, "create", "1", "second"),
        (4, "upsert", "1", ""),
        (3, "create", "1", "first"),
    ]
    feed = spark.createDataFrame(
        changes * 2, "seq long, bulk_action string, _id string, v string"
    )
    replay = runner.TableReplay(feed.coalesce(1))
    target = store.collection("target")
    target.create("_id string, v string")
    applier = upkeep.ChangeFeedApplier(target, target, store.collection("journal"))
    query = applier.follow(
        replay.stream(), str(tmp_path / "progress"), "100 milliseconds"
    )
    try:
        for batch_index, expected_value in enumerate(["second", "second", "first"]):
            replay.deliver(batch_index)
            query.processAllAvailable()
            assert target.read().collect() == [("1", expected_value, 5)]
    finally:
        query.stop()
    assert applier.rejects().select("seq", "_reason").collect() == [
        (4, "unknown_action")
    ]


def test_stream_does_not_start_when_target_is_missing(spark, store, tmp_path):
    stream = runner.TableReplay(spark.range(3).selectExpr("string(id) AS _id")).stream()
    with pytest.raises(MissingCollectionError):
        upkeep.migrate_stream(
            stream, Migration(), store.collection("absent"), str(tmp_path)
        )
    assert spark.streams.active == []

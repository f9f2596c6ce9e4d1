import json
import random
import shutil
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from reshelve import Store
from reshelve.errors import (
    ConcurrentWriteError,
    MissingCollectionError,
    SchemaConflictError,
)
from reshelve.storage import collection as collection_module
from tests.helpers import (
    assert_same_rows,
    with_read_counter,
    get_query_plan,
    get_shuffled_columns,
    collect_tuples,
)

PARTITION_BY_ID = {"partitions": 8, "partition_by": ["_id"]}


@pytest.fixture
def letters(spark, store):
    return store.save(
        "letters",
        spark.createDataFrame([("1", "a"), ("2", "b")], "_id string, v string"),
    )


def changes(spark, *rows):
    return spark.createDataFrame(
        list(rows), "_id string, v string, _deleted boolean, _reason string"
    )


def test_create_returns_whether_collection_was_created(store):
    collection = store.collection("new")
    with pytest.raises(MissingCollectionError):
        collection.read()
    assert collection.create("_id string, v int") is True
    assert collection.create("_id string, other string") is False
    assert collection.read().dtypes == [("_id", "string"), ("v", "int")]
    assert collection.read().isEmpty()


def test_upsert_updates_inserts_deletes_and_quarantines(spark, letters):
    version = letters.upsert(
        changes(
            spark,
            ("1", None, True, None),
            ("2", "B", None, None),
            ("3", "c", False, None),
            ("4", "d", None, "bad"),
        )
    )
    assert collect_tuples(letters.read()) == {("2", "B"), ("3", "c")}
    assert collect_tuples(letters.rejects(), "_id", "_reason") == {("4", "bad")}
    assert (version.written, version.rejected) == (3, 1)


def test_rejected_delete_is_not_applied(spark, letters):
    letters.upsert(changes(spark, ("1", None, True, "refused")))
    assert letters.read().count() == 2


def test_failed_write_leaves_collection_unchanged(letters):
    failing_df = letters.read().selectExpr(
        "_id", "if(_id = '2', raise_error('no'), 'x') AS v"
    )
    for write in (letters.upsert, letters.replace):
        with pytest.raises(SparkRuntimeException):
            write(failing_df)
    assert collect_tuples(letters.read()) == {("1", "a"), ("2", "b")}


def test_reads_support_snapshot_isolation_and_time_travel(letters):
    initial_version = letters.version()
    snapshot_df = letters.read()
    letters.replace(snapshot_df.selectExpr("_id", "upper(v) AS v"))
    assert collect_tuples(snapshot_df) == {("1", "a"), ("2", "b")}
    assert collect_tuples(letters.read()) == {("1", "A"), ("2", "B")}
    assert collect_tuples(letters.read(initial_version)) == collect_tuples(snapshot_df)


def test_upsert_on_stale_version_raises_concurrent_write_error(spark, letters):
    stale_version = letters.version()
    letters.upsert(changes(spark, ("1", "first", None, None)))
    with pytest.raises(ConcurrentWriteError):
        letters.upsert(changes(spark, ("1", "second", None, None)), onto=stale_version)
    assert ("1", "first") in collect_tuples(letters.read())


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, letters):
    letters.upsert(spark.createDataFrame([("2", 7)], "_id string, n int"))
    assert collect_tuples(letters.read()) == {("1", "a", None), ("2", None, 7)}
    with pytest.raises(SchemaConflictError):
        letters.upsert(spark.createDataFrame([("2", 7)], "_id string, v int"))


def test_auto_compaction_limits_change_set_count(spark, letters, monkeypatch):
    monkeypatch.setattr(collection_module, "MAX_CHANGE_SETS", 2)
    base = letters.version().base
    letters.upsert(changes(spark, ("1", None, True, None)))
    for n in range(3):
        assert (
            len(letters.upsert(changes(spark, ("3", str(n), None, None))).changes) <= 2
        )
    assert collect_tuples(letters.read()) == {("2", "b"), ("3", "2")}
    assert letters.version().base != base


def test_random_upserts_and_deletes_match_dict_model(spark, letters, monkeypatch):
    monkeypatch.setattr(collection_module, "MAX_CHANGE_SETS", 4)
    rng = random.Random(1)
    expected = {"1": "a", "2": "b"}
    for step, size in enumerate([3000, 3, 3, 3, 3, 3, 2000, 2000, 3, 3]):
        rows = [(str(key), str(step), rng.random() < 0.4, None) for key in range(size)]
        letters.upsert(changes(spark, *rows).coalesce(1))
        for key, value, is_deletion, _ in rows:
            expected.pop(key, None)
            expected.update({} if is_deletion else {key: value})
    assert collect_tuples(letters.read()) == set(expected.items())


def test_key_lookup_slices_and_compaction_match_full_read(spark, letters):
    letters.upsert(changes(spark, ("1", None, True, None), ("3", "c", None, None)))
    version = letters.upsert(changes(spark, ("3", "C", None, None)))
    expected = {("2", "b"), ("3", "C")}
    keys = spark.createDataFrame([("1",), ("3",), ("9",)], "_id string")
    assert collect_tuples(letters.read(keys=keys)) == {("3", "C")}
    slice_rows = [
        row for n in range(3) for row in letters.read_slice(n, 3, version).collect()
    ]
    assert sorted(slice_rows) == sorted(expected)
    assert letters.compact().size == 2
    assert collect_tuples(letters.read()) == expected


def test_small_change_set_is_read_without_shuffle(spark, letters, as_at_scale):
    letters.upsert(changes(spark, ("1", "x", None, None)))
    assert get_shuffled_columns(letters.read()) == []


def test_bucketed_base_is_not_shuffled_when_changes_exceed_broadcast_threshold(
    spark, store, as_at_scale, monkeypatch
):
    monkeypatch.setattr(collection_module, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(50).selectExpr("string(id) AS _id", "id AS v")
    collection = store.save("it's bucketed", df, settings={"buckets": 3})
    collection.upsert(df.where("v >= 40").selectExpr("_id", "-v AS v"))
    assert get_shuffled_columns(collection.read()) == [{"_id"}]
    assert collect_tuples(collection.read()) == {
        (str(n), n if n < 40 else -n) for n in range(50)
    }
    assert collection.compact().base[0].buckets == 3
    assert spark.catalog.listTables() == []


def test_bucketing_supports_rejects_and_format_options(spark, tmp_path):
    store = Store(spark, str(tmp_path), "json", {"compression": "gzip"})
    timestamp = datetime(2024, 1, 1, microsecond=1)
    rows = [("1", timestamp, None), ("2", timestamp, "bad")]
    documents = spark.createDataFrame(
        rows, "_id string, at timestamp_ntz, _reason string"
    )
    collection = store.save("bucketed", documents, settings={"buckets": 2})
    assert collect_tuples(collection.read()) == {("1", timestamp)}
    assert collect_tuples(collection.rejects(), "_id", "_reason") == {("2", "bad")}


def test_upsert_does_not_modify_attached_files(spark, store, tmp_path):
    path = str(tmp_path / "outside")
    spark.createDataFrame([("1", "a")], "_id string, v string").write.parquet(path)
    attached = store.collection("attached")
    attached.attach(path, "_id string, v string")
    attached.upsert(
        changes(spark, ("1", "changed", None, None), ("2", "b", None, None))
    )
    assert collect_tuples(attached.read()) == {("1", "changed"), ("2", "b")}
    assert collect_tuples(spark.read.parquet(path)) == {("1", "a")}


def test_copied_store_reads_its_own_files(spark, letters, tmp_path):
    copied_store = Store(
        spark, str(shutil.copytree(tmp_path / "a store", tmp_path / "copy"))
    )
    assert all(
        "/copy/" in file
        for file in copied_store.collection("letters").read().inputFiles()
    )


def test_slices_are_layout_independent_and_prune_partitions(spark, store, tmp_path):
    df = spark.range(200).selectExpr("string(id) AS _id", "id AS v")
    unpartitioned = store.save("plain", df.coalesce(1))
    partitioned = store.save("parted", df, settings={"partitions": 4})
    slices = [
        collect_tuples(unpartitioned.read_slice(n, 3, unpartitioned.version()))
        for n in range(3)
    ]
    assert [
        collect_tuples(partitioned.read_slice(n, 3, partitioned.version()))
        for n in range(3)
    ] == slices
    assert min(map(len, slices)) > 40 and sum(map(len, slices)) == 200

    for file in tmp_path.glob("**/key_range=[23]/*.parquet"):
        file.write_bytes(b"corrupted on purpose")
    assert (
        collect_tuples(partitioned.read_slice(0, 3, partitioned.version())) == slices[0]
    )
    keys = unpartitioned.read_slice(0, 3, unpartitioned.version()).select("_id")
    assert collect_tuples(partitioned.read(keys=keys)) == slices[0]


def test_partitioned_journal_is_read_in_single_scan(spark, store):
    rows = [(None, 1), ("", None), *[(str(n % 20), 2) for n in range(30)]]
    entries = spark.createDataFrame(rows, "_id string, v int")
    journal = store.save("journal", entries, key=(), settings=PARTITION_BY_ID)
    journal.append(entries.limit(0))
    version = journal.append(entries)
    slices = [journal.read_slice(n, 2, version) for n in range(2)]
    assert_same_rows(journal.read().collect(), rows * 2)
    assert_same_rows([row for df in slices for row in df.collect()], rows * 2)
    assert [
        get_query_plan(df).count(") Scan parquet") for df in (journal.read(), *slices)
    ] == [1] * 3


def test_partitions_of_just_written_keys_are_inferred_from_directory_names(
    spark, store
):
    keys = spark.createDataFrame([("1",), ("1",), (None,)], "_id string")
    journal = store.save("journal", keys, key=(), settings=PARTITION_BY_ID)
    rows_read = spark.sparkContext.accumulator(0)
    version = journal.version()
    partitions = journal.partitions_of(with_read_counter(keys, rows_read), version)
    assert rows_read.value == 0
    assert partitions == sorted(journal.partitions_of(keys, journal.version(1)))
    assert_same_rows(
        journal.read_partitions(partitions, version).collect(), keys.collect()
    )
    assert journal.read_partitions([], version).isEmpty()


def test_rejects_are_readable_after_column_type_change(spark, store):
    before_df, after_df = (
        spark.sql(
            f"SELECT '1' AS _id, {value} AS v, struct({value} AS v) AS m, 'bad' AS _reason"
        )
        for value in ("'x'", 7)
    )
    collection = store.save("changing", before_df)
    collection.replace(after_df)
    actual = {(row.v, json.loads(row.m)["v"]) for row in collection.rejects().collect()}
    assert actual == {("x", "x"), ("7", 7)}

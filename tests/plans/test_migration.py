import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from reshelve import Migration, Page, Report
from reshelve.errors import (
    MissingCollectionError,
    DuplicateKeyError,
    SchemaConflictError,
)
from reshelve.jobs import sales
from reshelve.operators import callbacks, results
from reshelve.plans.migration import read_affected_documents
from reshelve.plans.resumable import run_resumable
from reshelve.storage import collection as collection_module
from tests.helpers import get_shuffled_columns, collect_tuples

FLAT_SCHEMA = "_id string, a int, b string"
SALES = [
    ("1", 1, [(11, "fr"), (12, "uk")]),
    ("2", 2, [(21, "de")]),
    ("3", 3, [(31, "br")]),
    ("4", 4, []),
    ("5", 5, [(51, "it")]),
    ("6", 6, [(61, "xx")]),
    ("100001", 100001, [(71, "fr")]),
]


@pytest.fixture
def target(spark, store):
    return store.save(
        "target", spark.createDataFrame([("1", 10, "x"), ("2", 20, "y")], FLAT_SCHEMA)
    )


@pytest.fixture
def source(spark):
    return spark.createDataFrame([("2", 21, None), ("3", 30, "z")], FLAT_SCHEMA)


@pytest.fixture
def blank(store):
    store.collection("blank").create("_id string")
    return store.collection("blank")


@pytest.fixture
def nested_sales(spark):
    return spark.createDataFrame(
        SALES, "_id string, id long, bus array<struct<id: long, bu: string>>"
    )


@pytest.mark.parametrize(
    "action, afterwards, rejected",
    [
        ("index", {("1", 10, "x"), ("2", 21, None), ("3", 30, "z")}, set()),
        ("create", {("1", 10, "x"), ("2", 20, "y"), ("3", 30, "z")}, {("2", "exists")}),
        ("update", {("1", 10, "x"), ("2", 21, "y")}, {("3", "missing")}),
        ("delete", {("1", 10, "x")}, {("3", "missing")}),
    ],
)
def test_each_action_produces_expected_rows_rejects_and_report(
    source, target, action, afterwards, rejected
):
    migration = Migration(action=action)
    dry_run_counts = migration.dry_run(source, target).first()
    report = migration.run(source, target)
    assert collect_tuples(target.read()) == afterwards
    assert collect_tuples(target.rejects(), "_id", "_reason") == rejected
    assert (
        report
        == Report(*dry_run_counts)
        == Report(2, 2, 0, 2, len(rejected), 0, 2 - len(rejected))
    )
    assert target.reports() == [{"title": "migration", **vars(report)}]


def test_small_update_does_not_shuffle_target(source, target, as_at_scale):
    affected_df = read_affected_documents(target, target.version(), source)
    assert collect_tuples(affected_df) == {("2", 20, "y")}
    assert get_shuffled_columns(affected_df) == []


@pytest.mark.parametrize("dropped_below, written", [(0, 2), (25, 1), (99, 0)])
def test_initial_bucketed_write_reports_row_counts(
    source, store, dropped_below, written
):
    target = store.collection("bucketed")
    target.create(FLAT_SCHEMA, settings={"buckets": 2})
    should_drop = F.col("a") < dropped_below
    report = Migration(
        transform=lambda docs: results.mark_empty(docs, should_drop)
    ).run(source, target)
    assert (report.matched, report.written, target.read().count()) == (
        2,
        written,
        written,
    )


def test_invalid_settings_fail_fast(source, store):
    with pytest.raises(ValueError):
        Migration(action="upsert")
    with pytest.raises(TypeError):
        Migration(transform="upper")
    with pytest.raises(MissingCollectionError):
        Migration().run(source, store.collection("absent"))
    assert store.collection_names() == []


def test_split_report_accounts_for_every_document(nested_sales, blank):
    report = Migration(transform=sales.split_by_unit).run(nested_sales, blank)
    assert report == Report(
        matched=7,
        processed=5,
        dropped=2,
        emitted=6,
        rejected=1,
        superseded=1,
        written=4,
    )
    assert collect_tuples(blank.read(), "_id", "bus.oldId") == {
        ("1", 11),
        ("100001", 71),
        ("800002", 21),
        ("200005", 51),
    }
    assert collect_tuples(blank.rejects(), "_origin", "_reason") == {
        ("6", "unknown_market")
    }


def test_create_keeps_first_duplicate_and_can_keep_empty_results(nested_sales, blank):
    report = Migration(
        transform=sales.split_by_unit, action="create", keep_empty=True
    ).run(nested_sales, blank)
    assert (report.dropped, report.written) == (0, 6)
    assert {("100001", 12), ("3", None), ("4", None)} < collect_tuples(
        blank.read(), "_id", "bus.oldId"
    )


def test_updates_to_same_id_merge_field_by_field(spark, target):
    def split(parents_df):
        children_df = results.split(parents_df, F.col("children"), "child")
        rekeyed_df = results.rekey(
            children_df, results.get_child_id(children_df, "child")
        )
        return rekeyed_df.select("*", "child.a", "child.b").drop("children", "child")

    children = [
        (None, 1, 11, "first"),
        ("1", 2, None, "last"),
        (None, 9, 0, ""),
        (None, None, 0, ""),
    ]
    schema = (
        "_id string, children array<struct<_id: string, id: int, a: int, b: string>>"
    )
    report = Migration(transform=split, action="update").run(
        spark.createDataFrame([("p", children)], schema), target
    )
    assert collect_tuples(target.read()) == {("1", 11, "last"), ("2", 20, "y")}
    assert report == Report(1, 1, 0, 4, 2, 1, 1)


def test_applies_filter_then_pagination_then_projection(spark, blank):
    documents = spark.createDataFrame([(str(n), n, "b") for n in range(9)], FLAT_SCHEMA)
    Migration(where="a > 2", page=Page(1, 2, [F.desc("a")]), fields=["b"]).run(
        documents, blank
    )
    assert collect_tuples(blank.read()) == {("6", "b"), ("5", "b")}


def test_in_place_migration_preserves_filtered_out_documents(target):
    Migration(
        transform=lambda docs: docs.where("a = 10").withColumn("a", F.lit(0))
    ).run(target, target)
    assert collect_tuples(target.read()) == {("1", 0, "x"), ("2", 20, "y")}


def test_write_with_same_row_count_as_target_preserves_existing_rows(target):
    rekey_migration = Migration(
        transform=lambda docs: docs.withColumn("_id", F.col("a").cast("string"))
    )
    rekey_migration.run(target, target)
    assert collect_tuples(target.read(), "_id") == {("1",), ("2",), ("10",), ("20",)}


def test_callback_runs_once_per_document(spark, source, target):
    call_counter = spark.sparkContext.accumulator(0)

    def callback(body, doc_id):
        call_counter.add(1)
        return [{"id": 1, "a": 0}, {"id": body["a"]}, {}]

    migration = Migration(
        transform=lambda docs: callbacks.flat_map_documents(docs, callback, "a int"),
        action="create",
    )
    assert migration.run(source, target) == Report(2, 2, 0, 6, 4, 0, 2)
    assert call_counter.value == 2


def test_task_retry_does_not_duplicate_rows_or_counts(spark, blank):
    def fail_on_first_attempt(body, doc_id):
        if body["a"] % 15_000 == 14_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")
        return body if body["a"] % 3 else None

    documents = spark.range(0, 30_000, 1, 2).selectExpr("string(id) AS _id", "id AS a")
    migration = Migration(
        transform=lambda docs: callbacks.map_documents(
            docs, fail_on_first_attempt, "a long"
        )
    )
    assert migration.run(documents, blank) == Report(
        30_000, 20_000, 10_000, 20_000, 0, 0, 20_000
    )
    assert len(collect_tuples(blank.read())) == 20_000


def test_failing_callback_leaves_target_unchanged(target):
    version_before = target.version()
    migration = Migration(
        transform=lambda docs: callbacks.map_documents(
            docs, lambda *_: 1 / 0, FLAT_SCHEMA
        )
    )
    with pytest.raises(PythonException):
        migration.run(target, target)
    assert target.version() == version_before


def test_schema_patch_also_casts_existing_documents(source, target):
    Migration(schema_patch="a string, added boolean").run(
        source.where("_id = '3'"), target
    )
    assert collect_tuples(target.read()) == {
        ("1", "10", "x", None),
        ("2", "20", "y", None),
        ("3", "30", "z", None),
    }


def test_incompatible_schema_patch_leaves_target_unchanged(source, target):
    version_before = target.version()
    with pytest.raises(SchemaConflictError):
        Migration(schema_patch="b int").run(source, target)
    assert target.version() == version_before


def test_schema_patch_defines_full_schema_for_schemaless_source(spark, blank):
    rows = [("1", '{"n": "7", "other": 1}'), ("2", '{"n": 7.5}')]
    Migration(schema_patch="n int").run(
        spark.createDataFrame(rows, "_id string, _source string"), blank
    )
    assert collect_tuples(blank.read()) == {("1", 7)}
    assert collect_tuples(blank.rejects(), "_id", "_raw", "_reason") == {
        (*rows[1], "n")
    }


def test_join_producing_duplicate_ids_fails_without_data_loss(spark, store):
    original_rows = {("1", 1, "a"), ("2", 2, "b"), ("3", 3, "c")}
    collection = store.save(
        "sale", spark.createDataFrame(list(original_rows), FLAT_SCHEMA)
    )
    lookup_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (2, "z")], "a int, extra string"
    )
    with pytest.raises(DuplicateKeyError, match="'_id': '1'"):
        Migration(transform=lambda docs: docs.join(lookup_df, "a")).run(
            collection, collection
        )
    assert collect_tuples(collection.read()) == original_rows


def test_single_file_migration_can_stop_and_resume(spark, store):
    collection = store.save(
        "one", spark.range(0, 400, 1, 1).selectExpr("string(id) _id", "0 AS n")
    )
    migration = Migration(transform=lambda docs: docs.withColumn("n", F.col("n") + 1))
    assert (
        run_resumable("up", migration, collection, collection, steps=2, stop_after=1)
        == 1
    )
    assert 150 < collection.read().where("n = 1").count() < 250
    assert run_resumable("up", migration, collection, collection, steps=2) == 0
    assert collect_tuples(collection.read()) == {(str(n), 1) for n in range(400)}


def test_type_mismatch_is_quarantined_with_original_value(source, blank):
    Migration(schema_patch="b int").run(source, blank)
    assert collect_tuples(blank.rejects(), "_id", "_reason", "_raw") == {
        ("3", "wrong_type:b", '{"a":30,"b":"z"}')
    }


def test_write_above_broadcast_threshold_triggers_compaction(
    source, target, monkeypatch
):
    monkeypatch.setattr(collection_module, "MAX_BROADCAST_BYTES", 0)
    Migration().run(source, target)
    assert target.version().size == 3

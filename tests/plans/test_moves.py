import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reshelve import Collection, Migration
from reshelve.jobs.tables import read_table
from reshelve.plans import moves
from reshelve.plans.resumable import run_resumable
from tests.helpers import collect_tuples

INCREMENT = Migration(transform=lambda docs: docs.withColumn("n", F.col("n") + 1))


@pytest.fixture
def numbers(spark, store):
    documents = spark.range(0, 12, 1, 4).selectExpr("string(id) AS _id", "id AS n")
    return store.save("numbers", documents, settings={"owner": "shop"})


def test_rebuild_switches_aliases_only_after_successful_copy(store, numbers):
    readers_alias = store.alias("readers")
    readers_alias.update(add=["numbers"])
    failing_migration = Migration(where="assert_true(n < 0) IS NULL")
    with pytest.raises(SparkRuntimeException):
        moves.rebuild(store, "numbers", "v2", failing_migration)
    assert readers_alias.members() == ["numbers"]

    assert moves.rebuild(store, "numbers", "v2") is False
    assert readers_alias.members() == ["v2"]
    assert store.describe("v2")["settings"] == {"owner": "shop"}
    assert collect_tuples(readers_alias.read().drop("member")) == collect_tuples(
        numbers.read()
    )


def test_repeated_rebuild_preserves_later_writes(store, numbers):
    assert moves.rebuild(store, "numbers", "v2") is True
    rebuilt = store.collection("v2")
    INCREMENT.run(rebuilt, rebuilt)
    version_before = rebuilt.version()
    moves.rebuild(store, "numbers", "v2")
    assert rebuilt.version() == version_before


def test_archive_interrupted_before_delete_can_be_retried(store, numbers, monkeypatch):
    def archive():
        return moves.archive(
            store, "numbers", F.col("n") < 5, F.expr("'old_' || n % 2")
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Collection, "replace")
        archive()
    assert numbers.read().count() == 12
    assert archive() == ["old_0", "old_1"]
    assert archive() == []
    expected = {("numbers" if n >= 5 else f"old_{n % 2}", n) for n in range(12)}
    assert (
        collect_tuples(store.read(store.collection_names()), "member", "n") == expected
    )


def test_mirror_and_upsert_are_idempotent(spark, store, awkward_dir):
    source_df = read_table(spark, awkward_dir, "sale_docs")
    target = store.save("target", read_table(spark, awkward_dir, "target_docs"))
    moves.upsert_newer(source_df, target, "updated_at")
    outcomes_df = moves.upsert_newer(source_df, target, "updated_at")
    assert {row.outcome for row in outcomes_df.collect()} == {"kept", "untouched"}
    for expects_changes in (True, False):
        moves.mirror(source_df, target, store.collection("log"))
        assert bool(store.collection("log").version().size) == expects_changes


@pytest.mark.parametrize("stop_after", [1, 2])
def test_resumed_run_updates_each_document_exactly_once(spark, numbers, stop_after):
    numbers.upsert(
        spark.createDataFrame([("0", 100), ("new", 200)], "_id string, n long")
    )
    initial_values = dict(numbers.read().collect())

    assert run_resumable("once", INCREMENT, numbers, numbers, 3, stop_after) > 0
    increments = {n - initial_values[key] for key, n in numbers.read().collect()}
    assert increments == {0, 1} and numbers.read().count() == len(initial_values)

    assert run_resumable("once", INCREMENT, numbers, numbers, steps=99) == 0
    assert collect_tuples(numbers.read()) == {
        (key, n + 1) for key, n in initial_values.items()
    }

    final_version = numbers.version()
    run_resumable("once", INCREMENT, numbers, numbers, 3)
    assert numbers.version() == final_version

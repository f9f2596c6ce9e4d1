"""A small micro-batch following a large one must scan only a fraction of the stored data."""

import pytest

from reshelve import Collection
from reshelve.streaming import upkeep
from tests.helpers import with_read_counter, collect_tuples

N_DOCUMENTS = 4000


@pytest.fixture
def rows_read_for_one_change(spark, tmp_path, monkeypatch):
    """Return a runner that changes every document, then counts rows read for one more change."""
    input_dir = str(tmp_path / "inbox")
    original_scan = Collection._scan
    rows_read = spark.sparkContext.accumulator(0)
    columns = (
        "id AS seq",
        "'index' AS bulk_action",
        f"string(id % {N_DOCUMENTS}) AS _id",
        "id AS n",
    )

    def run(start_query):
        for ids_df in (
            spark.range(N_DOCUMENTS),
            spark.range(N_DOCUMENTS, N_DOCUMENTS + 1),
        ):
            changes, rows_read.value = ids_df.selectExpr(*columns), 0
            changes.write.mode("append").parquet(input_dir)
            feed = spark.readStream.schema(changes.schema).parquet(input_dir)
            start_query(feed, str(tmp_path / "progress")).awaitTermination()
            monkeypatch.setattr(
                Collection,
                "_scan",
                lambda *args: with_read_counter(original_scan(*args), rows_read),
            )
        return rows_read.value

    return run


def test_applier_reads_one_partition_of_journal_and_source_once(
    spark, store, rows_read_for_one_change
):
    documents = spark.range(N_DOCUMENTS).selectExpr("string(id) AS _id", "-id AS n")
    target = store.save("target", documents, settings={"partitions": 16})
    applier = upkeep.ChangeFeedApplier(target, target, store.collection("journal"))
    assert 0 < rows_read_for_one_change(applier.follow) < 2.5 * N_DOCUMENTS / 16
    assert collect_tuples(target.read().where("_id IN ('0', '1')"), "n") == {
        (N_DOCUMENTS,),
        (1,),
    }


def test_sync_child_table_reads_only_partitions_of_changed_ids(
    store, rows_read_for_one_change
):
    def derive_children(parents):
        return parents.selectExpr(
            "string(n) AS _id", "0 AS _position", "parent_key", "seq"
        )

    collections = [store.collection(name) for name in ("parents", "claims", "children")]
    rows_read = rows_read_for_one_change(
        lambda feed, checkpoint: upkeep.sync_child_table(
            feed, derive_children, *collections, checkpoint
        )
    )
    assert 0 < rows_read < 3.5 * N_DOCUMENTS / 16
    assert collect_tuples(collections[-1].read().where("parent_key = '0'"), "_id") == {
        (str(N_DOCUMENTS),)
    }

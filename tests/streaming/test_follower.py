"""Test ChangeFeedApplier edge cases and which rows it reads and retains, using synthetic data."""

import pytest

from reshelve import session
from reshelve.operators import feeds
from reshelve.streaming import upkeep
from tests.helpers import assert_same_rows, with_read_counter, collect_tuples

DOCUMENT_SCHEMA = "_id string, shop int, v string"
CHANGE_SCHEMA = f"seq long, bulk_action string, {DOCUMENT_SCHEMA}"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that applies batches in order, restarting the query for each batch."""
    input_dir = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "progress")

    def run(applier, *batches):
        for batch in batches:
            spark.createDataFrame(batch, CHANGE_SCHEMA).write.mode("append").parquet(
                input_dir
            )
            feed = spark.readStream.schema(CHANGE_SCHEMA).parquet(input_dir)
            applier.follow(feed, checkpoint).awaitTermination()

    return run


@pytest.mark.parametrize(
    "layout, broadcast_bytes",
    [
        ({}, session.MAX_BROADCAST_BYTES),
        ({"partitions": 4}, 0),
        ({"partitions": 4, "partition_by": ["shop"]}, session.MAX_BROADCAST_BYTES),
    ],
)
def test_handles_invalid_duplicate_and_late_changes(
    spark, store, deliver, monkeypatch, as_at_scale, layout, broadcast_bytes
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ids = [None, "", "twice", "twice", "gone", "reborn", "patched", "idle"]
    documents = spark.createDataFrame(
        [(doc_id, 1, "stored") for doc_id in ids], DOCUMENT_SCHEMA
    )
    source = store.save("source", documents, settings=layout)
    target = store.collection("target")
    target.create(DOCUMENT_SCHEMA)
    applier = upkeep.ChangeFeedApplier(
        source, target, store.collection("journal"), backfill_slices=2
    )
    invalid_changes = [
        (1, "index", None, 1, "no id"),
        (2, None, "idle", 1, "no action"),
    ]
    on_time_changes = [
        (20, "index", "twice", 2, None),
        (21, "delete", "gone", None, None),
        (22, "create", "reborn", 2, "second"),
        (23, "update", "patched", None, "patch"),
        (24, "update", "", None, None),
    ]
    late_changes = [
        (10, "index", "gone", 3, "overtaken"),
        (11, "create", "reborn", 3, "undone"),
        (12, "delete", "reborn", None, None),
        (13, "create", "reborn", 3, "first"),
        (14, "update", "twice", 3, "overtaken"),
        (20, "index", "twice", 2, None),
        (None, "delete", "patched", None, None),
    ]
    deliver(applier, invalid_changes, [], on_time_changes, late_changes * 2)
    expected = [
        (None, 1, "stored", None),
        ("", 1, "stored", 24),
        *[("twice", 2, None, 20)] * 2,
        ("reborn", 3, "first", 22),
        ("patched", 1, "patch", 23),
        ("idle", 1, "stored", None),
    ]
    assert_same_rows(target.read().collect(), expected)
    assert target.version().written == 5
    reasons = collect_tuples(applier.rejects(), "seq", "_reason")
    assert reasons == {(1, "missing_id"), (2, "unknown_action")}


def test_materializes_only_prior_changes_needed_by_batch(
    spark, store, deliver, monkeypatch
):
    materialized_seqs = []

    def spy_materialize(df, label):
        materialized_seqs.extend(row.seq for row in df.collect())
        return session.materialize(df, label)

    monkeypatch.setattr(upkeep, "materialize", spy_materialize)
    documents = spark.createDataFrame(
        [(doc_id, 1, "stored") for doc_id in "abc"], DOCUMENT_SCHEMA
    )
    target = store.save("target", documents)
    deliver(
        upkeep.ChangeFeedApplier(target, target, store.collection("journal")),
        [(seq, "update", doc_id, None, "patch") for seq, doc_id in enumerate("abc")],
        [(3, "index", "a", 2, None), (4, "update", "b", 2, None)],
    )
    assert collect_tuples(target.read()) == {
        ("a", 2, None, 3),
        ("b", 2, "patch", 4),
        ("c", 1, "patch", 2),
    }
    assert materialized_seqs == [1]


def test_base_documents_omit_bodies_superseded_by_reset(spark):
    actions = ["index", "delete", "update", "create"]
    changes = spark.createDataFrame(
        [(seq, action, action, 2, "") for seq, action in enumerate(actions)],
        CHANGE_SCHEMA,
    )
    stored_df = spark.createDataFrame(
        [(doc_id, 1, "kept") for doc_id in [*actions, "idle"]], DOCUMENT_SCHEMA
    )
    base_rows = collect_tuples(
        feeds.get_base_documents(stored_df, feeds.get_last_resets(changes)), "_id", "v"
    )
    assert base_rows == {
        ("index", None),
        ("delete", None),
        ("update", "kept"),
        ("create", "kept"),
    }


def test_compute_final_state_scans_changes_twice(spark):
    actions = ["create", "delete", "create", "update"]
    changes = spark.createDataFrame(
        [(seq, action, "1", seq, None) for seq, action in enumerate(actions)],
        CHANGE_SCHEMA,
    )
    rows_read = spark.sparkContext.accumulator(0)
    final_state_df = feeds.compute_final_state(
        with_read_counter(changes, rows_read),
        spark.createDataFrame([], DOCUMENT_SCHEMA),
    )
    assert final_state_df.collect() == [("1", 3, None, 3, False)]
    assert rows_read.value == 2 * len(actions)

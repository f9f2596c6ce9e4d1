"""Test change feed operators against a reference implementation that applies changes sequentially."""

import random

import pytest

from reshelve.operators import feeds, verbs
from reshelve.plans import feed_writes
from tests.helpers import with_read_counter, collect_tuples

BODY_SCHEMA = "a int, inner struct<b: int, deeper: struct<c: int>>"
FEED_SCHEMA = f"seq long, bulk_action string, _id string, {BODY_SCHEMA}"
STORED_DOCS = {str(n): (n, (n, None)) for n in range(0, 40, 2)}


def make_random_feed(seed):
    rng = random.Random(seed)

    def randomly_nullify(value):
        return rng.choice([value, None])

    feed = [
        (
            seq,
            rng.choice([*verbs.ACTIONS, "update", "update", "upsert"]),
            rng.choice(["0", "1", *map(str, rng.sample(range(40), 6)), None]),
            randomly_nullify(seq),
            randomly_nullify(
                (randomly_nullify(seq), randomly_nullify((randomly_nullify(seq),)))
            ),
        )
        for seq in range(300)
    ]
    return rng.sample(feed + feed[:40], 340)


def merged(stored, update):
    if isinstance(stored, tuple) and isinstance(update, tuple):
        return tuple(map(merged, stored, update))
    return stored if update is None else update


def apply_sequentially(feed, stored):
    """Return the final documents and the (seq, reason) of each rejected change."""
    documents, rejects = dict(stored), set()
    for seq, action, key, *body in sorted(set(feed), key=lambda change: change[0]):
        if key is None or action not in verbs.ACTIONS:
            rejects.add((seq, "missing_id" if key is None else "unknown_action"))
        elif action != "index" and (key in documents) == (action == "create"):
            rejects.add((seq, "exists" if key in documents else "missing"))
        elif action == "delete":
            del documents[key]
        else:
            documents[key] = merged(
                documents[key] if action == "update" else None, tuple(body)
            )
    return {(key, *body) for key, body in documents.items()}, rejects


@pytest.fixture
def target(spark, store):
    rows = [(key, *body) for key, body in STORED_DOCS.items()]
    return store.save(
        "target", spark.createDataFrame(rows, f"_id string, {BODY_SCHEMA}")
    )


@pytest.mark.parametrize("action", verbs.ACTIONS)
def test_single_action_matches_reference_and_is_idempotent(spark, target, action):
    feed = make_random_feed(1)
    expected_docs, expected_rejects = apply_sequentially(
        [change for change in feed if change[1] == action], STORED_DOCS
    )
    feed_writes.apply_one_action(
        target, spark.createDataFrame(feed, FEED_SCHEMA), action
    )
    assert collect_tuples(target.read()) == expected_docs
    assert collect_tuples(target.rejects(), "seq", "_reason") == expected_rejects

    feed_writes.apply_one_action(
        target, spark.createDataFrame(feed, FEED_SCHEMA), action
    )
    assert collect_tuples(target.read()) == expected_docs


@pytest.mark.parametrize("seed", [2, 3])
def test_mixed_actions_match_reference(spark, target, seed):
    feed = make_random_feed(seed)
    expected_docs, expected_rejects = apply_sequentially(feed, STORED_DOCS)
    feed_writes.apply_feed(target, spark.createDataFrame(feed, FEED_SCHEMA))
    assert collect_tuples(target.read()) == expected_docs
    assert collect_tuples(target.rejects(), "seq", "_reason") == expected_rejects


def test_compaction_preserves_final_state_for_any_target(spark):
    feed = make_random_feed(4)
    compacted = collect_tuples(
        feeds.compact(
            feeds.filter_valid_changes(spark.createDataFrame(feed, FEED_SCHEMA))
        )
    )
    for stored in ({}, STORED_DOCS, {str(n): (-1, None) for n in range(40)}):
        assert (
            apply_sequentially(compacted, stored)[0]
            == apply_sequentially(feed, stored)[0]
        )
    assert (
        collect_tuples(
            feeds.compact(spark.createDataFrame(list(compacted), FEED_SCHEMA))
        )
        == compacted
    )


def test_dropping_obsolete_changes_is_safe_with_late_arriving_data(spark):
    feed = make_random_feed(5)
    early_changes = feed[:250]
    late_changes = feed[250:]
    retained_changes = collect_tuples(
        feeds.drop_obsolete_changes(
            feeds.filter_valid_changes(
                spark.createDataFrame(early_changes, FEED_SCHEMA)
            )
        )
    )
    assert len(retained_changes) < len(early_changes) / 2
    for late_batch in ([], late_changes[:20], late_changes):
        assert (
            apply_sequentially([*retained_changes, *late_batch], STORED_DOCS)[0]
            == apply_sequentially(early_changes + late_batch, STORED_DOCS)[0]
        )


@pytest.mark.parametrize("action", [*verbs.ACTIONS, None])
def test_feed_is_read_at_most_twice(spark, store, action):
    rows = make_random_feed(0)
    read_counter = spark.sparkContext.accumulator(0)
    feed_df = with_read_counter(spark.createDataFrame(rows, FEED_SCHEMA), read_counter)
    target = store.save(
        "target", spark.createDataFrame([("0", 0, None)], f"_id string, {BODY_SCHEMA}")
    )
    if action:
        feed_writes.apply_one_action(target, feed_df, action)
    else:
        feed_writes.apply_feed(target, feed_df)
    assert len(rows) <= read_counter.value <= 2 * len(rows)

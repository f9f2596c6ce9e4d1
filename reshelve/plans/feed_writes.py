"""Apply a change feed to a stored collection, and quarantine every change that fails.

A feed is read twice: once for its headers, which determine the failures, and once for its bodies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.columns import (
    ACTION,
    CLAIMS,
    IS_DELETED,
    ID,
    RAW,
    REJECT_REASON,
    SEQ,
    SOURCE,
)
from reshelve.functions import variants
from reshelve.operators import feeds, replay, results, verbs
from reshelve.operators.skew import salted_join
from reshelve.plans.migration import read_affected_documents
from reshelve.session import materialize
from reshelve.sources import bulk
from reshelve.storage.collection import Collection
from reshelve.storage.version import Version


def apply_one_action(target: Collection, feed: DataFrame, action: str) -> Version:
    """Apply the changes in `feed` that have the given action, and ignore the others."""
    verbs.check_action(action)
    base_version = target.version()
    feed = feed.where(F.col(ACTION) == action)
    key = base_version.key
    if action == "index":
        # No valid change can fail, so there is no need to materialize the headers.
        documents = _joint(feeds.filter_valid_changes(feed), key, action)
        return _write(
            target, base_version, documents, [feeds.invalid_changes(feed, key)]
        )

    headers = feeds.ChangeHeaders.of(feed, key)
    changes = (
        headers.valid() if action == "delete" else feeds.filter_valid_changes(feed)
    )
    is_update = action == "update"
    stored = (
        read_affected_documents(target, base_version, headers.valid())
        if is_update
        else target.read(base_version)
    )
    documents = verbs.apply_action(_joint(changes, key, action), stored, key, action)
    failures = [
        headers.invalid(),
        _find_single_action_failures(headers.valid(), stored, key, action),
    ]
    return _write(
        target, base_version, documents.where(f"{REJECT_REASON} IS NULL"), failures
    )


def apply_feed(target: Collection, feed: DataFrame) -> Version:
    """Apply a feed that mixes all four actions, in order."""
    base_version = target.version()
    headers = feeds.ChangeHeaders.of(feed, base_version.key)
    stored = read_affected_documents(target, base_version, headers.valid())
    documents = feeds.compute_final_state(
        feeds.filter_valid_changes(feed), stored, base_version.key, headers
    )
    failures = [headers.invalid(), feeds.find_failed_changes(headers, stored)]
    return _write(target, base_version, documents.drop(feeds.LAST_SEQ), failures)


def replay_requests(target: Collection, requests: DataFrame) -> Version:
    """Apply saved bulk requests to schemaless documents, by `request_id` and then line order.

    Each written document records its last successful request in `last_request_id`. Malformed
    requests are skipped entirely.
    """
    base_version = target.version()
    feed = materialize(_requests_to_feed(requests, base_version.key), "request-items")
    key = base_version.key
    changes = feed.where(f"{REJECT_REASON} IS NULL").drop(REJECT_REASON, RAW)
    stored = read_affected_documents(target, base_version, changes)
    documents = replay.compute_final_json_state(changes, stored, key).selectExpr(
        *key, SOURCE, f"{feeds.LAST_SEQ}.request_id AS last_request_id", IS_DELETED
    )
    invalid_changes = feed.where(f"{REJECT_REASON} IS NOT NULL")
    failed_changes = replay.find_failed_json_changes(changes, stored, key)
    return _write(target, base_version, documents, [invalid_changes, failed_changes])


def _write(
    target: Collection,
    base_version: Version,
    documents: DataFrame,
    rejects: Sequence[DataFrame],
) -> Version:
    new_version = target.upsert(documents, rejects=rejects, onto=base_version)
    target.compact(only_if_costly=True)
    return new_version


def _joint(changes: DataFrame, key: Sequence[str], action: str) -> DataFrame:
    return verbs.collapse(changes.drop(ACTION), key, F.col(SEQ), action).drop(
        SEQ, CLAIMS
    )


def _requests_to_feed(requests: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert bulk requests to a change feed, rejecting items that are invalid for any target."""
    items = bulk.decode_requests(requests, skip_blank_lines=True)
    updates = items.withColumn(
        "_update", F.expr(f"if({ACTION} = 'update', body, '{{}}')")
    )
    items = variants.with_parsed_json(updates, "_update", "_parsed")
    partial_doc = variants.get_path("_parsed", "$.doc")
    is_missing_doc = (F.col(ACTION) == "update") & ~variants.is_object(partial_doc)
    reason = F.when(F.isnull(ID), "missing_id").when(is_missing_doc, "missing_doc")
    return results.reject(items, reason).selectExpr(
        f"struct(request_id, item_no) AS {SEQ}",
        *key,
        ACTION,
        f"body AS {SOURCE}",
        REJECT_REASON,
        RAW,
    )


def _find_single_action_failures(
    headers: DataFrame, stored: DataFrame, key: Sequence[str], action: str
) -> DataFrame:
    """Return the failed changes in a single-action feed.

    Failure depends only on whether the key exists in the target and whether the change is the
    first for that key.
    """
    failure_condition, reason = {
        "create": (f"_present IS NOT NULL OR {SEQ} > _first_seq", "exists"),
        "update": ("_present IS NULL", "missing"),
        "delete": (f"_present IS NULL OR {SEQ} > _first_seq", "missing"),
    }[action]
    existing_keys = stored.select(*key, F.lit(True).alias("_present"))
    first_seq_by_key = headers.groupBy(*key).agg(F.min(SEQ).alias("_first_seq"))
    key_state = first_seq_by_key.join(existing_keys, list(key), "left")
    failed_changes = salted_join(
        headers.distinct(), key_state, key, [SEQ], "inner"
    ).where(failure_condition)
    return failed_changes.select(*headers.columns, F.lit(reason).alias(REJECT_REASON))

"""Process ordered change feeds of index, create, update and delete actions.

A feed has a key, a sequence number `seq`, an action `bulk_action` and body columns. Rows may arrive
out of order, and rows with the same `seq` are duplicates. A hot key can account for a large share
of all changes, so a document's history is never replayed in a single task. Instead, this module
relies on two invariants:

* A document exists after an `index` or a `create` and does not exist after a `delete`, whether
  or not the change succeeded.
* A document's state is its last full body, plus each field's latest value from later updates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reshelve.columns import (
    ACTION,
    IS_DELETED,
    ID,
    REJECT_REASON,
    SEQ,
    body_schema,
    quoted,
)
from reshelve.functions import schemas, updates
from reshelve.operators import verbs
from reshelve.operators.lookup import KeySet
from reshelve.operators.running import OrderedGroups
from reshelve.operators.skew import restore_column_order, disable_broadcast, salted_join
from reshelve.session import materialize, materialize_measured

START = "_start"
LAST_SEQ = "last_seq"

_IS_VALID = f"{ID} IS NOT NULL AND {ACTION} IN {verbs.ACTIONS}"
_IS_RESET = f"{ACTION} IN ('index', 'delete')"
# The change's sequence number if its action matches; otherwise null, which aggregates ignore.
_INDEX_SEQ, _CREATE_SEQ, _UPDATE_SEQ, _DELETE_SEQ = (
    f"if({ACTION} = '{action}', {SEQ}, NULL)" for action in verbs.ACTIONS
)


@dataclass(frozen=True)
class ChangeHeaders:
    """Sequence number, key and action of each distinct change, valid or not, read in one scan.

    Headers determine which changes fail and which are relevant, so bodies are read only once.
    """

    rows: DataFrame
    key: Sequence[str]
    n_rows: int

    @classmethod
    def of(cls, feed: DataFrame, key: Sequence[str] = (ID,)) -> ChangeHeaders:
        deduplicated = feed.select(SEQ, *key, ACTION).distinct()
        rows, metrics = materialize_measured(
            deduplicated, "headers", n_rows=F.count("*")
        )
        return cls(rows, key, metrics["n_rows"])

    def valid(self) -> DataFrame:
        return filter_valid_changes(self.rows)

    def invalid(self) -> DataFrame:
        return self.rows.withColumn(REJECT_REASON, invalid_reason()).where(
            f"{REJECT_REASON} IS NOT NULL"
        )


def invalid_reason() -> Column:
    """Return the reason a change is invalid regardless of the target, or null if it is valid."""
    return F.expr(
        f"CASE WHEN {_IS_VALID} THEN NULL WHEN {ID} IS NULL THEN 'missing_id'"
        " ELSE 'unknown_action' END"
    )


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that have an id and one of the four supported actions."""
    return feed.where(_IS_VALID)


def invalid_changes(feed: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Return the sequence number, key, action and `_reason` of each distinct invalid change."""
    invalid = feed.where(f"({_IS_VALID}) IS NOT TRUE").select(SEQ, *key, ACTION)
    return invalid.distinct().withColumn(REJECT_REASON, invalid_reason())


def validate_feed(feed: DataFrame) -> tuple[DataFrame, int]:
    """Return a feed's `invalid_changes` and its valid row count in a single scan."""
    observation = Observation()
    headers = feed.select(SEQ, ID, ACTION).observe(
        observation, F.expr(f"count_if({_IS_VALID}) AS n")
    )
    # Materialize before any shuffle: Spark loses the observed count if the shuffle is empty.
    invalid = materialize(
        headers.where(invalid_reason().isNotNull()), "invalid-changes"
    )
    return invalid_changes(invalid), observation.get["n"]


def compute_final_state(
    changes: DataFrame,
    target: DataFrame,
    key: Sequence[str] = (ID,),
    headers: ChangeHeaders | None = None,
) -> DataFrame:
    """Compute the final state of each document referenced by the valid `changes`.

    The result can be passed to `Collection.upsert`: each row has a full body or is flagged
    `_deleted`. `last_seq` is the sequence number of the key's last change, even if it had no
    effect. If `headers` is provided, the changes are scanned only once. Otherwise an extra scan,
    which skips the bodies, collects the creates and deletes.
    """
    if headers:
        header_rows = headers.valid()
    else:
        creates_and_deletes = changes.where(f"{ACTION} IN ('create', 'delete')")
        header_rows = materialize(
            creates_and_deletes.select(*key, SEQ, ACTION), "creates-and-deletes"
        )
    schema = schemas.extend(
        body_schema(target, key), body_schema(changes, [*key, SEQ, ACTION])
    )
    aggregates = {LAST_SEQ: F.max(SEQ)}
    value_exprs = []
    for i, field in enumerate(schema):
        name, latest = quoted(field.name), f"_latest_{i}"
        aggregates[latest] = F.expr(
            updates.latest_non_null_sql(f"body.{name}", field.dataType, _UPDATE_SEQ)
        )
        value = updates.applied(
            latest, field.dataType, f"{START}.body.{name}", f"{START}.{SEQ}"
        )
        value_exprs.append(f"if({START} IS NULL, NULL, {value}) AS {name}")
    changes = schemas.widen_schema(changes, schema)
    target = schemas.widen_schema(target, schema)
    summary = starting_points(changes, target, key, aggregates, header_rows)
    return summary.selectExpr(
        *key, *value_exprs, LAST_SEQ, f"{START} IS NULL AS {IS_DELETED}"
    )


def get_last_resets(changes: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Return one row per key with `_reset_at`, the `seq` of its last `index` or `delete`, if any."""
    return changes.groupBy(*key).agg(
        F.expr(f"max(if({_IS_RESET}, {SEQ}, NULL)) AS _reset_at")
    )


def filter_changes_since_reset(
    changes: DataFrame, resets: DataFrame, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return changes for the keys from `get_last_resets`, excluding those before the reset."""
    joined = changes.join(resets, list(key))
    return restore_column_order(
        joined.where(f"coalesce({SEQ} >= _reset_at, true)"), changes
    )


def get_base_documents(
    target: DataFrame, resets: DataFrame, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return documents for the keys from `get_last_resets`, nulling bodies that a reset discards."""
    names = map(quoted, body_schema(target, key).names)
    body_exprs = [f"if(_reset_at IS NULL, {name}, NULL) AS {name}" for name in names]
    return target.join(resets, list(key)).selectExpr(*key, *body_exprs)


def starting_points(
    changes: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    aggregates: Mapping[str, Column],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return the base body that the final state is built on, for each key in `changes`.

    `_start` holds that `body` and the `seq` that wrote it, which is null for a body from `target`.
    `_start` is null if the document does not exist after the last change.

    Additional `aggregates` over the `seq`, action and `body` of the key's changes are computed in
    the same shuffle and exclude creates superseded by a later delete. Those creates are looked up
    in `headers`, if provided: a table that is cheaper to scan and has the sequence number, key
    and action of at least the creates and deletes.
    """
    body = F.struct(*map(quoted, body_schema(target, key).names)).alias("body")
    changes = changes.select(*key, SEQ, ACTION, body)
    superseded = KeySet(
        _find_superseded_creates(changes if headers is None else headers, key)
    )
    versioned_body = F.struct(SEQ, "body")
    summary = (
        changes.join(superseded.keys, SEQ, "left_anti")
        .groupBy(*key)
        .agg(
            F.expr(f"max({_DELETE_SEQ}) AS _deleted_at"),
            F.max_by(versioned_body, F.expr(_INDEX_SEQ)).alias("_indexed"),
            F.min_by(versioned_body, F.expr(_CREATE_SEQ)).alias("_created"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    null_seq = F.lit(None).cast(changes.schema[SEQ].dataType).alias(SEQ)
    bodies = disable_broadcast(
        target.select(*key, F.struct(null_seq, body).alias("_stored"))
    )
    start = F.expr(
        f"""CASE WHEN _deleted_at IS NULL THEN coalesce(_indexed, _stored, _created)
                 WHEN _indexed.{SEQ} > _deleted_at THEN _indexed
                 ELSE _created END"""
    )
    return summary.join(bodies, list(key), "left").select(
        *key, start.alias(START), *aggregates
    )


def find_failed_changes(headers: ChangeHeaders, target: DataFrame) -> DataFrame:
    """Return valid changes that fail when applied in order, with `_reason` 'exists' or 'missing'."""
    outcomes = _with_outcomes(headers, target).rows()
    failed = outcomes.where("outcome IN ('exists', 'missing')")
    return failed.select(
        SEQ, *headers.key, ACTION, F.col("outcome").alias(REJECT_REASON)
    )


def compute_item_outcomes(
    feed: DataFrame, target: DataFrame, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Compute each change's outcome and document version when `feed` is applied to `target`."""
    is_success = "outcome NOT IN ('exists', 'missing')"
    headers = ChangeHeaders.of(feed, key)
    valid = (
        _with_outcomes(headers, target)
        .sum_before("_versions", F.expr(f"int({is_success})"))
        .rows()
        .where(f"{SEQ} IS NOT NULL")
        .selectExpr(
            SEQ,
            *key,
            ACTION,
            "outcome",
            f"if({is_success}, _versions + 1, NULL) AS doc_version",
        )
    )
    invalid = (
        headers.invalid().drop(REJECT_REASON).withColumn("outcome", F.lit("invalid"))
    )
    return valid.unionByName(invalid, allowMissingColumns=True)


def compact(changes: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Deduplicate valid changes and keep only those that can still affect a target.

    Drops all changes before a key's last `index` or `delete`, and every `create` that is certain
    to fail because the document exists. Bodies are shuffled once, by sequence number.
    """
    headers = ChangeHeaders.of(changes, key).rows
    candidates = headers.join(_find_superseded_creates(headers, key), SEQ, "left_anti")
    seqs_by_key = candidates.groupBy(*key).agg(
        F.expr(f"max({_INDEX_SEQ}) AS _indexed_at"),
        F.expr(f"max({_DELETE_SEQ}) AS _deleted_at"),
        F.expr(f"min({_CREATE_SEQ}) AS _created_at"),
    )
    retained = salted_join(headers, seqs_by_key, key, [SEQ]).where(
        f"""if({ACTION} = 'create',
               {SEQ} = _created_at AND (_indexed_at IS NULL OR _indexed_at < _deleted_at),
               coalesce({SEQ} >= greatest(_indexed_at, _deleted_at), true))"""
    )
    return _filter_by_seq(changes, retained)


def drop_obsolete_changes(changes: DataFrame, key: Sequence[str] = (ID,)) -> DataFrame:
    """Deduplicate valid changes and drop obsolete ones, allowing for late-arriving changes.

    Unlike `compact`, this keeps all creates since the last `index` or `delete`, because a late
    delete could make any of them the first. It also keeps the latest update for each field.
    """
    schema = body_schema(changes, [*key, SEQ, ACTION])
    last_updates = [
        f"max(if({ACTION} = 'update' AND {path} IS NOT NULL, {SEQ}, NULL))"
        for path in schemas.struct_paths(schema)
    ]
    seqs_by_key = changes.groupBy(*key).agg(
        F.expr(f"max(if({_IS_RESET}, {SEQ}, NULL)) AS _reset_at"),
        F.expr(f"array(max({SEQ}), {', '.join(last_updates)}) AS _needed"),
    )
    retained = salted_join(
        changes.select(*key, SEQ, ACTION).distinct(), seqs_by_key, key, [SEQ]
    ).where(
        f"""coalesce({SEQ} >= _reset_at, true)
            AND ({ACTION} != 'update' OR array_contains(_needed, {SEQ}))"""
    )
    return _filter_by_seq(changes, retained)


def find_undelivered_changes(feed: DataFrame, acks: DataFrame) -> DataFrame:
    """Return changes that have no successful ack, each with its attempt count and a `decision`.

    Resending a change older than a delivered `index` or `delete` would corrupt the document, so
    it is marked 'superseded'. A change with a non-retryable error is marked 'dead_letter'.
    """
    ack_summary = (
        acks.groupBy(SEQ, "attempt")
        .agg(F.max("http_status").alias("http_status"))
        .groupBy(SEQ)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", "attempt").alias("last_status"),
            F.expr("any(http_status = 200) AS _delivered"),
        )
    )
    last_reset = (
        feed.where(f"{_IS_VALID} AND {_IS_RESET}")
        .dropDuplicates([SEQ])
        .join(acks.where("http_status = 200").select(SEQ).distinct(), SEQ, "left_semi")
        .groupBy(ID)
        .agg(F.max(SEQ).alias("_reset_at"))
    )
    with_acks = feed.dropDuplicates([SEQ]).join(ack_summary, SEQ, "left")
    undelivered = with_acks.where("_delivered IS NOT TRUE")
    decision = f"""CASE
        WHEN ({_IS_VALID}) IS NOT TRUE THEN 'invalid'
        WHEN _reset_at > {SEQ} THEN 'superseded'
        WHEN last_status BETWEEN 400 AND 499 AND last_status != 429 THEN 'dead_letter'
        ELSE 'resend' END"""
    return (
        salted_join(undelivered, last_reset, [ID], [SEQ])
        .withColumns(
            {"attempts": F.zeroifnull("attempts"), "decision": F.expr(decision)}
        )
        .drop("_delivered", "_reset_at")
    )


def _filter_by_seq(changes: DataFrame, seqs: DataFrame) -> DataFrame:
    return restore_column_order(
        changes.dropDuplicates([SEQ]).join(seqs, SEQ, "left_semi"), changes
    )


def _find_superseded_creates(headers: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the sequence numbers of creates that precede their key's last delete.

    Only the first of a key's remaining creates can take effect.
    """
    deletes = headers.where(f"{ACTION} = 'delete'")
    last_delete = deletes.groupBy(*key).agg(F.max(SEQ).alias("_deleted_at"))
    creates = headers.where(f"{ACTION} = 'create'").select(*key, SEQ)
    joined = salted_join(creates, last_delete, key, [SEQ], "inner")
    return joined.where(f"{SEQ} < _deleted_at").select(SEQ)


def _with_outcomes(headers: ChangeHeaders, target: DataFrame) -> OrderedGroups:
    """Add an `outcome` to each valid change.

    An existing document is modelled as an initial `index` with a null sequence number.
    """
    existing = target.select(*headers.key, F.lit("index").alias(ACTION))
    events = headers.valid().unionByName(existing, allowMissingColumns=True)
    presence = f"if({ACTION} = 'update', NULL, struct({SEQ}, {ACTION} != 'delete' AS is_present))"
    outcome = f"""if(_before.is_present,
        CASE {ACTION} WHEN 'index' THEN 'replaced' WHEN 'create' THEN 'exists'
                      WHEN 'update' THEN 'updated' ELSE 'deleted' END,
        if({ACTION} IN ('index', 'create'), 'created', 'missing'))"""
    ordered = OrderedGroups.of(
        events, headers.key, [SEQ], (headers.valid(), headers.n_rows)
    )
    return ordered.max_before("_before", F.expr(presence)).with_column(
        "outcome", F.expr(outcome)
    )

"""The four write actions, and conflict resolution for multiple changes to one document.

`index` inserts or replaces a document, `create` only inserts one, and `delete` removes one.
`update` requires a stored document and merges into it: structs are merged field by field, and
other values are replaced. In typed documents null means absent, so an update cannot remove a value.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.columns import (
    ACTION,
    CLAIMS,
    IS_DELETED,
    REJECT_REASON,
    SOURCE,
    body_schema,
    quoted,
)
from reshelve.functions import json_text, schemas, updates, variants
from reshelve.operators import results
from reshelve.operators.python_rows import expand_rows
from reshelve.operators.skew import disable_broadcast, salted_join

ACTIONS = ("index", "create", "update", "delete")

_STORED = "_stored"


def check_action(action: str) -> None:
    if action not in ACTIONS:
        raise ValueError(f"the action must be one of {ACTIONS}, not {action!r}")


def collapse(
    changes: DataFrame,
    key: Sequence[str],
    order_by: Column,
    action: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Reduce the changes for each key to a single net change.

    `create` keeps the first change and other actions keep the last, field by field for `update`.
    `_claims` counts the input changes, and the columns in `sums` are summed. Partial aggregation
    lets each task reduce a hot key to one row before the shuffle.
    """
    value_schema = StructType(
        [field for field in changes.schema if field.name not in (*key, *sums)]
    )
    if action == "update":
        agg_sql = updates.latest_non_null_sql("_row", value_schema, "_order")
        result_sql = updates.applied("_row", value_schema)
    else:
        agg_sql = f"{'min' if action == 'create' else 'max'}_by(_row, _order)"
        result_sql = "_row"
    totals = [F.count("*").alias(CLAIMS), *(F.sum(name).alias(name) for name in sums)]
    return (
        changes.withColumns(
            {"_row": F.struct(*map(quoted, value_schema.names)), "_order": order_by}
        )
        .groupBy(*key)
        .agg(F.expr(agg_sql).alias("_row"), *totals)
        .withColumn("_row", F.expr(result_sql))
        .select(*key, "_row.*", *sums, CLAIMS)
    )


def find_superseded_changes(
    changes: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all but the last change for each key, as ranked by `order_by`."""
    sort_key = F.struct(*order_by)
    duplicate_keys = (
        changes.groupBy(*key)
        .agg(F.max(sort_key).alias("_winner"), F.count("*").alias(CLAIMS))
        .where(f"{CLAIMS} > 1")
    )
    duplicates = salted_join(changes, duplicate_keys, key, order_by, "inner")
    return duplicates.where(sort_key != F.col("_winner")).drop("_winner", CLAIMS)


def apply_action(
    changes: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    action: str,
    repair: bool = False,
) -> DataFrame:
    """Convert changes, at most one per key, to rows for `Collection.upsert`.

    A failed change gets the reject reason 'exists' or 'missing'. `index` does not read `stored`,
    and only `update` reads more than its keys. An update to a stored body that is not a JSON
    object is rejected as 'unreadable_document', or replaces the body if `repair` is set.
    """
    check_action(action)
    if action == "index":
        return changes
    if action == "update":
        validated = _checked(changes, stored, key, F.lit(action))
        if SOURCE in stored.columns and not repair:
            validated = _reject_unreadable_targets(validated)
        return _merge_updates(validated, key, F.lit(True))
    validated = reject_conflicts(changes, stored, key, action)
    if action == "create":
        return validated
    return validated.drop(*body_schema(changes, key).names).withColumn(
        IS_DELETED, F.lit(True)
    )


def reject_conflicts(
    changes: DataFrame, stored: DataFrame, key: Sequence[str], action: str
) -> DataFrame:
    """Reject the changes that `action` cannot apply, using only the stored keys."""
    return _checked(changes, stored.select(*key), key, F.lit(action)).drop(_STORED)


def apply_per_row_actions(
    changes: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like `apply_action`, but read each row's action from its `bulk_action` column."""
    action = F.col(ACTION)
    merged = _merge_updates(
        _checked(changes, stored, key, action), [*key, ACTION], action == "update"
    )
    return merged.withColumn(IS_DELETED, action == "delete").drop(ACTION)


def _checked(
    changes: DataFrame, stored: DataFrame, key: Sequence[str], action: Column
) -> DataFrame:
    """Left-join each change to its stored body, and reject changes that cannot be applied."""
    body_columns = body_schema(stored, key).names
    bodies = stored.select(*key, F.struct(*map(quoted, body_columns)).alias(_STORED))
    joined = changes.join(
        disable_broadcast(bodies) if body_columns else bodies, list(key), "left"
    )
    is_present = F.col(_STORED).isNotNull()
    reason = F.when(is_present & (action == "create"), "exists").when(
        ~is_present & action.isin("update", "delete"), "missing"
    )
    return results.reject(joined, reason)


def _reject_unreadable_targets(changes: DataFrame) -> DataFrame:
    with_stored_json = changes.withColumn("_text", F.col(_STORED)[SOURCE])
    parsed = variants.with_parsed_json(with_stored_json, "_text", "_body")
    reason = F.when(~variants.is_object(F.col("_body")), "unreadable_document")
    return results.reject(parsed, reason).drop("_text", "_body")


def _merge_updates(
    changes: DataFrame, non_body_columns: Sequence[str], is_update: Column
) -> DataFrame:
    """Merge the changes that match `is_update` into their stored bodies."""
    stored_schema = changes.schema[_STORED].dataType
    update_schema = body_schema(changes, [*non_body_columns, _STORED])
    merged_schema = schemas.extend(stored_schema, update_schema)
    passthrough_columns = [
        name for name in changes.columns if name not in (*merged_schema.names, _STORED)
    ]
    stored = F.when(is_update & F.isnull(REJECT_REASON), F.col(_STORED))
    if update_schema.names == [SOURCE]:
        return expand_rows(
            changes,
            _merge_json,
            [stored[SOURCE], SOURCE],
            update_schema,
            keep=passthrough_columns,
        )
    aligned = changes.select(
        *passthrough_columns,
        schemas.cast_value(stored, stored_schema, merged_schema).alias(_STORED),
        schemas.cast_value(
            F.struct(*map(quoted, update_schema.names)), update_schema, merged_schema
        ).alias("_update"),
    )
    merged_body = F.expr(updates.merged(_STORED, "_update", merged_schema))
    return aligned.withColumn(_STORED, merged_body).select(
        *passthrough_columns, f"{_STORED}.*"
    )


def _merge_json(stored: str | None, update: str | None) -> Iterator[tuple]:
    stored_obj = json_text.load_object(stored)
    update_obj = json_text.load_object(update)
    if stored_obj is None or update_obj is None:
        yield (update if stored_obj is None else stored,)
    else:
        yield (json_text.dump(json_text.merge(stored_obj, update_obj)),)

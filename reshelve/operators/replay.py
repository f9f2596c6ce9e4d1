"""Apply an ordered change feed to schemaless documents, deep-merging updates.

Deep merges cannot be reduced pairwise, and a hot key may have too many updates for one task.
However, an update is a set of path assignments, and only the latest assignment to each path
matters. Updates since a document's last full write are therefore flattened and aggregated by path.
Assignments whose ancestor path was later overwritten are also dropped, so the data collected and
applied per key is no larger than the resulting document.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.columns import ACTION, IS_DELETED, DUMP_KEY, REJECT_REASON, SEQ, SOURCE
from reshelve.functions import json_text
from reshelve.operators import feeds, schemaless
from reshelve.operators.python_rows import expand_rows
from reshelve.operators.skew import salted_join
from reshelve.session import materialize

_IS_UPDATE = f"{ACTION} = 'update'"


def compute_final_json_state(
    changes: DataFrame, stored: DataFrame, key: Sequence[str] = DUMP_KEY
) -> DataFrame:
    """Return the final state of documents modified by valid `changes`, for `Collection.upsert`.

    A change's `_source` is a JSON object; an update holds its fields in an object under `doc`.
    `last_seq` is the sequence number of the last change successfully applied to the document.
    """
    last_update_agg = {"_updated_at": F.expr(f"max(if({_IS_UPDATE}, {SEQ}, NULL))")}
    base_states = materialize(
        feeds.starting_points(
            changes, stored.select(*key, SOURCE), key, last_update_agg
        ).selectExpr(
            *key,
            f"{feeds.START} IS NULL AS {IS_DELETED}",
            f"{feeds.START}.{SEQ} AS _started_at",
            "_updated_at",
            f"{feeds.START}.body.{SOURCE}",
        ),
        "starting-points",
    )
    active_keys = base_states.where(f"NOT {IS_DELETED}").select(*key, "_started_at")
    updates = salted_join(
        changes.where(_IS_UPDATE), active_keys, key, [SEQ], "inner"
    ).where(f"_started_at IS NULL OR {SEQ} > _started_at")
    merged = expand_rows(
        base_states.join(_get_last_assignments(updates, key), list(key), "left"),
        _apply_assignments,
        inputs=[SOURCE, "_assignments.path", "_assignments.value"],
        outputs=f"{SOURCE} string, _is_updated boolean",
        keep=[*key, IS_DELETED, "_started_at", "_updated_at"],
    )
    last_seq = F.expr(f"if(_is_updated, _updated_at, _started_at) AS {feeds.LAST_SEQ}")
    return merged.select(*key, SOURCE, last_seq, IS_DELETED).where(
        f"{IS_DELETED} OR {feeds.LAST_SEQ} IS NOT NULL"
    )


def find_failed_json_changes(
    changes: DataFrame, stored: DataFrame, key: Sequence[str] = DUMP_KEY
) -> DataFrame:
    """Return the failures from `feeds.find_failed_changes`, plus updates to non-object bodies."""
    headers = feeds.ChangeHeaders.of(changes, key)
    updates = headers.rows.where(_IS_UPDATE)
    first_reset = (
        headers.rows.where(f"{ACTION} IN ('index', 'delete')")
        .groupBy(*key)
        .agg(F.min(SEQ).alias("_reset_at"))
    )
    unreadable_keys = (
        schemaless.with_parsed_body(stored)
        .where(f"{schemaless.BODY} IS NULL")
        .select(*key)
    )
    rejected_updates = (
        salted_join(
            updates,
            unreadable_keys.join(first_reset, list(key), "left"),
            key,
            [SEQ],
            "inner",
        )
        .where(f"_reset_at IS NULL OR {SEQ} < _reset_at")
        .select(*updates.columns, F.lit("unreadable_document").alias(REJECT_REASON))
    )
    return feeds.find_failed_changes(headers, stored).union(rejected_updates)


def merge_updates_by_key(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deep-merge each key's `_source` bodies into one, in `seq` order."""
    wrapped = updates.withColumn(SOURCE, F.concat(F.lit('{"doc":'), SOURCE, F.lit("}")))
    return expand_rows(
        _get_last_assignments(wrapped, key),
        _apply_assignments,
        inputs=[F.lit("{}"), "_assignments.path", "_assignments.value"],
        outputs=f"{SOURCE} string, _is_updated boolean",
        keep=key,
    ).drop("_is_updated")


def _get_last_assignments(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect the latest `{}` and non-`{}` assignment to each path, per key and in `seq` order."""
    output_schema = "path string, value string, node binary, ancestors array<binary>"
    latest = materialize(
        expand_rows(updates, _assignments, [SOURCE], output_schema, keep=[*key, SEQ])
        .groupBy(*key, "node", F.expr("value != '{}' AS overwrites"))
        .agg(
            F.expr(f"max(struct({SEQ}, path, value)) last"),
            F.expr("first(ancestors) above"),
        ),
        "assignments",
    )
    overwrites = latest.where("overwrites").selectExpr(
        *key, "node AS above", f"last.{SEQ} AS at"
    )
    superseded = (
        latest.selectExpr(
            *key, "node", "overwrites", f"last.{SEQ}", "explode(above) AS above"
        )
        .join(overwrites, [*key, "above"])
        .where(f"{SEQ} < at")
    )
    return (
        latest.join(superseded, [*key, "node", "overwrites"], "left_anti")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("last")).alias("_assignments"))
    )


def _assignments(update: str) -> Iterator[tuple]:
    """Yield each leaf's path and value as JSON, with hashes of the path and its ancestors.

    An empty object counts as a leaf.
    """
    stack = [([], [b""], json_text.load_object(update)["doc"])]
    while stack:
        path, path_hashes, value = stack.pop()
        if not (isinstance(value, dict) and value):
            yield json.dumps(path), json_text.dump(value), path_hashes[-1], path_hashes[
                1:-1
            ]
            continue
        for key, item in value.items():
            child_hash = hashlib.blake2b(
                path_hashes[-1] + json.dumps(key).encode(), digest_size=16
            ).digest()
            stack.append(([*path, key], [*path_hashes, child_hash], item))


def _apply_assignments(
    text: str | None, paths: list[str] | None, values: list[str] | None
) -> Iterator[tuple]:
    body = json_text.load_object(text) if paths else None
    if body is None:
        yield text, False
        return
    for path, value in zip(paths, values):
        parent = body
        keys = json.loads(path)
        value = json_text.load(value)
        leaf_key = None if value == {} else keys.pop()
        for key in keys:
            if not isinstance(parent.get(key), dict):
                parent[key] = {}
            parent = parent[key]
        if leaf_key is not None:
            parent[leaf_key] = value
    yield json_text.dump(body), True

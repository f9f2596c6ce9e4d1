"""Test the migration plan and index catalog jobs against Python reference implementations."""

import json
from collections import defaultdict

from reshelve.jobs import catalog
from tests.helpers import (
    assert_same_rows,
    escape_pointer_token,
    parse_json_object,
    table,
)


def indices(data_dir):
    return {row["index_name"]: row for row in table(data_dir, "index_catalog")}


def collections(data_dir):
    docs_by_collection = defaultdict(dict)
    for row in table(data_dir, "raw_docs"):
        docs_by_collection[row["_index"], row["_type"]][row["_id"]] = row["_source"]
    return docs_by_collection


def test_describe_collections(spark, data_dir):
    index_catalog = indices(data_dir)
    docs_by_collection = collections(data_dir)
    declared_schemas = {
        (name, doc_type): schema
        for name, index in index_catalog.items()
        for doc_type, schema in (parse_json_object(index["mappings"]) or {}).items()
    }
    expected = []
    for name, doc_type in {*declared_schemas, *docs_by_collection}:
        index, schema = index_catalog.get(name, {}), declared_schemas.get(
            (name, doc_type)
        )
        aliases = sorted(set(index.get("aliases") or ()) - {None})
        fields = (
            sorted(schema.get("properties", ())) if isinstance(schema, dict) else []
        )
        shards = (parse_json_object(index.get("index_settings")) or {}).get(
            "number_of_shards"
        )
        sizes = [
            len((text or "").encode())
            for text in docs_by_collection[name, doc_type].values()
        ]
        shards = shards if type(shards) is int else None
        expected.append(
            (
                name,
                doc_type,
                name in index_catalog,
                aliases,
                fields,
                shards,
                len(sizes),
                sum(sizes),
            )
        )
    assert_same_rows(catalog.describe_collections(spark, data_dir).collect(), expected)


def test_merge_mappings(spark, data_dir):
    def to_dict(value):
        return dict(enumerate(value)) if isinstance(value, list) else value

    def iter_merged_leaves(path, value, base, origin):
        """Yield the scalar leaves of `value`, plus those of `base` that it does not override."""
        if not isinstance(value, (dict, list)):
            text = json.dumps(value) if isinstance(value, bool) else str(value)
            yield path, None if value is None else text, origin
            return
        base_entries = dict(to_dict(base)) if type(base) is type(value) else {}
        for key, item in to_dict(value).items():
            yield from iter_merged_leaves(
                path + escape_pointer_token(key),
                item,
                base_entries.pop(key, None),
                origin,
            )
        for key, item in base_entries.items():
            yield from iter_merged_leaves(
                path + escape_pointer_token(key), item, None, "source"
            )

    index_catalog, expected = indices(data_dir), []
    for plan in table(data_dir, "migration_plans"):
        mappings = (
            parse_json_object(index_catalog.get(plan["from_index"], {}).get("mappings"))
            or {}
        )
        if patch := parse_json_object(plan["mapping_patch"]):
            leaves = iter_merged_leaves(
                "", patch, mappings.get(plan["from_type"]), "patch"
            )
            expected += [(plan["plan_id"], *leaf) for leaf in leaves]
    assert_same_rows(catalog.merge_mappings(spark, data_dir).collect(), expected)


def expected_copy_counts(plan, docs_by_collection):
    source = docs_by_collection[plan["from_index"], plan["from_type"]]
    target_ids = set(docs_by_collection[plan["to_index"], plan["to_type"]])
    source_ids = sorted(source)
    page_no = plan["page_no"]
    page_size = plan["page_size"]
    if (
        not plan["with_scroll"]
        and None not in (page_no, page_size)
        and page_no >= 0
        and page_size > 0
    ):
        source_ids = source_ids[page_no * page_size :][:page_size]
    skipped = rejected = 0
    for doc_id in source_ids:
        body = parse_json_object(source[doc_id])
        action = plan["bulk_action"]
        if body == {} and not plan["keep_empty"]:
            skipped += 1
        elif body is None or (
            action != "index" and (doc_id in target_ids) == (action == "create")
        ):
            rejected += 1
        elif action == "delete":
            target_ids.remove(doc_id)
        else:
            target_ids.add(doc_id)
    return (
        len(source_ids),
        skipped,
        rejected,
        len(source_ids) - skipped - rejected,
        len(target_ids),
    )


def test_run_copy_plans(spark, data_dir):
    index_catalog = indices(data_dir)
    docs_by_collection = collections(data_dir)
    expected = []
    for plan in table(data_dir, "migration_plans"):
        if plan["search_query"] is not None:
            continue
        if not all(
            plan[name]
            for name in ("from_host", "from_index", "from_type", "to_index", "to_type")
        ):
            status = "invalid"
        elif plan["bulk_action"] not in ("index", "create", "update", "delete"):
            status = "bad_action"
        else:
            status = "done" if plan["to_index"] in index_catalog else "no_target"
        counts = (
            expected_copy_counts(plan, docs_by_collection)
            if status == "done"
            else [None] * 5
        )
        expected.append((plan["plan_id"], status, *counts))
    assert_same_rows(catalog.run_copy_plans(spark, data_dir).collect(), expected)

"""Test multi-collection migrations end to end against plain Python reference implementations."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from reshelve import Store
from reshelve.jobs import catalog, dumps, migrations
from reshelve.operators.verbs import ACTIONS
from tests.helpers import (
    assert_same_rows,
    escape_pointer_token,
    parse_json_object,
    collect_records,
    table,
    typed,
    words,
)
from tests.jobs.test_dumps import documents, load_valid_documents, with_parsed_source

INTEGER_BITS = {"byte": 8, "short": 16, "integer": 32, "long": 64}
FLOAT_TYPES = {"float": np.float32, "double": float}


def deep_merge(value, patch):
    if not (isinstance(value, dict) and isinstance(patch, dict)):
        return patch
    return value | {
        name: deep_merge(value.get(name), new_value)
        for name, new_value in patch.items()
    }


def test_migrate_with_callback(spark, data_dir, left_behind):
    rows_by_key = defaultdict(list)
    reject_counts = Counter()
    for key, _, body in sorted(
        documents(data_dir), key=lambda document: document[0]["_id"]
    ):
        reject_counts["unreadable"] += body is None
        if not body or body.get("state") == "cancelled":
            continue
        is_split = isinstance(body.get("legs"), list)
        for position, child in enumerate(body["legs"]) if is_split else [(-1, body)]:
            if isinstance(child, dict):
                ids = [child.get("_id"), child.get("id")] if is_split else [key["_id"]]
                new_id = next(
                    (str(doc_id) for doc_id in ids if type(doc_id) in (str, int)), None
                )
                row = {
                    **key,
                    "_id": new_id,
                    "parent_key": key["_id"],
                    "leg_pos": position,
                }
                rows_by_key[key["_index"], key["_type"], new_id].append(
                    row | {"_source": typed(child)}
                )
    expected = []
    for (*_, new_id), candidates in rows_by_key.items():
        if new_id is None:
            reject_counts["missing_id"] += len(candidates)
        else:
            reject_counts["exists"] += len(candidates) - 1
            expected.append(candidates[0] | {"bulk_action": "create"})
            expected.append(candidates[-1] | {"bulk_action": "index"})
    assert_same_rows(
        with_parsed_source(dumps.migrate_with_callback(spark, data_dir)), expected
    )
    created = left_behind("create")
    assert (
        Counter(row["_reason"] for row in created.rejects().collect()) == +reject_counts
    )
    assert created.reports()[0]["matched"] == len(table(data_dir, "raw_docs"))


def test_copy_schemaless_by_request(spark, data_dir, left_behind):
    def flatten(value):
        return (
            [x for item in value for x in flatten(item)]
            if isinstance(value, list)
            else [value]
        )

    def extract_numbers(value):
        return [item for item in flatten(value) if type(item) in (int, Decimal)]

    def project_field(name, value):
        if isinstance(value, list):
            return [
                projected for item in value if (projected := project_field(name, item))
            ]
        return (
            {name: value[name]} if isinstance(value, dict) and name in value else None
        )

    def count_scalars(value):
        value = list(value.values()) if isinstance(value, dict) else value
        return sum(map(count_scalars, value)) if isinstance(value, list) else 1

    expected, n_matched = [], 0
    for key, body in load_valid_documents(data_dir):
        nights = [
            leg.get("nights")
            for leg in flatten(body.get("legs"))
            if isinstance(leg, dict)
        ]
        is_match = (
            any(score >= 4.5 for score in extract_numbers(body.get("score")))
            or any(n > 10 for n in extract_numbers(nights))
            or any(
                isinstance(tag, str) and "île" in words(tag)
                for tag in flatten(body.get("tags"))
            )
        )
        is_opted_out = any(value is False for value in flatten(body.get("opt_in")))
        if (
            is_match
            and not is_opted_out
            and "cancelled" not in flatten(body.get("state"))
        ):
            n_matched += 1
            paths = [("address", "town"), ("legs", "nights")]
            nested = {
                parent: project_field(name, body.get(parent)) for parent, name in paths
            }
            projected = {name: body[name] for name in ("id", "tags") if name in body}
            if projected := projected | {
                name: value for name, value in nested.items() if value
            }:
                expected.append(
                    {
                        **key,
                        "n_scalars": count_scalars(projected),
                        "_source": typed(projected),
                    }
                )
    copied_df = dumps.copy_schemaless_by_request(spark, data_dir)
    assert_same_rows(with_parsed_source(copied_df), expected)
    (report,) = left_behind("selected").reports()
    assert (report["matched"], report["written"]) == (n_matched, len(expected))


def test_run_plan_series(spark, data_dir, left_behind, new_folder):
    docs_by_collection = defaultdict(dict)
    aliases = defaultdict(set)
    completed_ids = set()
    for key, text, body in documents(data_dir):
        docs_by_collection[key["_index"], key["_type"]][key["_id"]] = (
            None,
            text if body is None else body,
        )
    aliases_by_index = {
        row["index_name"]: row["aliases"] or []
        for row in table(data_dir, "index_catalog")
    }
    for index, names in aliases_by_index.items():
        for name in set(names) - {None}:
            aliases[name].add(index)

    for plan in sorted(
        table(data_dir, "migration_plans"), key=lambda plan: plan["plan_id"]
    ):
        names = [
            plan[f"{side}_{part}"]
            for side in ("from", "to")
            for part in ("index", "type")
        ]
        action = plan["bulk_action"]
        page = plan["page_no"]
        size = plan["page_size"] or 0
        is_runnable = plan["search_query"] is None and plan["from_host"] and all(names)
        if not (is_runnable and names[2] in aliases_by_index and action in ACTIONS):
            continue
        source = sorted(docs_by_collection[names[0], names[1]].items())
        target = docs_by_collection[names[2], names[3]]
        if not plan["with_scroll"] and page is not None and page >= 0 and size > 0:
            source = source[page * size :][:size]
        for doc_id, (_, body) in source:
            if not isinstance(body, dict) or not (body or plan["keep_empty"]):
                continue
            body = body and body | {f"plan_{plan['plan_id']}": doc_id}
            if action == "index" or action == "create" and doc_id not in target:
                target[doc_id] = plan["plan_id"], body
            elif action == "update" and isinstance(target.get(doc_id, [0, 0])[1], dict):
                target[doc_id] = plan["plan_id"], deep_merge(target[doc_id][1], body)
            elif action == "delete":
                target.pop(doc_id, None)
        completed_ids.add(plan["plan_id"])
        if alias := plan["alias_name"]:
            aliases[alias] = aliases[alias] - {names[0]} | {names[2]}

    expected = [
        {"_index": index, "_type": doc_type, "_id": doc_id, "last_plan_id": plan_id}
        | {"top_keys": sorted(body) if isinstance(body, dict) else None}
        | {"_source": typed(body) if isinstance(body, dict) else body}
        for (index, doc_type), docs in docs_by_collection.items()
        for doc_id, (plan_id, body) in docs.items()
    ]
    assert_same_rows(
        with_parsed_source(catalog.run_plan_series(spark, data_dir)), expected
    )
    reports = left_behind("plan_report").read().collect()
    assert {
        row.plan_id for row in reports if row.status == "done" and row.report
    } == completed_ids
    store = Store(spark, new_folder("indices-*"))
    assert {
        name: set(store.alias(name).members()) for name in store.alias_names()
    } == aliases


def coerce_value(value, field_type):
    """Coerce a value to the given field type. Raise ValueError if it is incompatible."""
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    if field_type in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[field_type] - 1)
        is_valid = (type(value) is int or is_numeric_string) and -limit <= (
            value := int(value)
        ) < limit
    elif field_type in FLOAT_TYPES:
        with np.errstate(over="ignore"):
            is_number = type(value) in (int, Decimal) or is_numeric_string
            is_valid = is_number and np.isfinite(
                value := FLOAT_TYPES[field_type](float(Decimal(value)))
            )
    elif field_type == "date":
        matches_format = isinstance(value, str) and re.fullmatch(
            r"[0-9-]{10} [0-9:]{8}", value
        )
        is_valid = matches_format and datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    else:
        is_valid = field_type != "boolean" or type(value) is bool
    if not is_valid:
        raise ValueError(value)
    return value


def walk_mapping(mapping, parents, path=""):
    """Yield (path, type, coerced values, type mismatch flag) for each declared field."""
    for name, field_mapping in mapping["properties"].items():
        field_mapping = field_mapping if isinstance(field_mapping, dict) else {}
        pointer = path + escape_pointer_token(name)
        field_type = (
            field_mapping.get("type")
            if isinstance(field_mapping.get("type"), str)
            else None
        )
        values = [parent[name] for parent in parents if parent.get(name) is not None]
        if isinstance(field_mapping.get("properties"), dict):
            items = [x for v in values for x in (v if isinstance(v, list) else [v])]
            nested = [item for item in items if isinstance(item, dict)]
            yield pointer, field_type, nested, len(nested) + items.count(None) < len(
                items
            )
            yield from walk_mapping(field_mapping, nested, pointer)
            continue
        try:
            yield pointer, field_type, [
                coerce_value(value, field_type) for value in values
            ], False
        except ValueError:
            yield pointer, field_type, [], True


def test_load_collections_by_mapping(spark, data_dir, left_behind):
    indices = table(data_dir, "index_catalog")
    mappings = {
        index["index_name"]: parse_json_object(index["mappings"]) for index in indices
    }
    values_by_field = defaultdict(list)
    mismatch_counts = Counter()
    rejected_docs = defaultdict(set)
    for key, text, body in documents(data_dir):
        mapping = (mappings.get(key["_index"]) or {}).get(key["_type"])
        fields = list(
            walk_mapping(
                deep_merge(mapping, json.loads(catalog.TYPE_PATCH)), [body or {}]
            )
        )
        is_valid = body is not None and not any(field[3] for field in fields)
        for path, field_type, values, has_mismatch in fields:
            values_by_field[key["_index"], key["_type"], path, field_type] += (
                values * is_valid
            )
            mismatch_counts[
                key["_index"], key["_type"], path, field_type
            ] += has_mismatch
        rejected_docs[key["_index"], key["_type"]] |= (
            set() if is_valid else {(key["_id"], text)}
        )

    def get_numeric_max(field_type, values):
        is_numeric = (
            field_type in INTEGER_BITS | FLOAT_TYPES
            and values
            and not isinstance(values[0], dict)
        )
        return float(max(values)) if is_numeric else None

    expected = [
        (*f, len(values), get_numeric_max(f[3], values), mismatch_counts[f])
        for f, values in values_by_field.items()
    ]
    assert_same_rows(
        catalog.load_collections_by_mapping(spark, data_dir).collect(), expected
    )
    for collection, rejected in list(rejected_docs.items())[:2]:
        name = json.dumps(collection, ensure_ascii=False, separators=(",", ":"))
        quarantined = left_behind(name).rejects().collect()
        assert {(row["_id"], row["_raw"]) for row in quarantined} == rejected


def test_flatten_sales_to_tables(spark, data_dir, left_behind):
    child_tables = {"bus": "units", "locales": "locales", "images": "images"}
    child_tables |= {"criteria_filters": "criteria", "tech_histo": "history"}

    def flatten_to_rows(table_name, doc_id, path, item):
        fields = {"image": item} if table_name == "images" else dict(item or {})
        fields |= {
            f"meta_{k}": value for k, value in (fields.pop("meta", None) or {}).items()
        }
        if table_name == "history":
            fields["history_code"] = fields.pop("code", None)
        for array_field in child_tables.keys() & fields.keys():
            for position, element in enumerate(fields.pop(array_field) or []):
                yield from flatten_to_rows(
                    child_tables[array_field], doc_id, [*path, str(position)], element
                )
        metadata = {
            "_id": doc_id,
            "item_path": ".".join(path),
            "null_element": item is None,
        }
        yield {"table_name": table_name, **metadata, **fields}

    result_df = migrations.flatten_sales_to_tables(spark, data_dir)
    sales = table(data_dir, "sale_docs")
    expected = [
        row for sale in sales for row in flatten_to_rows("sales", sale["_id"], [], sale)
    ]
    assert_same_rows(
        collect_records(result_df),
        [dict.fromkeys(result_df.columns) | row for row in expected],
    )
    images = left_behind("images")
    assert images.read().columns == [
        "_id",
        "item_path",
        "parent_path",
        "null_element",
        "image",
    ]
    assert (
        images.read().where("NOT startswith(item_path, parent_path || '.')").isEmpty()
    )
    assert images.reports()[0]["rows"] == sum(
        row["table_name"] == "images" for row in expected
    )


def test_non_callable_callback_raises_before_any_write(spark, awkward_dir, new_folders):
    with pytest.raises(TypeError):
        dumps.migrate_with_callback(spark, awkward_dir, callback="split")
    assert new_folders("*") == []

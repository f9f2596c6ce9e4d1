"""Test the schemaless document jobs against plain Python reference implementations."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

from reshelve.jobs import dumps
from tests.helpers import (
    assert_same_rows,
    escape_pointer_token,
    parse_json_object,
    collect_records,
    table,
    typed,
)


def documents(data_dir):
    """Yield each document's key, raw JSON and parsed body (None if it is not a JSON object)."""
    for row in table(data_dir, "raw_docs"):
        text = row.pop("_source")
        yield row, text, parse_json_object(text)


def load_valid_documents(data_dir):
    return [(key, body) for key, _, body in documents(data_dir) if body is not None]


def with_parsed_source(df):
    rows = collect_records(df)
    for row in rows:
        body = parse_json_object(row["_source"])
        row["_source"] = row["_source"] if body is None else typed(body)
    return rows


def json_type(value):
    type_names = {
        dict: "object",
        list: "list",
        str: "string",
        int: "long",
        Decimal: "double",
        bool: "boolean",
    }
    return type_names.get(type(value), "null")


def test_stamp_fields_in_place(spark, data_dir):
    expected = []
    for key, text, body in documents(data_dir):
        if body is None:
            expected.append(
                {**key, "far": None, "DT": None, "n_keys": None, "_source": text}
            )
            continue
        added_fields = {"far": "FAAAAAAR" + key["_id"], "DT": "2024-01-01 00:00:00"}
        body |= added_fields
        expected.append(
            {**key, **added_fields, "n_keys": len(body), "_source": typed(body)}
        )
    assert_same_rows(
        with_parsed_source(dumps.stamp_fields_in_place(spark, data_dir)), expected
    )


def test_flat_map_documents(spark, data_dir):
    expected = []
    for key, body in load_valid_documents(data_dir):
        if not body or body.get("state") == "cancelled":
            continue
        if not isinstance(body.get("legs"), list):
            expected.append(
                {**key, "leg_pos": -1, "new_id": key["_id"], "_source": typed(body)}
            )
            continue
        for position, leg in enumerate(body["legs"]):
            if isinstance(leg, dict):
                ids = [
                    str(leg[k]) for k in ("_id", "id") if type(leg.get(k)) in (str, int)
                ]
                new_id = ids[0] if ids else None
                expected.append(
                    {
                        **key,
                        "leg_pos": position,
                        "new_id": new_id,
                        "_source": typed(leg),
                    }
                )
    assert_same_rows(
        with_parsed_source(dumps.flat_map_documents(spark, data_dir)), expected
    )


def parse_review_value(name, value):
    """Cast a review field to its declared type. Raise ValueError if the value is invalid."""
    text = value if isinstance(value, str) else ""
    if value is None:
        return None
    if name == "id" and (type(value) is int or re.fullmatch("-?[0-9]+", text)):
        if -(2**63) <= int(value) < 2**63:
            return int(value)
    if name == "score" and (
        type(value) in (int, Decimal) or re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
    ):
        return float(value)
    if name == "verified" and (type(value) is bool or text in ("true", "false")):
        return value in (True, "true")
    if name == "posted" and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return datetime(*map(int, re.findall(r"\d+", text)))
    if name == "remark" and isinstance(value, str):
        return value
    raise ValueError(name)


def test_init_schema(spark, data_dir):
    null_fields = dict.fromkeys(["id", "score", "verified", "posted", "remark"])

    def parse_review(body):
        if body is None:
            return {**null_fields, "rejected_at": "_source"}
        values = {}
        for name in null_fields:
            try:
                values[name] = parse_review_value(name, body.get(name))
            except ValueError:
                return {**null_fields, "rejected_at": name}
        return {**values, "rejected_at": None}

    expected = [
        key | parse_review(body)
        for key, _, body in documents(data_dir)
        if key["_type"] == "review"
    ]
    assert_same_rows(collect_records(dumps.init_schema(spark, data_dir)), expected)


def test_rename_dotted_keys(spark, data_dir):
    def rename_keys(value, outcomes):
        if isinstance(value, list):
            return [rename_keys(item, outcomes) for item in value]
        if not isinstance(value, dict):
            return value
        result = {}
        for key in sorted(value, key=lambda key: ("." in key, key)):
            name = key.replace(".", "_")
            outcomes.append(
                (
                    name,
                    (
                        "dropped"
                        if name in result
                        else "renamed" if "." in key else "kept"
                    ),
                )
            )
            if name not in result:
                result[name] = rename_keys(value[key], outcomes)
        return result

    expected = []
    for key, body in load_valid_documents(data_dir):
        outcomes = []
        source = typed(rename_keys(body, outcomes))
        counts = Counter(outcome for _, outcome in outcomes)
        metrics = {"n_renamed": counts["renamed"], "n_dropped": counts["dropped"]}
        expected.append(
            {**key, **metrics, "all_keys": sorted(dict(outcomes)), "_source": source}
        )
    assert_same_rows(
        with_parsed_source(dumps.rename_dotted_keys(spark, data_dir)), expected
    )


def test_normalize_one_or_many(spark, data_dir):
    expected = []
    for key, body in load_valid_documents(data_dir):
        value = body.get("tags")
        shape = (
            "absent"
            if value is None
            else "list" if isinstance(value, list) else "single"
        )
        items = {"absent": [], "list": value, "single": [value]}[shape]
        tags = [
            str(v).lower() if type(v) is bool else str(v)
            for v in items
            if isinstance(v, (str, int))
        ]
        expected.append(
            {**key, "shape": shape, "tags": tags, "n_dropped": len(items) - len(tags)}
        )
    assert_same_rows(
        collect_records(dumps.normalize_one_or_many(spark, data_dir)), expected
    )


def test_infer_field_types(spark, data_dir):
    def iter_field_types(path, value):
        yield path, json_type(value)
        for item in value if isinstance(value, list) else ():
            yield from iter_field_types(path, item)
        for key in value if isinstance(value, dict) else ():
            yield from iter_field_types(path + escape_pointer_token(key), value[key])

    n_values, n_docs = Counter(), Counter()
    for key, body in load_valid_documents(data_dir):
        fields = [
            (key["_index"], key["_type"], path, field_type)
            for path, field_type in iter_field_types("", body)
            if path
        ]
        n_values.update(fields)
        n_docs.update(set(fields))
    expected = [(*field, n_values[field], n_docs[field]) for field in n_values]
    assert_same_rows(dumps.infer_field_types(spark, data_dir).collect(), expected)


def test_find_mapping_conflicts(spark, data_dir):
    accepted_types = {
        "string": [str],
        "date": [str],
        "long": [int],
        "double": [int, Decimal],
        "boolean": [bool],
    }

    def get_properties(mapping):
        properties = mapping.get("properties") if isinstance(mapping, dict) else None
        return properties if isinstance(properties, dict) else None

    def iter_conflicts(path, value, mapping):
        properties = get_properties(mapping)
        if isinstance(value, list):
            for item in value:
                yield from iter_conflicts(path, item, mapping)
        elif properties is not None and isinstance(value, dict):
            for key, item in value.items():
                if key in properties:
                    yield from iter_conflicts(
                        path + escape_pointer_token(key), item, properties[key]
                    )
                else:
                    yield path + escape_pointer_token(key), "undeclared"
        elif value is not None:
            expected_types = (
                [dict]
                if properties is not None
                else accepted_types.get(mapping.get("type"))
            )
            if expected_types and type(value) not in expected_types:
                yield path, "wrong_type"

    catalog = {
        row["index_name"]: parse_json_object(row["mappings"])
        for row in table(data_dir, "index_catalog")
    }
    expected = []
    for key, _, body in documents(data_dir):
        schema = (catalog.get(key["_index"]) or {}).get(key["_type"])
        if get_properties(schema) is not None:
            conflicts = (
                [("", "unreadable")]
                if body is None
                else set(iter_conflicts("", body, schema))
            )
            expected += [
                (key["_index"], key["_type"], key["_id"], *conflict)
                for conflict in conflicts
            ]
    assert_same_rows(dumps.find_mapping_conflicts(spark, data_dir).collect(), expected)


def test_approx_field_cardinality(spark, data_dir):
    values_by_field = defaultdict(list)
    for key, body in load_valid_documents(data_dir):
        for name, value in body.items():
            if isinstance(value, str):
                values_by_field[key["_index"], key["_type"], name].append(value)
    rows = dumps.approx_field_cardinality(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*field, len(v)) for field, v in values_by_field.items()],
    )
    for row in rows:
        n_distinct = len(set(values_by_field[row[:3]]))
        assert abs(row.approx_distinct - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_size_quantiles(spark, data_dir):
    sizes = defaultdict(list)
    for key, text, _ in documents(data_dir):
        if text is not None:
            sizes[key["_index"], key["_type"]].append(len(text.encode()))
    rows = dumps.approx_size_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [(*k, len(v), sum(v), max(v)) for k, v in sizes.items()],
    )
    for row in rows:
        group_sizes = sizes[row[:2]]
        for quantile, size in zip((0.5, 0.95, 0.99), row[5:]):
            assert size in group_sizes
            assert sum(s <= size for s in group_sizes) >= math.floor(
                (quantile - 0.005) * len(group_sizes)
            )
            assert sum(s < size for s in group_sizes) <= math.ceil(
                (quantile + 0.005) * len(group_sizes)
            )

from reshelve.operators import typed_tables
from reshelve.operators.python_rows import from_records

# Synthetic test data: valid JSON that the VARIANT type cannot store losslessly.
VALUES = {
    "deep": '{"a":[' * 1500 + "]}" * 1500,
    "less deep": '{"a":' * 300 + "1" + "}" * 300,
    "numbers": f'{{"z":354.0,"wide":{10**50 + 1},"huge":1e400}}',
}


def test_values_stored_as_json_preserve_nesting_and_numeric_precision(spark):
    properties = {
        "any": {"type": "flattened"},
        "text": {"type": "string"},
        "bare": {"properties": {}},
        "outer": {"properties": {"any": {"type": "flattened"}}},
    }
    body_template = '{"any":0,"any":#,"text":#,"bare":#,"outer":[{"any":#}]}'
    rows = [
        {"_id": name, "_source": body_template.replace("#", text)}
        for name, text in VALUES.items()
    ]
    documents = from_records(spark, rows, "_id string, _source string")
    fields = typed_tables.declared_fields({"properties": properties})
    values_by_id = {
        row["_id"]: {row.any, row.text, row.bare[0], row.outer[0].any}
        for row in typed_tables.to_table(documents, fields).collect()
    }
    assert [name for name, text in VALUES.items() if values_by_id[name] != {text}] == []

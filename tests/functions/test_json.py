"""Test JSON parsing in Python and the JVM. Inputs are synthetic, many intentionally malformed."""

import pytest
from pyspark.sql import functions as F

from reshelve.functions import json_text, variants
from tests.awkward_tables import INVALID_JSON_OBJECTS, VALID_JSON_OBJECTS


def test_python_and_jvm_parsers_accept_same_objects(spark):
    json_df = spark.createDataFrame(
        [(text,) for text in VALID_JSON_OBJECTS + INVALID_JSON_OBJECTS], "text string"
    )
    parsed_df = variants.with_parsed_json(json_df, "text", "value")
    for text, keys in parsed_df.select(
        "text", F.map_keys(variants.members("value"))
    ).collect():
        body = json_text.load_object(text)
        assert (body is not None) == (keys is not None) == (text in VALID_JSON_OBJECTS)
        assert sorted(keys or ()) == sorted(body or ())


@pytest.mark.parametrize(
    "text",
    [
        '{"a":[9007199254740993,354.0,0.1234567890123456789012,1E+400,null]}',
        '{"é":"🌴\\n\\"","half":"\\ud800"}',
    ],
)
def test_round_trip_preserves_values(text):
    assert json_text.dump(json_text.load_object(text)) == text


def test_merge():
    base = {"a": {"x": 1}, "l": [1, 2], "b": 1}
    patch = {"a": {"y": None}, "l": [3], "b": {}}
    assert json_text.merge(base, patch) == {"a": {"x": 1, "y": None}, "l": [3], "b": {}}
    assert json_text.merge(base, patch, lists_by_position=True)["l"] == [3, 2]
    assert base == {"a": {"x": 1}, "l": [1, 2], "b": 1}

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException

from reshelve import Store
from reshelve.errors import MissingCollectionError
from tests.helpers import collect_tuples


@pytest.mark.parametrize(
    "before, source, target, after",
    [
        (["v1"], "v1", "v2", ["v2"]),
        (["v1", "other"], "v1", "v2", ["other", "v2"]),
        (["v2"], "v1", "v2", ["v2"]),
        (["v1"], "v1", "v1", ["v1"]),
        ([], "v1", "v2", ["v2"]),
    ],
)
def test_alias_switch_updates_members(store, before, source, target, after):
    for name in ("v1", "v2", "other"):
        store.collection(name).create("_id string")
    alias = store.alias("readers")
    alias.update(add=before)
    alias.switch(source, target)
    assert alias.members() == after
    assert store.describe(target)["aliases"] == ["readers"]


def test_alias_switch_fails_when_target_is_missing(store):
    with pytest.raises(MissingCollectionError):
        store.alias("readers").switch("v1", "v2")


def test_alias_unions_members_with_different_schemas(spark, store):
    store.save("old", spark.createDataFrame([("1", "a")], "_id string, v string"))
    store.save("new", spark.createDataFrame([("1", 7)], "_id string, n int"))
    store.alias("all").update(add=["old", "new"])
    rows = collect_tuples(store.alias("all").read(), "member", "_id", "v", "n")
    assert rows == {("old", "1", "a", None), ("new", "1", None, 7)}


def test_routing_avoids_name_collisions_and_is_idempotent(spark, store):
    names = ["", "..", "a", "A", "a b+c", "a/b", "%41", "é:=*", "007"]
    documents = spark.createDataFrame(
        [("1", name, name) for name in names], "_id string, v string, to string"
    )
    for _ in range(2):
        assert store.route(documents, "to") == sorted(names) == store.collection_names()
    assert collect_tuples(store.read(names)) == {(name, "1", name) for name in names}


def test_routing_fails_on_null_destination(spark, store):
    with pytest.raises(SparkRuntimeException):
        store.route(spark.createDataFrame([("1", None)], "_id string, to string"), "to")
    assert store.collection_names() == []


@pytest.mark.parametrize("format", ["json", "orc", "parquet"])
def test_values_round_trip_in_every_format(spark, tmp_path, format):
    rows = [
        ("1", datetime(2024, 3, 10, 2, 30, 0, 1), (None,), [None, ""]),
        ("2", None, None, []),
    ]
    schema = (
        "_id string, at timestamp_ntz, meta struct<tag: string>, tags array<string>"
    )
    collection = Store(spark, str(tmp_path), format).save(
        "c", spark.createDataFrame(rows, schema)
    )
    assert sorted(collection.read().collect()) == rows


def test_long_names_support_routing_listing_and_aliasing(spark, store):
    names = ["я" * 200, "я" * 199 + "ю", "short"]
    documents = spark.createDataFrame(
        [("1", name) for name in names], "_id string, to string"
    )
    assert store.route(documents, "to") == store.collection_names() == sorted(names)
    store.alias(names[0]).update(add=names)
    assert store.alias_names() == [names[0]]
    assert sorted(store.alias(names[0]).read().collect()) == [
        (name, "1") for name in sorted(names)
    ]

import json

import pytest

from reshelve import Store
from reshelve.jobs.tables import read_table
from reshelve.plans import indices
from reshelve.plans.settings import Plan, run_plan
from tests.helpers import collect_tuples

NAMES = {
    "from_host": "here",
    "from_index": "old",
    "from_type": "memo",
    "to_index": "new",
    "to_type": "note",
}
MAPPINGS = json.dumps({"memo": {"properties": {"n": {"type": "long"}}}})


@pytest.fixture
def target(spark, store):
    source_rows = [
        ("memo", "1", '{"n":1,"a":{"y":2}}'),
        ("memo", "2", '{"n":2}'),
        ("other", "3", '{"n":2}'),
    ]
    store.save(
        "old",
        spark.createDataFrame(source_rows, indices.INDEX_SCHEMA),
        indices.INDEX_KEY,
        {"mappings": MAPPINGS},
    )
    target_df = spark.createDataFrame(
        [("note", "1", '{"a":{"x":1}}')], indices.INDEX_SCHEMA
    )
    return store.save("new", target_df, indices.INDEX_KEY)


@pytest.mark.parametrize(
    "fault, status",
    [
        ({"to_type": ""}, "invalid"),
        ({"bulk_action": "INDEX"}, "bad_action"),
        ({"to_index": "absent"}, "no_target"),
        ({"search_query": '{"fuzzy":{"n":1}}'}, "bad_query"),
    ],
)
def test_invalid_plan_writes_nothing(store, target, fault, status):
    version_before = target.version()
    assert run_plan(Plan(**NAMES | fault, alias_name="readers"), store).status == status
    assert target.version() == version_before and store.alias_names() == []


def test_schemaless_updates_are_deep_merged(store, target):
    run_plan(Plan(**NAMES, bulk_action="update"), store)
    assert collect_tuples(target.read()) == {("note", "1", '{"a":{"x":1,"y":2},"n":1}')}
    assert collect_tuples(target.rejects(), "_id", "_reason") == {("2", "missing")}


def test_plan_applies_query_mapping_patch_and_alias(store, target):
    store.alias("readers").update(add=["old"])
    plan_options = {
        "search_query": '{"term":{"n":2}}',
        "mapping_patch": '{"dynamic":false}',
        "alias_name": "readers",
    }
    assert run_plan(Plan(**NAMES, **plan_options), store).report.written == 1
    assert collect_tuples(target.read(), "_id") == {("1",), ("2",)}
    expected_mappings = {
        "note": {"properties": {"n": {"type": "long"}}, "dynamic": False}
    }
    assert json.loads(target.version().settings["mappings"]) == expected_mappings
    assert store.alias("readers").members() == ["new"]


def test_full_search_request_applies_sort_and_projection(spark, store):
    rows = [("1", 5, "a"), ("2", None, "b"), ("3", 9, "c")]
    store.save("old", spark.createDataFrame(rows, "_id string, n int, v string"))
    store.collection("new").create("_id string")
    request = json.dumps(
        {"sort": [{"n": {"order": "desc"}}], "_source": ["v"], "size": 50}
    )
    run_plan(Plan(**NAMES, search_query=request, page_no=0, page_size=2), store)
    assert collect_tuples(store.collection("new").read()) == {("3", "c"), ("1", "a")}


def test_schemaless_documents_sort_by_mapped_fields(store, target):
    run_plan(
        Plan(**NAMES, search_query='{"sort":{"n":"desc"}}', page_no=0, page_size=1),
        store,
    )
    assert collect_tuples(target.read(), "_source") == {
        ('{"a":{"x":1}}',),
        ('{"n":2}',),
    }


def test_copies_typed_documents_to_another_store(spark, store, tmp_path):
    store.save(
        "old",
        spark.createDataFrame(
            [("1", [("7",)])], "_id string, l array<struct<n: string>>"
        ),
    )
    store.alias("readers").update(add=["old"])
    target_store = Store(spark, str(tmp_path / "other"), "json")
    target_store.collection("new").create("_id string")
    patch = '{"properties":{"l":{"properties":{"n":{"type":"long"}}},"x":{"format":"none"}}}'
    run_plan(
        Plan(**NAMES, mapping_patch=patch, alias_name="readers"), store, target_store
    )
    assert target_store.alias("readers").read().collect() == [("new", "1", [(7,)])]
    assert store.alias("readers").members() == []


def test_create_targets_persists_targets_and_is_idempotent(spark, store, sample_dir):
    plans_df, catalog_df = (
        read_table(spark, sample_dir, name)
        for name in ("migration_plans", "index_catalog")
    )
    created_rows = (
        indices.create_targets(store, plans_df, catalog_df)
        .where("outcome = 'created'")
        .collect()
    )
    assert (
        store.collection_names() == sorted(row.to_index for row in created_rows) != []
    )
    for row in created_rows:
        assert store.describe(row.to_index)["settings"] == {
            name: row[name] for name in indices.DEFINITION_COLUMNS
        }
        assert store.collection(row.to_index).read().isEmpty()
    assert (
        indices.create_targets(store, plans_df, catalog_df)
        .where("outcome = 'created'")
        .isEmpty()
    )


def save_memos(spark, store, name, type_name, *bodies):
    rows = [(type_name, str(n), body) for n, body in enumerate(bodies)]
    return store.save(
        name, spark.createDataFrame(rows, indices.INDEX_SCHEMA), indices.INDEX_KEY
    )


def test_delete_plan_filters_on_unmapped_fields(spark, store):
    save_memos(spark, store, "old", "memo", '{"state":"ok"}', '{"state":"bad"}')
    target = save_memos(spark, store, "new", "note", "{}", "{}")
    delete_options = NAMES | {"bulk_action": "delete"}
    assert (
        run_plan(Plan(**delete_options, search_query='{"size":5}'), store).status
        == "bad_query"
    )
    query = '{"bool":{"must_not":{"term":{"state":"ok"}}}}'
    assert run_plan(Plan(**delete_options, search_query=query), store).status == "done"
    assert collect_tuples(target.read(), "_id") == {("0",)}


def test_applies_projection_and_split_callback_to_schemaless_documents(store, target):
    def split(body, doc_id):
        return [{"id": f"{doc_id}-{n}", **body} for n in range(2)]

    plan = Plan(**NAMES, search_query='{"query":{"term":{"n":1}},"_source":["a.y"]}')
    assert run_plan(plan, store, callback="split").status == "bad_callback"
    assert run_plan(plan, store, callback=split).report.written == 2
    assert ("1-1", '{"id":"1-1","a":{"y":2}}') in collect_tuples(
        target.read(), "_id", "_source"
    )


def test_schemaless_updates_to_same_id_are_all_applied(store, target):
    run_plan(
        Plan(**NAMES, bulk_action="update"),
        store,
        callback=lambda body, _: [{"id": 1, **body}],
    )
    (merged_row,) = target.read().collect()
    assert json.loads(merged_row["_source"]) == {"a": {"x": 1, "y": 2}, "id": 1, "n": 2}


@pytest.mark.parametrize(
    "declared, status",
    [("long", "bad_patch"), ("geo_shape", "bad_patch"), ("float", "done")],
)
def test_mapping_patch_is_applied_atomically_or_rejected(
    spark, store, declared, status
):
    documents = spark.createDataFrame([("1", "3.5")], "_id string, n string")
    store.save("old", documents)
    target = store.save("new", documents)
    patch = json.dumps({"properties": {"n": {"type": declared}}})
    assert run_plan(Plan(**NAMES, mapping_patch=patch), store).status == status
    assert target.read().dtypes[1] == ("n", declared if status == "done" else "string")

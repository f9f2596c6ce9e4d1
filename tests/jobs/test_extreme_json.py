"""Valid JSON beyond the limits of the JVM's parser, made up for the tests, beside ordinary rows."""

import json
from datetime import datetime

import pytest

from reshelve.functions import json_text
from reshelve.jobs import catalog, dumps, migrations, streams, traffic
from tests import awkward_tables
from tests.helpers import collect_tuples

LONG_STRING = "x" * 20_000_001
EXTREME_MEMBERS = {
    "deep": '"x":' + '{"a":[' * 15_000 + "]}" * 15_000,
    "long key": f'"{"k" * 50_001}":0',
    "long string": f'"remark":"{LONG_STRING}"',
    "long number": f'"x":{"9" * 5000}',
    "huge exponent": '"x":1e99999999999999999999',
    "ordinary": '"x":0',
}
BODIES = {
    name: f'{{"id":7,"tags":"t",{member}}}' for name, member in EXTREME_MEMBERS.items()
}
OVERSIZED_INTEGER = 10**39
COLLECTION = {"_index": "i", "_type": "review"}
TIMESTAMP = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def tables(sample_dir, tmp_path_factory):
    hits = [f'{{"_id":"{name}","_source":{body}}}' for name, body in BODIES.items()]
    page = {"scan_id": 1, "fetched_at": TIMESTAMP}
    plan_fields = {
        "from_index": "i",
        "to_index": "i",
        "from_type": "review",
        "to_type": "review",
    }
    large_numbers_json = (
        f'{{"tags":[{OVERSIZED_INTEGER},100000000000000000000.0,-9223372036854775809]}}'
    )
    rows = {
        "raw_docs": [
            *(
                {**COLLECTION, "_id": name, "_source": body}
                for name, body in BODIES.items()
            ),
            {
                "_index": "j",
                "_type": "memo",
                "_id": "wide",
                "_source": large_numbers_json,
            },
        ],
        "scroll_pages": [
            {**page, "response_id": n, "page_no": n}
            | {"response": f'{{"hits":{{"total":6,"hits":[{hit}]}}}}'}
            for n, hit in enumerate([*hits, ""])
        ],
        "bulk_requests": [
            COLLECTION
            | {"request_id": n, "sent_at": TIMESTAMP}
            | {
                "payload": f'{{"update":{{"_id":"{name}"}}}}\n{{"doc":{{"new":1,{member}}}}}\n'
            }
            for n, (name, member) in enumerate(EXTREME_MEMBERS.items())
        ],
        "bulk_changes": [
            {
                "seq": n,
                "received_at": TIMESTAMP,
                "bulk_action": "index",
                "_id": str(n),
                "title": title,
            }
            for n, title in enumerate([*"abcdefgh", LONG_STRING])
        ],
        "sale_docs": [{"_id": "1", "title": LONG_STRING}, {"_id": "2", "title": "a"}],
        "index_catalog": [{"index_name": "i"}],
        "migration_plans": [
            {"plan_id": 1, "from_host": "h", "bulk_action": "index", **plan_fields}
        ],
    }
    empty_tables = dict.fromkeys(awkward_tables.rows(), [])
    return awkward_tables.write(
        empty_tables | rows, sample_dir, tmp_path_factory.mktemp("extreme")
    )


@pytest.mark.parametrize("name", BODIES)
def test_extreme_json_round_trips_in_python(name):
    is_unchanged = json_text.dump(json_text.load_object(BODIES[name])) == BODIES[name]
    assert is_unchanged and json_text.load_object(BODIES[name][:-1]) is None


def test_scroll_responses_parse_without_errors(spark, tables):
    assert collect_tuples(traffic.load_scroll_pages(spark, tables), "_id", "id") == {
        (n, 7) for n in BODIES
    }
    audit_df = traffic.audit_scroll_scans(spark, tables)
    assert collect_tuples(audit_df, "bad_responses", "complete") == {(0, True)}
    assert collect_tuples(
        streams.stream_scroll_stalls(spark, tables), "n_bad", "n_hits"
    ) == {(0, 6)}


def test_bulk_requests_are_decoded_and_replayed(spark, tables):
    items_df = traffic.import_bulk_requests(spark, tables)
    assert collect_tuples(items_df, "_id", "bulk_action") == {
        (name, "update") for name in BODIES
    }
    replayed = (
        traffic.replay_bulk_requests(spark, tables).where("_index = 'i'").collect()
    )
    actual = {
        (row["_id"], row.n_keys, EXTREME_MEMBERS[row["_id"]] in row["_source"])
        for row in replayed
    }
    assert actual == {(name, 4, True) for name in BODIES}


def test_long_strings_round_trip_through_json_files(spark, tables):
    exported_df = traffic.export_bulk_files(spark, tables).selectExpr(
        "_id", "length(title)"
    )
    assert collect_tuples(exported_df) == {
        *((str(n), 1) for n in range(8)),
        ("8", len(LONG_STRING)),
    }
    restored_df = migrations.copy_across_stores(spark, tables).selectExpr(
        "length(title)"
    )
    assert collect_tuples(restored_df) == {(len(LONG_STRING),), (1,)}


def test_document_jobs_handle_extreme_json(spark, tables):
    typed_df = dumps.init_schema(spark, tables).selectExpr(
        "_id", "id", "length(remark)"
    )
    assert collect_tuples(typed_df) == {
        (n, 7, len(LONG_STRING) if n == "long string" else None) for n in BODIES
    }
    stamped_df = dumps.stamp_fields_in_place(spark, tables).where("_index = 'i'")
    assert collect_tuples(stamped_df, "far", "n_keys") == {
        (f"FAAAAAAR{name}", 5) for name in BODIES
    }
    cardinality_df = dumps.approx_field_cardinality(spark, tables)
    assert collect_tuples(cardinality_df, "field_name", "n_values") == {
        ("tags", 6),
        ("remark", 1),
    }
    assert collect_tuples(
        catalog.run_copy_plans(spark, tables), "rejected", "applied"
    ) == {(0, 6)}


def test_distinguishes_large_integers_from_decimals_without_changing_session_conf(
    spark, tables
):
    original_conf = spark.conf.getAll
    tags = collect_tuples(
        dumps.normalize_one_or_many(spark, tables), "_id", "tags", "n_dropped"
    )
    large_integers_row = (
        "wide",
        (json.dumps(OVERSIZED_INTEGER), "-9223372036854775809"),
        1,
    )
    assert tags == {large_integers_row, *((name, ("t",), 0) for name in BODIES)}
    assert spark.conf.getAll == original_conf

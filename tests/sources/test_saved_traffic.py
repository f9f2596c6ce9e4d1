"""Test bulk requests and scroll responses using synthetic, sometimes malformed, payloads."""

import json

from pyspark.sql.types import StructType

from reshelve.columns import DUMP_KEY
from reshelve.plans import feed_writes
from reshelve.sources import bulk, scroll
from tests.helpers import collect_tuples


def read_part_files(directory):
    return [
        file.read_text(encoding="utf-8") for file in sorted(directory.glob("part-*"))
    ]


def test_bulk_actions_are_serialized_as_ndjson(spark, tmp_path):
    changes = [
        (1, "index", "3", 30, "z"),
        (2, "update", "3", None, "é\n"),
        (3, "delete", "3", 1, ""),
    ]
    feed = spark.createDataFrame(
        changes * 2, "seq long, bulk_action string, _id string, a int, b string"
    )
    bulk.write_files(feed, str(tmp_path / "out"))
    assert "".join(read_part_files(tmp_path / "out")) == (
        '{"index":{"_id":"3"}}\n{"a":30,"b":"z"}\n'
        '{"update":{"_id":"3"}}\n{"doc":{"b":"é\\n"}}\n'
        '{"delete":{"_id":"3"}}\n'
    )


def test_hot_key_changes_are_split_across_bounded_files_in_order(spark, tmp_path):
    feed = spark.range(200).selectExpr(
        "199 - id AS seq",
        "'index' AS bulk_action",
        "'7' AS _id",
        r"""'{\n"n":' || (199 - id) || '}' AS _source""",
    )
    bulk.write_files(feed, str(tmp_path / "out"), changes_per_file=15)
    files = [text.splitlines() for text in read_part_files(tmp_path / "out")]
    assert max(map(len, files)) == 30
    assert [json.loads(body)["n"] for lines in files for body in lines[1::2]] == list(
        range(200)
    )


def test_replay_quarantines_every_failure_with_its_reason(spark, store):
    schema = "_index string, _type string, _id string, _source string"
    dump = store.save(
        "dump", spark.createDataFrame([("i", "t", "1", "{")], schema), DUMP_KEY
    )
    update = '{"update":{"_id":1}}\n{"doc":{"a":1}}'
    payloads = {
        "broken_line": '{"index":{"_id":1}}\n{"a"',
        "bad_header": '{"delete":{"_id":1}}\n{}',
        "missing_body": '{"index":{"_id":1}}',
        "missing_id": '{"index":{}}\n{}',
        "missing_doc": '{"update":{"_id":1}}\n{"a":1}',
        "unreadable_document": update,
        "exists": '{"create":{"_id":1}}\n{}',
        "missing": '{"delete":{"_id":2}}\n{"index":{"_id":1}}\n{"b":2}\n' + update,
    }
    requests = [(n, "i", "t", payload) for n, payload in enumerate(payloads.values())]
    feed_writes.replay_requests(
        dump,
        spark.createDataFrame(
            requests, "request_id long, _index string, _type string, payload string"
        ),
    )
    assert collect_tuples(dump.rejects(), "seq.request_id", "_reason") == set(
        enumerate(payloads)
    )
    assert collect_tuples(dump.read(), "_source", "last_request_id") == {
        ('{"b":2,"a":1}', 7)
    }


def test_rejected_hit_preserves_deeply_nested_raw_json(spark):
    nested_hit = '{"_source":' + '{"a":[' * 1500 + "]}" * 1500 + "}"
    response = '{"hits":{"hits":[{"_id":"1","_source":{}},' + nested_hit + "]}}"
    responses_df = spark.createDataFrame(
        [(1, response), (2, "{")], "response_id long, response string"
    )
    hits_df = scroll.read_hits(responses_df, StructType.fromDDL("a int"))
    expected = {(None, None), ("missing_id", nested_hit), ("bad_response", "{")}
    assert collect_tuples(hits_df, "_reason", "_raw") == expected


def test_invalid_hit_does_not_reject_other_hits_in_response(spark):
    hits = [
        {"_id": "3", "_source": {"a": 30}},
        {"_source": {}},
        {"_id": "4"},
        {"_id": "3", "_source": {"a": "x"}},
    ]
    pages = [(1, json.dumps({"hits": {"hits": hits}})), (2, '{"error":"expired"}')] * 2
    responses_df = spark.createDataFrame(pages, "response_id long, response string")
    hits_df = scroll.read_hits(responses_df, StructType.fromDDL("a int"))
    assert collect_tuples(
        scroll.get_latest_hits(hits_df), "response_id", "_id", "a", "_reason"
    ) == {
        (1, "3", 30, None),
        (1, None, None, "missing_id"),
        (1, "4", None, "missing_source"),
        (1, "3", None, "wrong_type:a"),
        (2, None, None, "bad_response"),
    }
    schemaless_df = scroll.get_latest_hits(scroll.read_schemaless_hits(responses_df))
    assert collect_tuples(schemaless_df, "_id", "_source", "_reason") == {
        ("3", '{"a":"x"}', None),
        (None, None, "missing_id"),
        ("4", None, "missing_source"),
        (None, None, "bad_response"),
    }

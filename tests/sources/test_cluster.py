"""The connector against scripted answers, all made up for the tests. No network is used."""

import io
import json
import urllib.error
import urllib.request

import pytest

from reshelve.errors import ClusterError, MissingCollectionError
from reshelve.operators.callbacks import flat_map_documents
from reshelve.plans.transfer import transfer
from reshelve.sources.cluster import HttpTransport, SearchIndex
from tests.helpers import collect_tuples

OK = (200, "{}")
BUSY = (429, "{}")
GONE = (404, "{}")


def make_stub_index(*responses, name="sale", log=None):
    """Return an index that replays responses in order. Each Spark task advances its own copy."""
    remaining = list(responses)

    def transport(method, path, body):
        if log is not None:
            log.append((method, path, body))
        response = remaining.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return SearchIndex(transport, name, attempts=3, first_pause_seconds=0)


def page(*ids, total=3):
    hits = [{"_id": str(n), "_source": {"n": n}} for n in ids]
    return (
        200,
        json.dumps(
            {"_scroll_id": "cursor", "hits": {"total": {"value": total}, "hits": hits}}
        ),
    )


def items(*statuses, action="index"):
    return 200, json.dumps(
        {"items": [{action: {"status": status}} for status in statuses]}
    )


def test_transfer_recovers_from_scroll_expiry_lost_pages_and_throttling(store):
    expired_scroll = [page(1, 2), GONE]
    incomplete_scroll = [page(1, 2), ConnectionResetError(), page(), OK]
    source = make_stub_index(
        *expired_scroll, *incomplete_scroll, BUSY, page(1, 2), page(3), page(), OK
    )
    target = make_stub_index(OK, BUSY, items(201, 429, 400), items(200))
    receipt = transfer(source, target, store, "n int", connections=1)
    assert collect_tuples(store.collection("snapshot").read()) == {
        ("1", 1),
        ("2", 2),
        ("3", 3),
    }
    assert collect_tuples(receipt.read(), "_id", "http_status") == {
        ("1", 201),
        ("2", 200),
    }
    assert collect_tuples(receipt.rejects(), "_id", "http_status") == {("3", 400)}

    final_version = receipt.version()
    assert (
        transfer(make_stub_index(), make_stub_index(OK), store, "n int").version()
        == final_version
    )


def test_schemaless_transfer_sends_full_document_bodies(store):
    source = make_stub_index(page(1, total=1), page(total=1), OK)
    transfer(source, make_stub_index(OK, items(201)), store, connections=1)
    assert collect_tuples(store.collection("outbox").read()) == {("1", '{"n":1}')}


def test_incomplete_scan_fails_after_max_attempts(spark):
    with pytest.raises(Exception, match="no complete scan"):
        make_stub_index(*[page(1), GONE] * 3).scan(spark, slices=1)


def test_transfer_fails_when_target_is_missing(store):
    with pytest.raises(MissingCollectionError):
        transfer(make_stub_index(), make_stub_index(GONE), store, "n int")


def test_mapping_patch_is_merged_into_source_mapping(store):
    log = []
    metadata_response = 200, json.dumps(
        {"sale": {"mappings": {"properties": {"n": {"type": "long"}}}}}
    )
    source = make_stub_index(metadata_response, page(total=0), OK)
    target = make_stub_index(OK, OK, log=log)
    transfer(
        source, target, store, "n int", mapping_patch={"dynamic": False}, connections=1
    )
    assert json.loads(log[1][2]) == {
        "properties": {"n": {"type": "long"}},
        "dynamic": False,
    }


def test_create_index():
    log = []
    metadata = {
        "aliases": {"a": {}},
        "settings": {"index": {"uuid": "x", "number_of_shards": 2}},
    }
    assert make_stub_index(GONE, OK, log=log).create(metadata) is True
    assert json.loads(log[1][2]) == {
        "mappings": {},
        "settings": {"index": {"number_of_shards": 2}},
    }
    assert make_stub_index(OK).create({}) is False
    with pytest.raises(ClusterError):
        make_stub_index(BUSY, BUSY, BUSY).create({})


@pytest.mark.parametrize(
    "target, actions", [("v2", ["add", "remove"]), ("v1", ["add"])]
)
def test_alias_switch_uses_single_request(target, actions):
    log = []
    source = make_stub_index(
        (200, '{"v1":{"aliases":{"readers":{}}}}'), OK, name="v1", log=log
    )
    SearchIndex(source.transport, target).take_alias("readers", source)
    assert [
        next(iter(action)) for action in json.loads(log[-1][2])["actions"]
    ] == actions


def test_transport_returns_http_errors_as_responses(monkeypatch):
    def urlopen(request, timeout):
        assert (request.full_url, request.data) == (
            "http://search.invalid/i/_bulk",
            "é\n".encode(),
        )
        assert request.get_header("Content-type") == "application/x-ndjson"
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", None, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert HttpTransport("http://search.invalid/")("POST", "/i/_bulk", "é\n") == (
        429,
        "later",
    )


@pytest.mark.parametrize(
    "action, sent",
    [("index", {"f2": 2}), ("create", {"f1": 1}), ("update", {"f1": 1, "f2": 2})],
)
def test_transfer_resolves_duplicate_ids_by_bulk_action(store, action, sent):
    def assign_same_id(documents):
        return flat_map_documents(
            documents, lambda body, key: [{"id": 9, f"f{key}": body["n"]}]
        )

    source = make_stub_index(page(1, 2, total=2), page(total=2), OK)
    target = make_stub_index(OK, items(200, action=action))
    transfer(
        source, target, store, transform=assign_same_id, action=action, connections=1
    )
    (change,) = store.collection("outbox").read().collect()
    assert json.loads(change["_source"]) == {"id": 9, **sent}


@pytest.mark.parametrize("query", [{"term": {"n": 1}}, {"query": {"term": {"n": 1}}}])
def test_scan_wraps_query_exactly_once(spark, query):
    empty_page = json.loads(page(total=0)[1])
    echo_index = SearchIndex(
        lambda method, path, body: (200, json.dumps(empty_page | {"echo": body})), "i"
    )
    request_body = json.loads(echo_index.scan(spark, 1, query).first().response)["echo"]
    assert json.loads(request_body)["query"] == {"term": {"n": 1}}

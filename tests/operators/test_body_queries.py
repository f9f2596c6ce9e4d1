import json

import pytest

from reshelve.errors import UnsupportedQueryError
from reshelve.operators import body_queries
from tests.helpers import collect_tuples

BODIES = {
    "a": '{"n":1,"t":[["Île-de x"]],"l":[{"p":1,"q":2},[{"p":2,"q":1}],7],"on":false}',
    "b": '{"n":"1","N":1,"t":"île","l":{"p":1,"q":1},"on":0}',
    "c": '{"n":true,"n":2.5,"l.p":1,"t":null}',
    "d": "not JSON",
}
BOTH_TERMS_QUERY = {"bool": {"must": [{"term": {"l.p": 1}}, {"term": {"l.q": 1}}]}}
QUERY_CASES = [
    ({"term": {"n": 1}}, "a"),
    ({"term": {"n": "1"}}, "b"),
    ({"term": {"on": False}}, "a"),
    ({"term": {"_id": "c"}}, "c"),
    ({"range": {"n": {"gt": 1, "lte": 2.5}}}, "c"),
    ({"range": {"l.p": {"gte": 2}}}, "a"),
    ({"match": {"t": "ÎLE!"}}, "ab"),
    ({"bool": {"must_not": {"term": {"l.p": 1}}}}, "cd"),
    (BOTH_TERMS_QUERY, "ab"),
    ({"nested": {"path": "l", "query": BOTH_TERMS_QUERY}}, "b"),
]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(
        list(BODIES.items()), "_id string, _source string"
    ).coalesce(1)


def test_clauses_traverse_arrays_and_respect_json_types(documents):
    matches_df = documents.select(
        *(body_queries.to_request(query).where for query, _ in QUERY_CASES)
    )
    matches_by_query = zip(*matches_df.collect())
    actual = [
        "".join(doc_id for doc_id, is_match in zip(BODIES, column) if is_match)
        for column in matches_by_query
    ]
    assert actual == [expected_ids for _, expected_ids in QUERY_CASES]


def test_select_fields_preserves_nesting_and_prunes_unmatched_branches(documents):
    projected_df = body_queries.select_fields(
        documents, ["l.p", "l.p.x", "absent"], ["_id"]
    )
    assert collect_tuples(projected_df) == {
        ("a", '{"l":[{"p":1},[{"p":2}]]}', False, None),
        ("b", '{"l":{"p":1}}', False, None),
        ("c", "{}", True, None),
        ("d", "not JSON", False, "unreadable"),
    }


@pytest.mark.parametrize(
    "query", ["{", json.dumps({"query": {"bool": {"must": {"fuzzy": {}}}}})]
)
def test_rejects_malformed_and_unsupported_queries(spark, query):
    with pytest.raises(UnsupportedQueryError):
        body_queries.to_request(query)

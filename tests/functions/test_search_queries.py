import pytest

from reshelve.errors import UnsupportedQueryError
from reshelve.functions.search_queries import to_condition

PUBLISHED = {"match": {"bus.active": "published"}}


@pytest.fixture
def sales(spark):
    rows = [
        ("mixed", 7, [("Published",), ("draft",)]),
        ("draft", 8, [(None,)]),
        ("bare", None, [None]),
    ]
    return spark.createDataFrame(
        rows, "_id string, n bigint, bus array<struct<active: string>>"
    )


@pytest.mark.parametrize(
    "query, selected",
    [
        (
            {"nested": {"path": "bus", "query": {"bool": {"must_not": PUBLISHED}}}},
            {"mixed", "draft"},
        ),
        (
            {"bool": {"must_not": {"nested": {"path": "bus", "query": PUBLISHED}}}},
            {"draft", "bare"},
        ),
        (PUBLISHED, set()),
        ({"term": {"n": "7"}}, set()),
        ({"term": {"_id": 7}}, set()),
        ({"bool": {"must_not": {"range": {"n": {"gt": 7.5}}}}}, {"mixed", "bare"}),
        ('{"query": {"term": {"n": 7}}}', {"mixed"}),
    ],
)
def test_query_selects_matching_documents(sales, query, selected):
    assert {
        row[0] for row in sales.where(to_condition(query, sales.schema)).collect()
    } == selected


@pytest.mark.parametrize(
    "query",
    [
        {"term": {"n": 7, "_id": "x"}},
        {"term": {"n": None}},
        {"range": {"n": {"from": 1}}},
        {"bool": {"minimum_should_match": 2}},
        {"match": {"_id": {"query": "x", "operator": "and"}}},
        {"nested": {"path": "bus"}},
        {"query": {}, "post_filter": {"term": {"n": 7}}},
        {"sort": "_score"},
        {"_source": ["bus.*"]},
    ],
)
def test_unsupported_query_raises(sales, query):
    with pytest.raises(UnsupportedQueryError):
        to_condition(query, sales.schema)

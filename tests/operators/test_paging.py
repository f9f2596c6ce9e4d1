import pytest
from pyspark.sql import functions as F

from reshelve.operators import paging
from reshelve.operators.paging import Page, take_page


def test_ids_sort_lexicographically(spark):
    documents = spark.createDataFrame([("1",), ("2",), ("3",), ("10",)], "_id string")
    pages = [
        [row[0] for row in take_page(documents, Page(n, 2)).collect()] for n in range(3)
    ]
    assert pages == [["1", "10"], ["2", "3"], []]


@pytest.mark.parametrize("number", [0, 7, 99])
def test_deep_pagination_matches_top_k_pagination(
    spark, as_at_scale, monkeypatch, number
):
    documents = spark.range(1000).selectExpr(
        "nullif(id % 9, 0) AS n", "string(id) AS _id"
    )
    page = Page(number, 130, sort=[F.desc_nulls_last("n")])
    top_k_page_df = take_page(documents, page, rank="place")
    monkeypatch.setattr(paging, "MAX_TOP_K", 0)
    deep_page_df = take_page(documents, page, rank="place")
    assert deep_page_df.dtypes == top_k_page_df.dtypes
    assert sorted(deep_page_df.collect()) == top_k_page_df.collect()


@pytest.mark.parametrize("number, size", [(-1, 10), (0, 0)])
def test_rejects_invalid_page_number_or_size(number, size):
    with pytest.raises(ValueError):
        Page(number, size)

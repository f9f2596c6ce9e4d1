import pytest

from reshelve.operators import compare, profiling, regression, tagging
from tests.helpers import collect_tuples


def test_least_squares_recovers_exact_coefficients(spark):
    features_df = spark.range(50).selectExpr("id AS a", "1000000000 * id + id % 2 AS b")
    model = regression.fit_least_squares(
        features_df.selectExpr("*", "7 - 3 * a + 2 * b AS y"), ["a", "b"], "y"
    )
    assert model == regression.LinearModel(7.0, {"a": -3.0, "b": 2.0})


@pytest.mark.parametrize(
    "count, b", [(0, "id * id"), (2, "id * id"), (50, "3 * id + 1"), (50, "4")]
)
def test_least_squares_returns_none_without_unique_solution(spark, count, b):
    train_df = spark.range(count).selectExpr("id AS a", f"{b} AS b", "id % 3 AS y")
    assert regression.fit_least_squares(train_df, ["a", "b"], "y") is None


def test_tagging_falls_back_to_most_frequent_label(spark):
    train_rows = (
        [("snow lodge", "ski")] * 8 + [("sand", "beach")] * 9 + [("snow", None)]
    )
    train_df = spark.createDataFrame(train_rows, "title string, tag string")
    test_df = spark.createDataFrame(
        [("1", "SNOW!"), ("2", "unheard of"), ("3", None)], "_id string, title string"
    )

    def fit_and_predict(labeled_df):
        model = tagging.fit_word_weights(labeled_df, "title", "tag")
        return dict(tagging.predict_labels(test_df, "title", model, "tag").collect())

    assert fit_and_predict(train_df) == {"1": "ski", "2": "beach", "3": "beach"}
    assert fit_and_predict(train_df.limit(0)) == {"1": None, "2": None, "3": None}


def test_cardinality_estimates_stay_accurate_beyond_sketch_size(spark):
    documents = spark.range(60_000).selectExpr(
        "'c' AS name",
        "to_json(named_struct('many', string(id), 'blank', '')) AS _source",
    )
    estimates = dict(
        collect_tuples(
            profiling.text_field_cardinality(documents, ["name"]),
            "field_name",
            "approx_distinct",
        )
    )
    assert estimates == {"many": pytest.approx(60_000, rel=0.05), "blank": 1}


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 = 1 THEN -2 ELSE id END AS v"
    )
    result_df = profiling.heavy_hitters(
        spark.range(50_000).selectExpr(value_expr), "v", 0.01
    )
    assert result_df.collect() == [(-1, 500, 50_000)]


def test_checksums_distinguish_nested_null_and_empty_values(spark):
    bodies = [
        (None, None),
        ((None, None), None),
        (("a", None), None),
        ((None, "a"), None),
        (None, []),
        (None, [None]),
    ]
    schema = "g int, s struct<x: string, y: string>, l array<string>"
    digests = {
        compare.group_checksums(spark.createDataFrame([(0, *body)], schema), ["g"])
        .first()
        .digest
        for body in bodies
    }
    assert len(digests) == len(bodies)


def test_checksums_match_ignores_order_but_not_content(spark):
    df = spark.range(100)
    assert compare.checksums_match(
        df, df.repartition(3).selectExpr("int(NULL) AS x", "id")
    )
    assert compare.checksums_match(df.limit(0), df.limit(0))
    assert not compare.checksums_match(df, spark.range(1, 101))
    assert not compare.checksums_match(df, df.limit(0))

import pytest
from pyspark.sql import functions as F

from reshelve.llm.sieve import join_one_per_key, split_by_bloom_filter, anti_join_keys
from reshelve.session import MaterializedTable
from tests.helpers import get_shuffled_columns

parametrize_join_strategy = pytest.mark.parametrize(
    "max_broadcast_bytes", [None, 0], ids=["broadcast", "sifted"]
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "id")
    assert candidates_df.where("id % 10 = 0").count() == 10_000
    assert candidates_df.count() < 10_300
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert (
        get_shuffled_columns(candidates_df) == get_shuffled_columns(unmatched_df) == []
    )


def test_saturated_bloom_filter_only_adds_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(4000), spark.range(2000), "id", max_blocks=1
    )
    assert (candidates_df.count(), unmatched_df.count()) == (4000, 0)


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(5), spark.range(0), "id"
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)


@parametrize_join_strategy
def test_anti_join_preserves_unmatched_rows(spark, as_at_scale, max_broadcast_bytes):
    unmatched_rows = [("a", None), ("b", 2), ("b", 2)]
    df = spark.createDataFrame(
        [*unmatched_rows, ("c", 1), ("d", 1), ("e", 3)], "text string, key long"
    )
    keys = MaterializedTable(
        spark.createDataFrame([(1,), (3,)], "key long"), "keys", max_broadcast_bytes
    )
    assert sorted(anti_join_keys(df, keys, "key").collect()) == unmatched_rows


@parametrize_join_strategy
def test_join_one_per_key_shuffles_rows_once(spark, as_at_scale, max_broadcast_bytes):
    df = spark.range(3000).select(
        (F.col("id") % 3).alias("key"), F.hex("id").alias("text")
    )
    keys_df = spark.createDataFrame(
        [(0, "a"), (2, "b"), (7, "c")], "key long, name string"
    )
    joined_df = join_one_per_key(
        df, MaterializedTable(keys_df, "keys", max_broadcast_bytes), "key"
    )
    assert (
        len(
            [
                columns
                for columns in get_shuffled_columns(joined_df)
                if "first" in columns
            ]
        )
        == 1
    )
    actual = sorted(
        (row.key, row.name, int(row.text, 16) % 3) for row in joined_df.collect()
    )
    assert actual == [(0, "a", 0), (2, "b", 2)]

"""Data skew tests: one hot key holds half of all rows, but partitions must stay roughly balanced."""

import pytest
from pyspark.sql import functions as F

from reshelve.errors import DuplicateKeyError
from reshelve.operators.lookup import KeySet, Lookup
from reshelve.operators.running import OrderedGroups, number_rows
from reshelve.operators.skew import salted_join
from tests.helpers import (
    assert_same_rows,
    max_partition_size,
    get_query_plan,
    get_shuffled_columns,
)

pytestmark = pytest.mark.usefixtures("as_at_scale")
NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 7 > 0 THEN string(id % 501) END"
    )
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"{key_expr} AS key", "md5(string(id)) AS _id"
    )


def max_partition_fraction(df):
    return max_partition_size(df) / NUM_ROWS


def test_running_aggregates_match_window_functions(rows):
    result_df = (
        OrderedGroups.of(rows, ["key"], ["_id"])
        .max_before("peak", F.expr("if(id % 997 = 0, id, NULL)"))
        .sum_before("total", F.col("peak"))
        .rows()
    )
    window_clause = "OVER (PARTITION BY key ORDER BY _id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_max_df = rows.selectExpr(
        "*", f"max(if(id % 997 = 0, id, NULL)) {window_clause} AS peak"
    )
    expected_df = running_max_df.selectExpr(
        "*", f"zeroifnull(sum(peak) {window_clause})"
    )
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert (
        max_partition_fraction(result_df) < 0.45 < max_partition_fraction(expected_df)
    )


@pytest.mark.parametrize("count", [0, 1, 16, 17, 3000])
def test_number_rows_without_partition_keys(spark, count):
    numbered_df = number_rows(spark.range(count), [], ["id"], "n")
    assert sorted(numbered_df.collect()) == [(n, n) for n in range(count)]


def test_salted_join_matches_left_join(rows):
    counts_df = rows.groupBy("key").count()
    result_df = salted_join(rows, counts_df, ["key"], ["id"])
    expected_df = rows.join(counts_df, "key", "left").select(result_df.columns)
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert (
        max_partition_fraction(result_df) < 0.45 < max_partition_fraction(expected_df)
    )


def test_lookup_is_broadcast_only_below_size_threshold(rows):
    counts_df = rows.groupBy("key").count()
    broadcast_df = Lookup(counts_df, ["key"]).attach(rows, "group")
    shuffled_df = Lookup(counts_df, ["key"], max_broadcast_bytes=100).attach(
        rows, "group"
    )
    assert "BroadcastExchange" in get_query_plan(broadcast_df)
    assert "BroadcastExchange" not in get_query_plan(shuffled_df)
    assert_same_rows(shuffled_df.collect(), broadcast_df.collect())
    assert max_partition_fraction(shuffled_df) < 0.45


def test_lookup_rejects_duplicate_keys(rows):
    with pytest.raises(DuplicateKeyError, match="busy"):
        Lookup(rows, ["key"])


def test_key_set_is_broadcast_only_below_size_threshold(rows):
    expected_df = rows.where("key IN ('busy', '5')")
    broadcast_df = KeySet(expected_df.select("key")).pick(rows, ["id"])
    shuffled_df = KeySet(expected_df.select("key"), max_broadcast_bytes=0).pick(
        rows, ["id"]
    )
    assert get_shuffled_columns(broadcast_df) == []
    assert "BroadcastExchange" not in get_query_plan(shuffled_df)
    assert_same_rows(broadcast_df.collect(), expected_df.collect())
    assert_same_rows(shuffled_df.collect(), expected_df.collect())

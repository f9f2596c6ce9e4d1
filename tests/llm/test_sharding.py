from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from reshelve.llm.queries import N_SHARDS, shard_documents
from reshelve.llm.sharding import ShardTable, get_offset_and_skip
from tests.helpers import get_query_plan, table
from tests.llm.corpus import make_df, sha256, with_conflicting_columns


def test_fill_assigns_preferred_free_slots_round_robin():
    preferences = {
        shard: [(offset + i * skip) % 101 for i in range(101)]
        for shard in range(7)
        for offset, skip in [get_offset_and_skip(shard, 101)]
    }
    owners = {}
    for shard, _ in zip(cycle(preferences), range(101)):
        owners[next(slot for slot in preferences[shard] if slot not in owners)] = shard
    assert ShardTable.fill(range(7), 101).owners.tolist() == [
        owners[slot] for slot in range(101)
    ]


def test_slots_are_distributed_evenly_or_by_weight():
    assert np.ptp(np.bincount(ShardTable.fill(range(100)).owners)) <= 1
    assert np.bincount(ShardTable.fill({0: 1, 1: 3}, 1009).owners).tolist() == [
        252,
        757,
    ]


def test_adding_a_shard_causes_near_minimal_reassignment(spark):
    before = ShardTable.fill(range(20))
    after = ShardTable.fill(range(21))
    moved_rows = before.moves(spark.range(21_000).toDF("doc_id"), after).collect()
    new_shard_count = sum(row.shard == 20 for row in moved_rows)
    assert 900 < new_shard_count < 1100 and len(moved_rows) < 1.2 * new_shard_count


@pytest.mark.parametrize(
    ("shards", "n_slots"), [([], 7), ([1], 8), (range(9), 7), ({1: 0}, 7)]
)
def test_fill_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, n_slots)


def test_assign_uses_broadcast_join_and_preserves_edge_case_rows(spark, as_at_scale):
    shard_table = ShardTable.fill(range(5), 53)
    rows = [
        (None, None),
        (None, ""),
        (1, "long " * 100_000),
        (1, "long " * 100_000),
        (-2, "a"),
    ]
    assigned_df = shard_table.assign(
        with_conflicting_columns(make_df(spark, rows), "shard", "slot")
    )
    assert "BroadcastHashJoin" in get_query_plan(
        assigned_df
    ) and "hashpartitioning" not in get_query_plan(assigned_df)
    actual = assigned_df.collect()
    assert sorted((row[:2] for row in actual), key=str) == sorted(rows, key=str)
    assert all(
        row.shard == shard_table.owners[row.slot] and row["a.b"] == "mine"
        for row in actual
    )
    string_key_df = shard_table.assign(
        make_df(spark, rows), F.col("doc_id").cast("string")
    )
    assert {(row.doc_id, row.slot) for row in actual} == set(
        string_key_df["doc_id", "slot"].collect()
    )


def test_shard_with_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, NULL, id) AS doc_id", "sha2(string(id), 256) AS text"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        written_df = ShardTable.fill(range(4), 101).write(
            docs, str(tmp_path / "shards")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert written_df.count() == 30_000
    assert (
        written_df.where("doc_id IS NULL")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 2
    )


def test_write_handles_empty_input(spark, tmp_path):
    assert (
        ShardTable.fill([0], 7)
        .write(make_df(spark, []), str(tmp_path / "none"))
        .collect()
        == []
    )


def test_shard_documents_assigns_each_document_to_one_shard(spark, sample_dir):
    rows = shard_documents(spark, sample_dir).collect()
    expected = [
        (doc["doc_id"], sha256(doc["text"])) for doc in table(sample_dir, "documents")
    ]
    assert sorted((row.doc_id, row.text_sha256) for row in rows) == sorted(expected)
    assert len({row.shard for row in rows}) > 0.9 * N_SHARDS

import json

from reshelve.operators import replay


def test_paths_under_overwritten_parent_are_pruned(spark):
    bodies = [{"a": {"b": {f"k{n}": n}}} for n in range(500)]
    bodies += [{"a": {"b": 0, "c": 1}}, {"a": {"b": {"last": 2}}}]
    updates_df = spark.createDataFrame(
        [("1", seq, json.dumps(body)) for seq, body in enumerate(bodies)],
        "_id string, seq long, _source string",
    )
    wrapped_df = updates_df.selectExpr(
        "_id", "seq", """'{"doc":' || _source || '}' AS _source"""
    )
    assert (
        len(replay._get_last_assignments(wrapped_df, ["_id"]).first()["_assignments"])
        == 3
    )
    merged_json = replay.merge_updates_by_key(updates_df, ["_id"]).first()["_source"]
    assert json.loads(merged_json) == {"a": {"b": {"last": 2}, "c": 1}}

import json

import pytest

from reshelve import Store, cli
from tests.helpers import table


@pytest.fixture
def reshelve(spark, monkeypatch, capsys):
    """Run a CLI command with the test SparkSession and return its exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: (cli.main([*map(str, args)]), capsys.readouterr().out)


def test_lists_and_runs_jobs(reshelve, awkward_dir, tmp_path):
    assert "split_sales_by_unit" in reshelve("jobs")[1]
    output = tmp_path / "counts.parquet"
    assert reshelve("run", "migration_counts", awkward_dir, "--output", output)[0] == 0
    assert table(tmp_path, "counts")[0]["matched"] == len(
        table(awkward_dir, "sale_docs")
    )


def test_migration_end_to_end(reshelve, spark, awkward_dir, tmp_path):
    root = tmp_path / "store"
    plan_file = tmp_path / "plan.json"
    plan = {
        "from_host": str(root),
        "from_index": "sale",
        "from_type": "details",
        "to_index": "sale_v2",
        "to_type": "details",
        "bulk_action": "delete",
        "search_query": {"term": {"meta.tag": "ski"}},
    }
    plan_file.write_text(json.dumps(plan))
    reshelve("attach", root, "sale", f"{awkward_dir}/sale_docs.parquet")
    assert reshelve("migrate", plan_file) == (
        1,
        '{"status": "no_target", "report": null}\n',
    )

    reshelve("rebuild", root, "sale", "sale_v2")
    assert reshelve("migrate", plan_file)[0] == 0
    assert "missing" not in reshelve("rejects", root, "sale_v2")[1]
    reshelve("migrate", plan_file)
    assert "missing" in reshelve("rejects", root, "sale_v2")[1]
    reshelve("compact", root, "sale_v2")
    reshelve("switch-alias", root, "readers", "sale", "sale_v2")
    assert json.loads(reshelve("describe", root, "sale_v2")[1])["aliases"] == [
        "readers"
    ]
    tags = {
        row.tag
        for row in Store(spark, str(root))
        .alias("readers")
        .read()
        .select("meta.tag")
        .collect()
    }
    assert tags == {"beach", "Ski", None}


def test_migration_loads_callback_from_file(reshelve, spark, store, tmp_path):
    store.save("old", spark.createDataFrame([("1", 2), ("2", 0)], "_id string, n int"))
    store.collection("new").create("_id string")
    plan = {"from_index": "old", "to_index": "new", "from_type": "t", "to_type": "t"}
    (tmp_path / "plan.json").write_text(
        json.dumps(plan | {"from_host": store.root.path})
    )
    (tmp_path / "steps.py").write_text(
        "def count(body, doc_id):\n    return [{'id': 10 + n} for n in range(body['n'])]\n"
    )
    command = "migrate", tmp_path / "plan.json", "--schema", "id int", "--callback"
    assert "bad_callback" in reshelve(*command, f"{tmp_path}/steps.py:absent")[1]
    assert reshelve(*command, f"{tmp_path}/steps.py:count")[0] == 0
    assert sorted(store.collection("new").read().collect()) == [("10", 10), ("11", 11)]

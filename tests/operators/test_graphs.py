from collections import defaultdict

import pytest

from reshelve.operators import graphs
from tests.helpers import max_partition_size, collect_tuples


def test_resolves_long_chains_merging_chains_and_cycles(spark):
    chain_edges = [(n, n + 1) for n in range(3000)]
    extra_edges = [(-1, 2990), (-2, -2), (-3, -2), (-4, -5), (-5, -4), (-6, -5)]
    result_df = graphs.resolve_chains(
        spark.createDataFrame(chain_edges + extra_edges, "start long, end long")
    )
    expected_resolved = {
        (-1, 3000, 11),
        (-2, -2, 0),
        (-3, -2, 1),
        *((n, 3000, 3000 - n) for n in range(3000)),
    }
    assert collect_tuples(result_df) == expected_resolved | {
        (n, None, None) for n in (-4, -5, -6)
    }


def test_connected_components_of_long_path_and_large_star(spark):
    path_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, n) for n in range(1001, 3000)]
    edges_df = spark.createDataFrame(
        [*path_edges, *star_edges, (-1, -2), (-2, -1), (-9, -9)], "a long, b long"
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(graphs.connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    assert list(nodes_by_component.values()) == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 3000)),
    ]


@pytest.fixture
def hub(spark, monkeypatch):
    """Return edges where half point to one node, with Spark's skew thresholds lowered to fit the data."""
    monkeypatch.setattr("reshelve.session.MAX_BROADCAST_BYTES", 0)
    config_keys = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    session = spark.newSession()
    for key in config_keys:
        session.conf.set(f"spark.sql.adaptive.{key}", "8k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(1, 40_001, 1, 16).selectExpr(
        "id", "if(id % 2 = 0, 10000000, -id)"
    )


def test_resolve_chains_avoids_partition_skew_on_hub_node(hub, monkeypatch):
    original_materialize = graphs.materialize_measured
    max_partition_sizes = []

    def materialize_spy(df, *args, **kwargs):
        max_partition_sizes.append(max_partition_size(df))
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)
    assert (
        graphs.resolve_chains(hub.toDF("start", "end")).where("hops = 1").count()
        == 40_000
    )
    assert max(max_partition_sizes) < 0.2 * 40_000


def test_connected_components_avoids_partition_skew_on_hub_node(hub, monkeypatch):
    original_relabel = graphs.relabelled
    max_partition_sizes = []

    def relabel_spy(edges_df, labels):
        max_partition_sizes.append(
            max_partition_size(original_relabel(edges_df, labels))
        )
        return original_relabel(edges_df, labels)

    monkeypatch.setattr(graphs, "relabelled", relabel_spy)
    components_df = graphs.connected_components(hub.toDF("a", "b"))
    assert components_df.select("component").distinct().count() == 20_001
    assert max(max_partition_sizes) < 0.2 * 40_000

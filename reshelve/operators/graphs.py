"""Iterative graph algorithms over linked ids: chain resolution and connected components.

Both algorithms take a logarithmic number of iterations and materialize each one to shared
storage. Their joins are between plain scans, so adaptive query execution can split the skewed
partition of an id with a very high in-degree.
"""

from functools import reduce
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.session import MaterializedTable, materialize, materialize_measured

JUMPS_PER_PASS = 3


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each `start` to its terminal id using pointer jumping.

    `links` has one (`start`, `end`) row per `start`. An id is terminal if it has no outgoing link
    or links to itself. Returns `start`, the terminal id `end` and the number of `hops` to reach
    it. `end` and `hops` are null if the chain leads into a cycle.
    """
    unresolved = materialize(
        links.selectExpr(
            "start", "end", "bigint(start != end) AS hops", "false AS arrived"
        ),
        "chains",
    )
    resolved = []
    while True:
        # Each jump extends a path by the entire path computed so far for its current end.
        pointers = reduce(DataFrame.union, resolved, unresolved).toDF(
            "end", "_end", "_hops", "_arrived"
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved = unresolved.join(pointers, "end", "left").selectExpr(
                "start",
                "coalesce(_end, end) AS end",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(_arrived OR _hops = 0, true) AS arrived",
            )
        paths, metrics = materialize_measured(
            unresolved, "chains", arrived=F.count_if("arrived"), total=F.count("*")
        )
        # No progress means only cycles remain: if any chain had a terminal id, the id closest to
        # it would have been resolved in this iteration.
        if metrics["arrived"] in (0, metrics["total"]):
            break
        resolved.append(paths.where("arrived"))
        unresolved = paths.where("NOT arrived")
    return reduce(DataFrame.union, resolved, paths).selectExpr(
        "start", "if(arrived, end, NULL) AS end", "if(arrived, hops, NULL) AS hops"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative of its `component`.

    Self-loops are ignored. Each iteration contracts every node into its minimum neighbour. With a
    random node ordering, this shrinks any graph by a constant factor (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Each ordering is used for two iterations,
    enough to fully contract a star graph. The first ordering is the nodes' natural sort order.
    """
    contractions = []
    for iteration in count():
        normalized = links.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        links, metrics = materialize_measured(
            normalized.distinct(), "links", links=F.count("*")
        )
        if not metrics["links"]:
            break
        contraction = MaterializedTable(
            _pick_leaders(links, seed=iteration // 2), "leaders"
        )
        contractions.append(contraction)
        links = relabelled(links, contraction.joinable)
    if not contractions:
        return links.toDF("node", "component")
    # Compose the contractions in reverse order so the largest table is joined only once.
    leaders = contractions[-1].rows
    for later, earlier in pairwise(reversed(contractions)):
        leaders = _advance_leaders(
            earlier.rows, F.broadcast(leaders) if later.is_small else leaders
        )
    return leaders.toDF("node", "component")


def relabelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the endpoints of each edge (`a`, `b`) with labels from a (node, label) table."""
    return (
        links.join(labels.toDF("a", "_a"), "a")
        .join(labels.toDF("b", "_b"), "b")
        .selectExpr("_a AS a", "_b AS b")
    )


def _pick_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, in the ordering set by `seed`."""

    def sort_key_sql(node: str) -> str:
        return f"struct({f'xxhash64({seed}, {node})' if seed else 0} AS rank, {node} AS node)"

    candidates = links.selectExpr(
        "explode(array(a, b)) AS node",
        f"least({sort_key_sql('a')}, {sort_key_sql('b')}) AS candidate",
    )
    return candidates.groupBy("node").agg(F.min("candidate")["node"].alias("leader"))


def _advance_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    joined = leaders.join(next_leaders.toDF("leader", "_onward"), "leader", "left")
    return joined.selectExpr("node", "coalesce(_onward, leader) AS leader")

"""Group documents by the exact Jaccard similarity of their word shingles, with parity sketches.

1. Exact copies become one node. Each node posts the block keys that the pigeonhole principle asks
   of it (see `parity_sketches`), and prefers keys that are not common in the corpus.
2. The nodes with one key meet at the least of them, their pivot. So every similar pair meets.
3. Each meeting is cut into tiles of bounded size, in which sketches are compared by Hamming
   distance. The closest pairs are verified on their texts, and their components are merged.

Step 3 repeats with growing effort until no pair from different components is left unexamined. A
large group of near copies merges after a few comparisons per member, and pairs within a component
are never looked at, so nothing is quadratic in the number of copies and yet no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.llm.arrays import lengths_to_offsets, list_array
from reshelve.llm.batches import (
    map_batches,
    map_rows,
    temp_column_name,
    encode_utf8,
    with_struct_fields,
)
from reshelve.llm.frequent import most_frequent
from reshelve.llm.parity_sketches import JaccardSimilarity, folded, refold_sketch
from reshelve.llm.sieve import join_one_per_key, anti_join_keys
from reshelve.operators.graphs import connected_components, relabelled
from reshelve.operators.lookup import KeySet
from reshelve.session import MaterializedTable, materialize

MAX_FREQUENT_KEYS = 2**18
# A key is taken for common if this many different texts of one batch have it.
MIN_DOCUMENT_FREQUENCY = 3

NODES_PER_CHUNK = 256
SKETCH_BYTES_PER_CHUNK = 4 * 2**20
BUDGET_GROWTH_FACTOR = 64
MAX_SEARCH_BUDGET = 2**40
CANDIDATES_PER_BATCH = 2**16


def near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id` and `group_size`.

    Words lie between white space and have A to Z lower-cased. `component_id` is the least `doc_id`
    that links lead to, and `group_size` the number of rows they lead to; both include the
    document itself. A null text or one without words is linked with nothing. Rows are told apart
    by their texts, so repeated and null ids do no harm. Texts are compared whole, and a pair
    exactly at the threshold is linked. Other columns are ignored, and no rows give no rows.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row of each group of `near_duplicate_groups`, unchanged: that with the least id."""
    grouped = materialize(
        _assign_duplicate_groups(docs, similarity).where("group_size > 1"), "duplicates"
    )
    identity = temp_column_name("identity")
    grouped = grouped.withColumn(identity, F.struct("doc_id", "digest"))
    winners = (
        grouped.where("doc_id <=> component_id")
        .groupBy("component", identity)
        .agg(F.count("*").alias("n_rows"))
        .groupBy("component")
        .agg(F.min(F.struct(identity, "n_rows")).alias("winner"))
        .select("winner.*")
    )
    surplus = KeySet(
        grouped.select(identity).join(winners.where("n_rows = 1"), identity, "anti")
    )
    named = docs.withColumn(identity, F.struct("doc_id", _hash_text().alias("digest")))
    kept = anti_join_keys(named, surplus, identity).drop(identity)
    # Rows that repeat both id and text cannot be told apart, so all went and one comes back.
    repeated = KeySet(winners.where("n_rows > 1").select(identity))
    if repeated.is_empty:
        return kept
    return kept.union(join_one_per_key(named, repeated, identity).drop(identity))


def similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Every link between two different texts, and the documents that have each text.

    A text goes by the least `doc_id` that has it. Links are rows of `text_id`, `other_text_id` and
    `jaccard`, and memberships rows of `doc_id` and `text_id`; texts without words are in neither.
    Links grow with the square of a group of near copies, so prefer the groups if they suffice.
    """
    rows, meetings, involved = _generate_candidates(docs, similarity)
    members = materialize(_members(meetings, involved), "members")
    plans = MaterializedTable(_plan_chunks(members), "chunks")
    proposals = materialize(
        _generate_candidate_pairs(members, plans, similarity, MAX_SEARCH_BUDGET),
        "proposals",
    )
    names = involved.select("node", "text_id")
    links = (
        _verified(proposals, involved, similarity)
        .join(names.toDF("a", "one"), "a")
        .join(names.toDF("b", "other"), "b")
        .selectExpr(
            "least(one, other) text_id", "greatest(one, other) other_text_id", "jaccard"
        )
    )
    return links, rows.where("n_shingles > 0").select("doc_id", "text_id")


class _Candidates(NamedTuple):
    """Each document's `node`, the meetings of nodes, and text and sketch of those that meet."""

    rows: DataFrame
    meetings: DataFrame
    involved: DataFrame


def _hash_text() -> Column:
    """128 bits that stand for a text."""
    return F.unhex(F.substring(F.sha2(encode_utf8("text"), 256), 1, 32))


def _generate_candidates(docs: DataFrame, similarity: JaccardSimilarity) -> _Candidates:
    texts = docs.select(
        "doc_id", _hash_text().alias("digest"), encode_utf8("text").alias("text")
    )
    sign = partial(
        _compute_signatures, similarity, _broadcast_frequent_keys(texts, similarity)
    )
    schema = "n_shingles bigint, rare_keys array<bigint>, common_keys array<bigint>"
    signed = with_struct_fields(texts, map_rows(F.col("text"), sign, schema)).drop(
        "text"
    )
    rows = materialize(
        signed.withColumn("row", F.monotonically_increasing_id()), "signatures"
    )
    firsts = F.min("row").alias("node"), F.min("doc_id").alias("text_id")
    nodes = materialize(
        rows.where("n_shingles > 0").groupBy("digest").agg(*firsts), "nodes"
    )
    placed = materialize(
        rows.select("row", "doc_id", "n_shingles", "digest").join(
            nodes, "digest", "left"
        ),
        "rows",
    )
    copies = MaterializedTable(placed.where("row != node").select("row"), "copies")
    meetings = _find_key_collisions(
        anti_join_keys(rows, copies, "row").withColumnRenamed("row", "node")
    )

    wanted = MaterializedTable(nodes.join(meetings, "node", "left_semi"), "wanted")
    sketch = map_rows(
        F.col("text"),
        partial(_compute_sketches, similarity),
        "size bigint, sketch binary",
    )
    involved = with_struct_fields(join_one_per_key(texts, wanted, "digest"), sketch)
    return _Candidates(
        placed, meetings, materialize(involved.drop("doc_id", "digest"), "involved")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    rows, meetings, involved = _generate_candidates(docs, similarity)
    labelled = materialize(
        rows.join(
            _assign_components(meetings, involved, similarity), "node", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "digest",
            "coalesce(component, node, row) AS component",
        ),
        "labelled",
    )
    groups = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("group_size")
    )
    return labelled.join(materialize(groups, "groups"), "component")


def _broadcast_frequent_keys(
    texts: DataFrame, similarity: JaccardSimilarity
) -> Broadcast:
    """The most frequent keys, sorted, with their counts.

    Any order of the keys gives the same result. This one keeps boilerplate out of the join.
    """
    tallies = map_batches(
        texts, F.col("text"), partial(_count_keys, similarity), "key long, n long"
    )
    counts = materialize(tallies.groupBy("key").agg(F.sum("n").alias("count")), "keys")
    table = most_frequent(counts, MAX_FREQUENT_KEYS).sort_by("key")
    return texts.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in table.columns]
    )


def _find_key_collisions(signed: DataFrame) -> DataFrame:
    """The distinct rows of `pivot` and `node`, for keys that two or more nodes posted."""
    rare, common = (
        signed.select("node", F.explode(keys).alias("key"))
        for keys in ("rare_keys", "common_keys")
    )
    # The postings of a common key are never brought together. Its pivot is sent to them instead.
    pivots = F.broadcast(common.groupBy("key").agg(F.min("node").alias("pivot")))
    return materialize(
        rare.withColumn("pivot", F.min("node").over(Window.partitionBy("key")))
        .unionByName(common.join(pivots, "key"))
        .where("node != pivot")
        .selectExpr("pivot", "explode(array(node, pivot)) AS node")
        .distinct(),
        "meetings",
    )


def _assign_components(
    meetings: DataFrame, involved: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """The `component` of each involved `node`."""
    labels = MaterializedTable(
        involved.selectExpr("node", "node AS component"), "labels"
    )
    members = _members(meetings, involved)
    for step in count():
        effort = BUDGET_GROWTH_FACTOR**step
        members = materialize(members, "members")
        plans = MaterializedTable(_plan_chunks(members), "chunks")
        if plans.is_empty:
            break
        proposals = MaterializedTable(
            _generate_candidate_pairs(members, plans, similarity, effort), "proposals"
        )
        if not proposals.is_empty:
            labels = _merge_components(
                labels, _verified(proposals.rows, involved, similarity)
            )
        too_wide = plans.rows.where(F.col("n_chunks") > effort).select("pivot")
        unfinished = KeySet(
            too_wide.union(proposals.rows.where("has_more").select("pivot"))
        )
        if unfinished.is_empty:
            break
        members = members.join(unfinished.keys, "pivot", "left_semi")
        members = members.drop("component").join(labels.joinable, "node")
    return labels.joinable


def _members(meetings: DataFrame, involved: DataFrame) -> DataFrame:
    return meetings.join(
        involved.selectExpr("node", "size", "sketch", "node AS component"), "node"
    )


def _generate_candidate_pairs(
    members: DataFrame,
    plans: MaterializedTable,
    similarity: JaccardSimilarity,
    effort: int,
) -> DataFrame:
    """Pairs of nodes `a` and `b` from different components that pass the Hamming filter."""
    compare = partial(_compare_chunk_pairs, similarity, 2 * effort)
    tiles = _build_chunk_pairs(members.join(plans.joinable, "pivot"), effort)
    return tiles.mapInArrow(
        compare, "pivot bigint, a bigint, b bigint, has_more boolean"
    )


def _plan_chunks(members: DataFrame) -> DataFrame:
    """For each meeting of several components, into how many chunks it is cut.

    In a large meeting, the largest component gets the last chunks, which need not meet each other.
    """
    load = F.greatest(
        F.length("sketch"), F.lit(SKETCH_BYTES_PER_CHUNK // NODES_PER_CHUNK)
    )
    total = F.col("total")
    major = F.col("largest.load")
    is_large = total > SKETCH_BYTES_PER_CHUNK
    n_mixed = F.when(
        is_large, F.ceil((total - major) / SKETCH_BYTES_PER_CHUNK)
    ).otherwise(1)
    n_major = F.when(is_large, F.ceil(major / SKETCH_BYTES_PER_CHUNK)).otherwise(0)
    return (
        members.groupBy("pivot", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("pivot")
        .agg(
            F.sum("load").alias("total"),
            F.max(F.struct("load", "component")).alias("largest"),
        )
        .where(total > major)
        .select(
            "pivot",
            F.when(is_large, F.col("largest.component")).alias("major"),
            n_mixed.alias("n_mixed"),
            (n_mixed + n_major).alias("n_chunks"),
        )
    )


def _build_chunk_pairs(members: DataFrame, reach: int) -> DataFrame:
    """One row for each two chunks that lie less than `reach` apart and must meet.

    A meeting that this does not finish is dealt out twice, so that its chunks' groups interlock.
    """
    dealt = f"xxhash64({reach}L, deal, pivot, node)"
    chunk = f"""if(component <=> major, n_mixed + pmod({dealt}, n_chunks - n_mixed),
                   pmod({dealt}, n_mixed))"""
    # As one struct, the key cannot be served by an earlier partitioning by pivot alone.
    tile = "struct(pivot, deal, least(chunk, other) AS low, greatest(chunk, other) AS high)"
    return (
        members.withColumn(
            "deal", F.expr(f"explode(sequence(0, int(n_chunks > {reach})))")
        )
        .withColumn("chunk", F.expr(chunk))
        .selectExpr(
            "*",
            f"greatest(chunk - {reach} + 1, 0) AS first",
            f"least(chunk + {reach}, if(chunk < n_mixed, n_chunks, n_mixed)) - 1 AS last",
        )
        .where("first <= last")
        .withColumn("other", F.expr("explode(sequence(first, last))"))
        .groupBy(F.expr(tile).alias("tile"))
        .agg(
            F.expr(
                "collect_list(struct(size, node, component, chunk, sketch)) AS members"
            )
        )
    )


def _verified(
    proposals: DataFrame, involved: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    nodes = KeySet(proposals.selectExpr("explode(array(a, b)) AS node"))
    texts = (
        involved.select("node", "text")
        .join(nodes.keys, "node", "left_semi")
        .hint("merge")
    )
    pairs = proposals.select("a", "b").distinct()
    pairs = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    exact = map_rows(
        F.struct("left", "right"),
        lambda pair: dict(
            zip(("is_link", "jaccard"), similarity.verify(*pair.flatten()))
        ),
        "is_link boolean, jaccard double",
    )
    return with_struct_fields(pairs, exact).where("is_link").select("a", "b", "jaccard")


def _merge_components(labels: MaterializedTable, links: DataFrame) -> MaterializedTable:
    """The labels after the linked nodes' components have become one."""
    merged = MaterializedTable(
        connected_components(relabelled(links, labels.joinable)), "merged"
    )
    both = labels.rows.join(
        merged.joinable.toDF("component", "merged"), "component", "left"
    )
    return MaterializedTable(
        both.selectExpr("node", "coalesce(merged, component) AS component"), "labels"
    )


def _count_keys(similarity: JaccardSimilarity, texts: pa.Array) -> dict:
    blocks = (
        block
        for s in similarity.sketches(texts.unique())
        for block in similarity.blocks(s)
    )
    filled = [keys[weights > 0] for keys, weights, _ in blocks]
    keys, counts = np.unique(_concat_arrays(filled), return_counts=True)
    return {
        "key": keys[counts >= MIN_DOCUMENT_FREQUENCY],
        "n": counts[counts >= MIN_DOCUMENT_FREQUENCY],
    }


def _compute_signatures(
    similarity: JaccardSimilarity, common: Broadcast, texts: pa.Array
) -> dict:
    """Post the first keys in one order for all: filled blocks, then rare ones, then heavy ones."""
    common_keys, counts = (np.append(column, -1) for column in common.value)
    may_be_common = np.zeros(16 * MAX_FREQUENT_KEYS, bool)
    may_be_common[common_keys % len(may_be_common)] = True
    sizes, rare, frequent = [], [], []
    for sketch in similarity.sketches(texts):
        posted, frequencies = [], []
        for keys, weights, n_posted in similarity.blocks(sketch):
            frequency = np.zeros(len(keys), np.int64)
            suspects = np.flatnonzero(may_be_common[keys % len(may_be_common)])
            places = common_keys[:-1].searchsorted(keys[suspects])
            frequency[suspects] = counts[places] * (
                common_keys[places] == keys[suspects]
            )
            first = np.lexsort((-weights, frequency, weights == 0))[:n_posted]
            posted.append(keys[first])
            frequencies.append(frequency[first])
        posted = _concat_arrays(posted)
        is_common = _concat_arrays(frequencies) > 0
        sizes.append(len(sketch))
        rare.append(posted[~is_common])
        frequent.append(posted[is_common])
    return {
        "n_shingles": sizes,
        "rare_keys": _to_list_array(rare),
        "common_keys": _to_list_array(frequent),
    }


def _compute_sketches(similarity: JaccardSimilarity, texts: pa.Array) -> dict:
    sketches = list(similarity.sketches(texts))
    return {"size": list(map(len, sketches)), "sketch": list(map(folded, sketches))}


def _compare_chunk_pairs(
    similarity: JaccardSimilarity, quota: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proposals = []
        for tile, members in zip(batch["tile"].to_pylist(), batch["members"]):
            pairs = _find_closest_pairs(
                similarity, members.values, tile["low"] == tile["high"], quota
            )
            proposals += [(tile["pivot"], *pair) for pair in pairs]
            if len(proposals) >= CANDIDATES_PER_BATCH:
                yield _build_candidate_batch(proposals)
                proposals = []
        if proposals:
            yield _build_candidate_batch(proposals)


def _find_closest_pairs(
    similarity: JaccardSimilarity,
    members: pa.StructArray,
    is_one_chunk: bool,
    quota: int,
) -> Iterator[tuple[int, int, bool]]:
    """Pair each member with at most `quota` larger ones, and say if that left any out."""
    fields = [field.to_numpy(zero_copy_only=False) for field in members.flatten()]
    order = np.lexsort((fields[1], fields[0]))
    sizes, nodes, components, chunks, sketches = (field[order] for field in fields)
    ends = sizes.searchsorted(sizes * 100 // similarity.percent, "right")
    lengths = np.array([len(sketch) for sketch in sketches])
    for length, first, n_same in zip(
        *np.unique(lengths, return_index=True, return_counts=True)
    ):
        partners = sketches[first : ends[first + n_same - 1]]
        bits = np.array([refold_sketch(sketch, length) for sketch in partners])
        for one in range(first, first + n_same):
            later = slice(one + 1, ends[one])
            is_open = components[later] != components[one]
            is_in_tile = is_one_chunk | (chunks[later] != chunks[one])
            others = one + 1 + np.flatnonzero(is_open & is_in_tile)
            distances = np.bitwise_count(bits[others - first] ^ bits[one - first]).sum(
                axis=1
            )
            is_close = distances <= similarity.max_difference(sizes[one], sizes[others])
            close = others[is_close][np.argsort(distances[is_close], kind="stable")]
            for other in nodes[close[:quota]].tolist():
                yield int(nodes[one]), other, len(close) > quota


def _build_candidate_batch(proposals: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*proposals))), ["pivot", "a", "b", "has_more"]
    )


def _concat_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, np.int64)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return list_array(
        _concat_arrays(arrays), lengths_to_offsets(list(map(len, arrays)))
    )

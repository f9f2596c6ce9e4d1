import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reshelve.llm import jaccard_join
from reshelve.llm.equivalent_sql import NEAR_DUPLICATE_GROUPS_SQL
from reshelve.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from reshelve.llm.parity_sketches import JaccardSimilarity, folded, refold_sketch
from reshelve.llm.queries import group_near_duplicates
from reshelve.session import MAX_BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    assert_matches_sql,
    apply_random_edits,
    make_df,
    lower_ascii,
    make_docs_df,
    prose,
    split_words,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def brute_force_clusters(texts, similarity):
    shingles, labels = [get_shingles(text, similarity.width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingles[i], shingles[j], similarity.percent
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingles[i]), label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def make_sequential_text(start, stop):
    return " ".join(f"n{number}" for number in range(start, stop))


@given(
    st.integers(1, 300),
    st.integers(0, 30),
    st.integers(0, 30),
    st.sampled_from([50, 85, 100]),
)
def test_sketch_and_blocking_filters_have_no_false_negatives(
    n_shared, n_left_only, n_right_only, percent
):
    similarity = JaccardSimilarity(1, percent)
    texts = to_arrow_array(
        [
            make_sequential_text(-n_left_only, n_shared),
            make_sequential_text(0, n_shared + n_right_only),
        ]
    )
    is_similar = 100 * n_shared >= percent * (n_shared + n_left_only + n_right_only)
    assert similarity.verify(texts[:1], texts[1:])[0].tolist() == [is_similar]
    sketches = list(similarity.sketches(texts))
    bitmaps = [folded(sketch) for sketch in sketches]
    left, right = (refold_sketch(bitmap, min(map(len, bitmaps))) for bitmap in bitmaps)
    assert np.bitwise_count(left ^ right).sum() <= n_left_only + n_right_only
    indexed_keys = [
        {
            key
            for keys, _, n_indexed in similarity.blocks(sketch)
            for key in sorted(keys)[:n_indexed]
        }
        for sketch in sketches
    ]
    assert indexed_keys[0] & indexed_keys[1] or not is_similar


def test_edge_cases_transitive_chains_and_threshold_pairs_match_brute_force(spark):
    long_text = prose(0, 100_000)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\twords", "two words x", "WORD"]
    texts += [long_text, apply_random_edits(long_text, 900, 0)]
    # 17/20 shingles is exactly the threshold. 28/32 passes across two size bands; 27/32 fails.
    texts += [
        make_sequential_text(100, 123),
        make_sequential_text(100, 120),
        make_sequential_text(200, 235),
        make_sequential_text(200, 231),
    ]
    texts += [make_sequential_text(300, 335), make_sequential_text(300, 330)]
    texts += [
        make_sequential_text(1000 + 7 * step, 1100 + 7 * step)
        for step in (9, 3, 0, 5, 1, 8, 2, 7, 4)
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "node", "row", "digest", "component_id"
    )
    similarity = JaccardSimilarity(4, 85)
    actual = sorted(near_duplicate_groups(docs_df, similarity).collect())
    assert actual == brute_force_clusters(texts, similarity)


def test_large_sparse_clusters_and_boilerplate_match_brute_force(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "NODES_PER_CHUNK", 4)
    monkeypatch.setattr("reshelve.session.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    base_text = prose(1, 90)
    footer = prose(2, 50)
    texts = [
        apply_random_edits(base_text, rng.choice([1, 1, 2, 3]), seed)
        for seed in range(350)
    ]
    texts += [f"{prose(seed, rng.randrange(3, 14))} {footer}" for seed in range(250)]
    actual = sorted(
        near_duplicate_groups(
            make_docs_df(spark, texts), JaccardSimilarity(4, 85)
        ).collect()
    )
    assert actual == brute_force_clusters(texts, JaccardSimilarity(4, 85))
    assert 50 < len({row.component_id for row in actual}) < 500


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    texts = [apply_random_edits(prose(1, 200), 1, seed) for seed in range(2000)]
    texts += [prose(2, 50) + " " * padding for padding in range(2000)]
    groups_df = near_duplicate_groups(make_docs_df(spark, texts + texts[:1] * 3000))
    assert set(groups_df.select("component_id", "group_size").collect()) == {
        (0, 5000),
        (2000, 2000),
    }
    assert sum(candidate_counts) < 10 * len(texts)


def test_similar_pairs_of_distinct_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "NODES_PER_CHUNK", 16)
    texts = [
        apply_random_edits(prose(seed % 3, 120), 1 + seed % 2, seed)
        for seed in range(120)
    ]
    pairs_df, members_df = similar_pairs(make_docs_df(spark, [*texts, texts[7], None]))
    shingles = [get_shingles(text, 5) for text in texts]
    assert sorted(pairs_df.collect()) == [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if meets_jaccard_threshold(a, b, 80)
    ]
    assert sorted(members_df.collect()) == [*((i, i) for i in range(120)), (120, 7)]


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_cluster(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr("reshelve.session.MAX_BROADCAST_BYTES", max_broadcast_bytes)
    a, b, c = (prose(seed, 100) for seed in range(3))
    expected = [
        (1, a),
        (4, b),
        (None, c),
        (5, None),
        (5, None),
        (6, " "),
        (1, "another text"),
    ]
    duplicates = [
        (1, a),
        (2, a),
        (3, apply_random_edits(a, 1, 0)),
        (None, b),
        (None, c),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, duplicates + expected), "component_id", "digest"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        JaccardSimilarity(percent=0)


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        group_near_duplicates(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )

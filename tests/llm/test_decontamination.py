import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reshelve.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from reshelve.llm.equivalent_sql import BENCHMARK_HITS_SQL
from reshelve.llm.queries import find_benchmark_leaks
from reshelve.llm.suffix_arrays import sort_suffixes
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_df,
    lower_ascii,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_common_spans(text, item):
    """Yield (length, text offset, item offset) of the longest match at each word offset pair."""
    text_words = extract_words(text)
    item_words = extract_words(item)
    for i in range(len(text_words)):
        for j in range(len(item_words)):
            is_equal = [a == b for a, b in zip(text_words[i:], item_words[j:])]
            if length := [*is_equal, False].index(False):
                yield length, i, j


def brute_force_contamination(text, items, window):
    matches = [
        (length, i, "" if item_id is None else str(item_id), j)
        for item_id, item in items
        for length, i, j in find_common_spans(text, item)
        if length >= min(window, len(extract_words(item)))
    ]
    hit_positions = sorted({i + k for length, i, *_ in matches for k in range(length)})
    runs = [
        list(run)
        for _, run in groupby(hit_positions, lambda pos: pos - hit_positions.index(pos))
    ]
    long_matches = [match for match in matches if match[0] >= window]
    return {
        "n_words": len(extract_words(text)),
        "hit_spans": [(run[0], run[-1] + 1) for run in runs],
        "item_ids": sorted({match[2] for match in matches}),
        "longest_match": min(long_matches, key=lambda m: (-m[0], m[1:]), default=None),
        "n_hit": len(hit_positions),
        "contaminated": bool(hit_positions),
    }


def make_small_vocab_texts(seed, count, max_words):
    rng = random.Random(seed)
    fragments = ["a ", "A,", "b-", "é\n", "7_"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_words)))
        for _ in range(count)
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(ids):
    ids = [*ids, 3]
    assert sort_suffixes(np.array(ids)).tolist() == sorted(
        range(len(ids)), key=lambda i: ids[i:]
    )


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    texts = [*EDGE_CASE_TEXTS, *make_small_vocab_texts(1, 60, 40)]
    items = [
        (8 + i, f"a b {text}")
        for i, text in enumerate(make_small_vocab_texts(2, 6, 16))
    ]
    items += [
        items[0],
        (9, "WORD"),
        (None, "two words"),
        (1, None),
        (2, "?!"),
        (3, "x " * 7),
    ]
    benchmark_df = with_conflicting_columns(
        make_df(spark, items, ITEMS_SCHEMA), "doc_id"
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "n_hit", "item_ids", "item_id"
    )
    rows = sorted(find_contamination(docs_df, benchmark_df, 5, block_bytes).collect())
    expected = [brute_force_contamination(text, items, 5) for text in texts]
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected


def test_longest_matches_of_any_length_match_brute_force(spark):
    texts = make_small_vocab_texts(3, 30, 30)
    items = list(enumerate([*make_small_vocab_texts(4, 12, 14), "zzz"]))
    expected = []
    for item_id, item in items:
        spans = [
            (-n, j, d, i)
            for d, t in enumerate(texts)
            for n, i, j in find_common_spans(t, item)
        ]
        expected += [(str(item_id), -best[0], *best[1:]) for best in sorted(spans)[:1]]
    matches_df = longest_matches(
        make_docs_df(spark, texts), make_df(spark, items, ITEMS_SCHEMA), block_bytes=120
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_drops_only_contaminated_documents_without_shuffle(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean_rows = [(1, item[:44]), (1, item[:44]), (2, item[45:]), (3, None), (None, "")]
    contaminated_rows = [
        (4, f"{prose(0, 300_000)} {item.upper()[4:]}!"),
        (5, f"{item} " * 20_000),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, clean_rows + contaminated_rows), "contaminated"
    ).coalesce(1)
    clean_df = decontaminate(docs_df, make_df(spark, [(0, item)], ITEMS_SCHEMA))
    assert clean_df.schema == docs_df.schema and "Exchange" not in get_query_plan(
        clean_df
    )
    assert [row[:2] for row in clean_df.collect()] == clean_rows


def test_very_long_and_repetitive_items_are_fully_matched(spark):
    items = [prose(0, 50_000), "x " * 50_000]
    docs_df = make_docs_df(spark, [f"before {items[0]} after", "x " * 70_000])
    rows = sorted(
        find_contamination(
            docs_df, make_df(spark, enumerate(items), ITEMS_SCHEMA)
        ).collect()
    )
    assert [(row.n_hit, *row.longest_match) for row in rows] == [
        (50_000, 50_000, 1, "0", 0),
        (70_000, 50_000, 0, "1", 0),
    ]


def test_empty_tables(spark):
    docs_df = make_docs_df(spark, [None, "a b"])
    items_df = make_df(spark, [(0, "a")], ITEMS_SCHEMA)
    assert decontaminate(docs_df, make_df(spark, [], ITEMS_SCHEMA)).count() == 2
    assert find_contamination(make_df(spark, []), items_df).collect() == []
    assert longest_matches(docs_df, make_df(spark, [], ITEMS_SCHEMA)).collect() == []


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        find_benchmark_leaks(spark, sample_dir), BENCHMARK_HITS_SQL, sample_dir
    )

import math
import random
from collections import Counter

import pytest

from reshelve.llm.equivalent_sql import TEXT_STATISTICS_SQL
from reshelve.llm.quality_rules import binomial_upper_bound, apply_quality_rules
from reshelve.llm.queries import screen_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_df,
    prose,
    split_words,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def counts_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_text_with_symbols(seed, symbol_ratio):
    words = prose(seed, 100).split()
    return " ".join(
        word + "#" * (i < 100 * symbol_ratio) for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    ("hits", "trials"), [(0, 1), (0, 90), (3, 200), (40, 300), (9, 10)]
)
def test_upper_bound_matches_exact_binomial_tail(hits, trials):
    rate = binomial_upper_bound(hits, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(hits + 1)
    )
    assert tail == pytest.approx(0.01)


def test_upper_bound_handles_extreme_counts():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(5, 5, 0.05) == 1
    normal_approx = 0.01 + 1.6449 * math.sqrt(0.01 * 0.99 / 10**9)
    assert binomial_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        normal_approx, abs=1e-8
    )


def test_per_stratum_thresholds_are_validated_on_holdout(spark):
    rng = random.Random(0)
    # High-quality code exceeds the symbol threshold for prose. "rare" has too few labels.
    specs = [
        ("prose", 1, 0, 0.02, 400),
        ("prose", 0, 0.3, 0.4, 6000),
        (None, 1, 0, 0.02, 200),
    ]
    specs += [
        ("code", 1, 0.2, 0.6, 200),
        ("code", 0, 0.9, 1, 30),
        ("rare", 1, 0, 0.02, 20),
    ]
    specs += [("rare", 0, 0.9, 1, 5), (None, 0, 0.3, 0.4, 5)]
    rows = [
        (lang, quality, make_text_with_symbols(rng.random(), rng.uniform(low, high)))
        for lang, quality, low, high, n in specs
        for _ in range(n)
    ]
    docs_df = make_df(
        spark, [(i, text, lang) for i, (lang, _, text) in enumerate(rows)], DOCS_SCHEMA
    )
    result = apply_quality_rules(
        docs_df,
        make_df(spark, [(i, row[1]) for i, row in enumerate(rows)], LABELS_SCHEMA),
    )

    thresholds = {row.stratum: row for row in result.thresholds.collect()}
    assert set(thresholds) == {"prose", "code", None}
    assert thresholds["prose"].cutoffs["symbols"] < 0.3
    assert thresholds["code"].cutoffs["symbols"] > 0.55
    assert thresholds["prose"].cutoffs["capitals"] is None
    for row in thresholds.values():
        corrected_bound = binomial_upper_bound(row.n_rejected, row.n_holdout, 0.05 / 4)
        assert (
            row.false_rejection_bound == pytest.approx(corrected_bound)
            and corrected_bound <= 0.05
        )
    rejected = Counter(
        rows[v.doc_id][:2] for v in result.verdicts.collect() if not v.kept
    )
    assert all(
        rejected.pop((lang, 1), 0) <= 0.05 * n
        for lang, is_good, *_, n in specs
        if is_good
    )
    assert rejected == {("prose", 0): 6000, ("code", 0): 30, (None, 0): 5}


def test_duplicate_texts_count_once_for_calibration(spark):
    docs_df = make_df(spark, [(i, prose(0, 50), "en") for i in range(500)], DOCS_SCHEMA)
    labels_df = make_df(spark, [(i, 1) for i in range(500)], LABELS_SCHEMA)
    assert apply_quality_rules(docs_df, labels_df).thresholds.collect() == []


def test_edge_case_rows_have_exact_counts_and_fall_back_to_base_rules(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<a|b> #*$%& " * 3,
        prose(1, 300, 3),
        prose(2, 200_000, 9),
    ]
    docs_df = make_df(
        spark,
        [(i // 2 or None, text, None) for i, text in enumerate(texts)],
        DOCS_SCHEMA,
    )
    labels_df = make_df(
        spark, [(None, 1), (1, None), (2, 1), (2, 1), (2, 0), (3, 7)], LABELS_SCHEMA
    )
    input_dfs = [
        with_conflicting_columns(df, "stratum", "label", "kept", "n_words")
        for df in (docs_df, labels_df)
    ]
    results = apply_quality_rules(*input_dfs).verdicts.collect()
    assert sorted(row[1:6] for row in results) == sorted(
        map(counts_by_brute_force, texts)
    )
    for row in results:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed) and row.failed_rules == []


def test_empty_input_returns_no_results(spark):
    assert (
        apply_quality_rules(
            make_df(spark, [], DOCS_SCHEMA), make_df(spark, [], LABELS_SCHEMA)
        ).verdicts.collect()
        == []
    )


def test_query_matches_sql_and_rejects_mostly_low_quality_documents(spark, sample_dir):
    result_df = screen_documents(spark, sample_dir)
    assert_matches_sql(result_df, TEXT_STATISTICS_SQL, sample_dir)
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rejected_by_rules = (
        result_df.where("NOT kept AND NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(rejected_by_rules) > 10
        and sum(row.quality for row in rejected_by_rules) <= 2
    )

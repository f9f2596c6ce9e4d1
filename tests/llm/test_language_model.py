import math
import random
from collections import Counter

import numpy as np
import pytest

from reshelve.llm.language_model import LanguageModel
from reshelve.llm.log_bilinear import LogBilinear
from reshelve.llm.queries import score_likelihood
from tests.helpers import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_arrow_array,
    get_fold,
    make_df,
    lower_ascii,
    make_docs_df,
    prose,
    split_words,
    with_conflicting_columns,
)

SMALL_MODEL_PARAMS = {"n_word_units": 8, "n_ending_units": 6, "dimensions": 8}


def tokenize(text):
    return [*split_words(lower_ascii(text)), " "]


def expected_unigram_stats(text, counts):
    tokens = tokenize(text)
    total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return len(tokens), sum(counts[token] > 0 for token in tokens), pytest.approx(score)


def sentences(seed):
    randrange = random.Random(seed).randrange
    return " ".join(
        f"the {randrange(40)}er saw a {randrange(40)}ing." for _ in range(9)
    )


TRAINING_TEXTS = [
    *map(sentences, range(300)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "y" * 5000,
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        with_conflicting_columns(make_docs_df(spark, TRAINING_TEXTS), "word", "count"),
        **SMALL_MODEL_PARAMS,
    )


def test_contrastive_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    noise = rng.dirichlet(np.ones(5))
    samples = np.array([0, 3, 3])
    network = LogBilinear(*(rng.normal(size=s) for s in [(5, 3), (6, 3), (5, 3), (5,)]))
    ngrams = rng.integers(5, size=(7, 3))
    weights = rng.random(7)

    def compute_loss():
        predicted = network.inputs[ngrams[:, :2]].reshape(7, -1) @ network.mixers
        logits = predicted @ network.outputs.T + network.biases - np.log(3 * noise)
        target_logits = logits[range(7), ngrams[:, 2]]
        noise_logits = logits[:, samples]
        return weights @ (
            np.logaddexp(0, -target_logits) + np.logaddexp(0, noise_logits).sum(axis=1)
        )

    for param, gradient in zip(
        network, network.gradients(ngrams, weights, samples, noise)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )
            param[index] -= 1e-6


@pytest.mark.parametrize("max_broadcast_words", [0, 30, 10**6])
def test_scores_follow_chain_rule_across_broadcast_thresholds(
    spark, model, max_broadcast_words
):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    texts = [
        *EDGE_CASE_TEXTS,
        sentences(-1),
        sentences(-1),
        "never SEEN " + "y" * 5000,
        prose(0, 50_000),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in texts]), "score", "row"
    )
    rows = model.score(docs_df, max_broadcast_words).collect()

    def score_by_chain_rule(text):
        tokens = tokenize(text)
        units = np.r_[0, 0, model.units.of(to_arrow_array(tokens))]
        log_probs = model.network.log_probabilities(
            np.column_stack([units[:-2], units[1:-1]])
        )
        within_unit_probs = [
            counts[token] + 0.5 for token in tokens
        ] / model.unit_masses[units[2:]]
        return (
            log_probs[range(len(tokens)), units[2:]] / math.log(10)
            + np.log10(within_unit_probs)
        ).sum()

    expected = [
        (
            None,
            *expected_unigram_stats(text, counts),
            pytest.approx(score_by_chain_rule(text), rel=1e-5),
        )
        for text in sorted(texts, key=score_by_chain_rule)
    ]
    assert [tuple(row) for row in sorted(rows, key=lambda row: row.score)] == expected


def test_probabilities_sum_to_one_over_known_and_unknown_words(model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    shared_units = range(len(model.units.words), model.units.size())
    units = np.r_[model.units.of(to_arrow_array(counts)), shared_units]
    smoothed = np.r_[list(counts.values()), np.zeros(len(shared_units))] + 0.5
    probs = np.exp(model.network.log_probabilities(np.array([[0, 0], [1, 9], [13, 2]])))
    assert probs[:, units] @ (smoothed / model.unit_masses[units]) == pytest.approx(
        1, rel=1e-5
    )


def test_learns_word_order(spark, model):
    words = sentences(-1).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    ordered, shuffled = sorted(model.score(make_docs_df(spark, texts)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score - 15 > ordered.base_score > shuffled.score


def test_model_is_independent_of_partitioning(spark, model):
    refit_model = LanguageModel.fit(
        make_docs_df(spark, reversed(TRAINING_TEXTS)).repartition(3),
        **SMALL_MODEL_PARAMS,
    )
    assert all(
        np.array_equal(*params) for params in zip(model.network, refit_model.network)
    )


def test_empty_tables(spark):
    untrained = LanguageModel.fit(make_df(spark, []))
    (row,) = untrained.score(make_docs_df(spark, ["a b"])).collect()
    assert row[1:4] == (3, 0, 0) and -math.inf < row.score < 0
    assert untrained.score(make_df(spark, [])).collect() == []


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    texts = {doc["doc_id"]: doc["text"] for doc in table(sample_dir, "documents")}
    counts = Counter(
        t for i, text in texts.items() if get_fold(i) != 1 for t in tokenize(text)
    )
    rows = score_likelihood(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            get_fold(row.doc_id) == 1,
            counts.total(),
        )
        expected = expected_unigram_stats(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == expected
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)

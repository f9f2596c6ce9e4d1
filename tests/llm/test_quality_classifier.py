from itertools import combinations

import numpy as np
import pytest

from reshelve.llm.arrays import SparseRows
from reshelve.llm.labelled import SampleLimits, sample_labelled_texts
from reshelve.llm.quality_classifier import QualityClassifier, compute_logits
from reshelve.llm.queries import score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    check_and_count_predictions,
    make_docs_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 4))
    indices = [1, 4, 5, 8, 2]
    values = rng.normal(size=5)
    features = SparseRows(np.array([0, 4, 4, 5]), np.array(indices), values)
    terms = parameters[indices] * values[:, None]
    pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms[:4], 2))
    expected = [terms[:4, 0].sum() + pairwise_sum, 0, terms[4, 0]]
    assert compute_logits(parameters, features)[0] == pytest.approx(expected)


def test_learns_interaction_between_words_and_metadata(spark):
    """The labels are the XOR of two features, so they are not linearly separable."""
    rows = [(i, f"{'ab'[i % 2]} w{i}", "xy"[i // 2 % 2]) for i in range(1200)]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, site string")
    true_labels = [(i % 2) ^ (i // 2 % 2) for i in range(1200)]
    labels_df = make_df(spark, list(enumerate(true_labels))[:1000], LABELS_SCHEMA)
    scored_df = QualityClassifier.fit(docs_df, labels_df, metadata=["site"]).score(
        docs_df
    )
    assert [
        int(row.score > 0.5) for row in sorted(scored_df.collect())[1000:]
    ] == true_labels[1000:]


def test_scores_edge_case_rows_independently_of_partitioning(spark):
    texts = [
        prose(i, 60) if i % 3 else prose(i, 60).replace(" ", "### ") for i in range(90)
    ]
    label_rows = [(i, int(i % 3 > 0)) for i in range(90)]
    labels_df = make_df(
        spark,
        [*label_rows, *label_rows[:5], (None, 1), (3, None), (4, 9), (999, 0)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "label", "fingerprint", "metadata"
    )
    model, refit_model = (
        QualityClassifier.fit(df, labels_df) for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(model.parameters, refit_model.parameters)

    edge_case_rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, prose(0, 200_000), texts[0], texts[0], texts[1]]
    ]
    docs_df = with_conflicting_columns(make_df(spark, edge_case_rows), "score")
    scores = [row.score for row in model.score(docs_df).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[-3] == scores[-2] < 0.1 and scores[-1] > 0.9
    filtered_df = model.keep(docs_df, 0.3)
    assert filtered_df.schema == docs_df.schema and filtered_df.count() == sum(
        score >= 0.3 for score in scores
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = QualityClassifier.fit(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA), metadata=["doc_id"]
    )
    assert [
        row.score for row in model.score(make_docs_df(spark, [None, "a"])).collect()
    ] == [0.5, 0.5]
    assert model.score(make_df(spark, [])).collect() == []


def test_sampling_respects_row_and_byte_limits_and_deduplicates(spark):
    docs_df = make_docs_df(spark, [f"text {i % 50:05d}" for i in range(150)])
    labels_df = make_df(spark, [(i, int(i >= 50)) for i in range(150)], LABELS_SCHEMA)
    row_limited, byte_limited = (
        sample_labelled_texts(docs_df, labels_df, "quality", limits).collect()
        for limits in (SampleLimits(n_texts=20), SampleLimits(n_bytes=75))
    )
    assert len({row.text for row in row_limited}) == len(row_limited) == 20
    assert all(row.label == 1 and row.doc_id < 50 for row in row_limited)
    assert sorted(byte_limited) == sorted(row_limited)[:7]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    confusion = check_and_count_predictions(
        score_quality(spark, sample_dir), sample_dir, "quality", 0.3
    )
    assert (
        confusion[0, 0] + confusion[1, 1] >= 0.95 * confusion.total()
        and confusion[0, 0] > 5
    )

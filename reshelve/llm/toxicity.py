"""Score toxicity with a k-nearest-neighbour classifier using TF-IDF cosine similarity.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
topic. The features are therefore the words and stems associated with the toxic label, plus two
aggregate terms: one counts all toxic words, and one all other words. Frequencies are normalised by
the latter, so similarity tracks the density of toxic words: a long text with a few isolated ones
is close to texts that have none.

The example vectors are stored in a broadcast block-max index; the corpus is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    list_array,
    owners,
    row_sums,
    sigmoid,
    struct_array,
)
from reshelve.llm.batches import map_batches, map_rows, encode_utf8, with_struct_fields
from reshelve.llm.block_max import BlockMaxIndex
from reshelve.llm.labelled import SampleLimits, fetch_vectors, sample_labelled_texts
from reshelve.llm.near_copies import with_group_weights
from reshelve.llm.words import PUNCTUATION_AND_SPACE, TokenizedTexts, lookup_indices

STEM_BYTES = (5, 7)
# Select a term if most examples containing it are toxic and its chi-square statistic is
# significant at p < 0.001.
MIN_TOXIC_FRACTION = 0.5
MIN_CHI_SQUARE = 12
MIN_TOXIC_EXAMPLES = 2

REST_TERM, TELLING_TERM, FIRST_WORD_TERM = 0, 1, 2
REST_WEIGHT, TELLING_WEIGHT = 8.0, 6.0
WORDS_PER_PASSAGE = 200
# Keeps the inverse-distance weight finite for a neighbour at distance 0.
MIN_DISTANCE = 0.05
N_EVIDENCE = 3

SCORE_SCHEMA = "score double, evidence array<struct<doc_id: bigint, cosine: double, toxic_share: double>>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """k-NN classifier built with `fit`. Examples with identical vectors share one index row."""

    terms: pa.Array
    term_weights: np.ndarray
    postings: tuple
    doc_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    k: int
    calibration: tuple[float, float] | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        k: int = 15,
        sample_limits: SampleLimits = SampleLimits(),
    ) -> ToxicityClassifier:
        """Index the labelled documents, sampled to fit within `sample_limits`.

        Labels other than 0 and 1 are ignored, and duplicate texts count once. Near duplicates also
        count once during term selection, so that their benign words are not selected. Scores are
        calibrated on leave-one-out votes over the examples. Without any labels, every score is 0.
        """
        examples = sample_labelled_texts(docs, labels, label, sample_limits)
        terms = _select_toxic_terms(with_group_weights(examples))
        counts, metadata = _vectorize_examples(examples, terms)

        doc_freq = np.bincount(counts.numbers, minlength=FIRST_WORD_TERM + len(terms))
        weights = 1 + np.log((1 + len(metadata["label"])) / (1 + doc_freq))
        weights[[REST_TERM, TELLING_TERM]] = REST_WEIGHT, TELLING_WEIGHT
        vectors, first_indices, inverse = _deduplicate_vectors(tf_idf(counts, weights))
        n_examples = np.bincount(inverse)
        n_toxic = np.bincount(inverse, metadata["label"])
        postings = tuple(BlockMaxIndex.of(vectors))
        doc_ids = metadata["doc_id"][first_indices]
        model = cls(terms, weights, postings, doc_ids, n_examples, n_toxic, k)
        return (
            replace(model, calibration=model._calibrate(vectors))
            if len(inverse)
            else model
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, and the nearest examples as `evidence`.

        Null and empty texts are scored like any text without toxic words. Distance ties are broken
        deterministically, so results do not depend on partitioning. Texts are not truncated.
        Returns one row per input row, including duplicates, overwriting any existing `score` or
        `evidence` column.
        """
        return with_struct_fields(docs, self._scored(docs))

    def keep(self, docs: DataFrame, below: float) -> DataFrame:
        """Return the documents that score less than `below`, unchanged."""
        return docs.where(self._scored(docs)["score"] < below)

    def _scored(self, docs: DataFrame) -> Column:
        broadcast_state = docs.sparkSession.sparkContext.broadcast(vars(self))
        return map_rows(
            encode_utf8("text"),
            lambda texts: ToxicityClassifier(**broadcast_state.value)._judge(texts),
            SCORE_SCHEMA,
        )

    def _judge(self, texts: pa.Array) -> dict:
        if not self.calibration:
            return {"score": np.zeros(len(texts)), "evidence": [[]] * len(texts)}
        vectors, _, inverse = _deduplicate_vectors(
            tf_idf(count_terms(self.terms, texts), self.term_weights)
        )
        neighbors, cosines = BlockMaxIndex(*self.postings).nearest(vectors, self.k)
        votes = _compute_knn_vote(
            cosines, self.n_examples[neighbors], self.n_toxic[neighbors], self.k
        )
        slope, intercept = self.calibration

        neighbors = neighbors[inverse, :N_EVIDENCE]
        cosines = cosines[inverse, :N_EVIDENCE]
        valid_neighbors = neighbors[neighbors >= 0]
        evidence = struct_array(
            doc_id=self.doc_ids[valid_neighbors],
            cosine=np.minimum(cosines[neighbors >= 0], 1),
            toxic_share=self.n_toxic[valid_neighbors]
            / self.n_examples[valid_neighbors],
        )
        return {
            "score": sigmoid(slope * votes + intercept)[inverse],
            "evidence": list_array(
                evidence, lengths_to_offsets((neighbors >= 0).sum(axis=1))
            ),
        }

    def _calibrate(self, vectors: SparseRows) -> tuple[float, float]:
        neighbors, cosines = BlockMaxIndex(*self.postings).nearest(vectors, self.k + 1)
        is_self = neighbors == np.arange(len(neighbors))[:, None]
        n_others = self.n_examples[neighbors] - is_self
        votes = [
            _compute_knn_vote(
                cosines, n_others, self.n_toxic[neighbors] - y * is_self, self.k
            )
            for y in (0, 1)
        ]
        return _fit_platt_scaling(*votes, self.n_examples - self.n_toxic, self.n_toxic)


def count_terms(terms: pa.Array, texts: pa.Array) -> SparseRows:
    """Count each of the `terms` in each text, plus the text's totals of toxic and other words.

    Every row begins with `REST_TERM`, even when its count is 0.
    """
    words = _tokenize(texts)
    term_ids = np.array(
        [lookup_indices(form, terms) for form in _expand_with_stems(words.spellings)]
    )
    toxic_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.ids])
    rows = np.searchsorted(words.bounds, toxic_positions, "right") - 1
    term_ids = term_ids[:, words.ids[toxic_positions]]
    entries = [
        np.arange(len(texts)) << 32 | REST_TERM,
        rows << 32 | TELLING_TERM,
        (rows << 32 | FIRST_WORD_TERM + term_ids)[term_ids >= 0],
    ]
    keys, counts = np.unique(np.concatenate(entries), return_counts=True)
    counts[keys % 2**32 == REST_TERM] = words.lengths() - np.bincount(
        rows, minlength=len(texts)
    )
    rows, feature_ids = np.divmod(keys, 2**32)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)), feature_ids, counts.astype(np.float32)
    )


def tf_idf(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors, with sublinear frequency per passage of non-toxic words.

    The passage count uses add-one smoothing, so a single mention in a short text is not overweighted.
    """
    rows = owners(counts.bounds)
    is_rest_term = counts.numbers == REST_TERM
    n_passages = 1 + counts.values[is_rest_term].astype(float) / WORDS_PER_PASSAGE
    frequencies = np.where(is_rest_term, 1, counts.values / n_passages[rows])
    values = np.log1p(frequencies) * term_weights[counts.numbers]
    norms = np.sqrt(row_sums(np.square(values), counts.bounds))
    return counts._replace(values=values / norms[rows])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, PUNCTUATION_AND_SPACE, lower=True)


def _expand_with_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their hyphen-terminated stems, null for words too short to truncate."""
    lengths = pc.binary_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater(lengths, n),
            pc.binary_replace_slice(vocabulary, n, 2**31, b"-"),
            None,
        )
        for n in STEM_BYTES
    ]
    return [vocabulary, *stems]


def _select_toxic_terms(examples: DataFrame) -> pa.Array:
    """Select terms associated with toxicity, by descending chi-square, weighting examples by `weight`."""
    totals = [
        F.round(F.zeroifnull(F.sum(F.expr(expr))), 6)
        for expr in ("weight", "weight * label")
    ]
    n, total_toxic = examples.select(totals).first()
    schema = "term binary, n_having double, n_toxic double"
    # Round so that floating-point summation order cannot move a term across a threshold.
    doc_freq, n_toxic = (F.round(F.sum(name), 6) for name in ("n_having", "n_toxic"))
    # Yates's correction: without it, any word that two toxic examples share by chance would pass.
    excess = F.greatest(n_toxic * n - doc_freq * total_toxic - n / 2, F.lit(0))
    chi_square = F.try_divide(
        n * excess**2, doc_freq * (n - doc_freq) * total_toxic * (n - total_toxic)
    )
    is_toxic = (n_toxic >= MIN_TOXIC_EXAMPLES) & (
        n_toxic > MIN_TOXIC_FRACTION * doc_freq
    )
    selected_terms = (
        map_batches(
            examples,
            F.struct("text", "label", "weight"),
            _compute_term_statistics,
            schema,
        )
        .groupBy("term")
        .agg(F.when(is_toxic, chi_square).alias("chi_square"))
        .where(F.col("chi_square") >= MIN_CHI_SQUARE)
        .orderBy(F.desc("chi_square"), "term")
    )
    return pa.array(
        [bytes(row["term"]) for row in selected_terms.collect()], pa.large_binary()
    )


def _compute_term_statistics(examples: pa.StructArray) -> dict:
    words = _tokenize(examples.field(0))
    labels = examples.field(1).to_numpy()
    rows, word_ids, _ = words.frequencies()
    forms = _expand_with_stems(words.spellings)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids = (
        terms.indices.fill_null(-1).to_numpy().reshape(len(forms), -1)[:, word_ids]
    )
    pairs, _ = np.unique((rows << 32 | term_ids)[term_ids >= 0], return_counts=True)
    rows, term_ids = np.divmod(pairs, 2**32)
    weights = examples.field(2).to_numpy()
    return {
        "term": terms.dictionary,
        "n_having": np.bincount(term_ids, weights[rows]),
        "n_toxic": np.bincount(term_ids, (weights * labels)[rows]),
    }


def _vectorize_examples(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseRows, dict[str, np.ndarray]]:
    """Return the examples' term counts and other columns, sorted by fingerprint for determinism."""
    counts, metadata = fetch_vectors(
        examples, F.col("text"), partial(count_terms, terms)
    )
    order = np.argsort(metadata["fingerprint"])
    return counts.take(order), {
        name: column[order] for name, column in metadata.items()
    }


def _deduplicate_vectors(
    vectors: SparseRows,
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return the distinct vectors, their first-occurrence indices and the inverse indices.

    The vectors are sorted lexicographically, which keeps similar ones adjacent.
    """
    entries = np.column_stack([vectors.numbers, vectors.values]).astype(">f8")
    serialized = [
        entries[start:stop].tobytes() for start, stop in pairwise(vectors.bounds)
    ]
    _, first_indices, inverse = np.unique(
        np.array(serialized, object), return_index=True, return_inverse=True
    )
    return vectors.take(first_indices), first_indices, inverse


def _compute_knn_vote(
    cosines: np.ndarray, n_examples: np.ndarray, n_toxic: np.ndarray, k: int
) -> np.ndarray:
    """Return the toxic fraction of the `k` nearest examples, weighted by inverse squared distance.

    Examples with identical vectors share the remaining top-k slots equally.
    """
    n_examples = np.where(cosines > 0, n_examples, 0)
    n_votes = np.clip(k - (n_examples.cumsum(axis=1) - n_examples), 0, n_examples)
    weights = n_votes / np.square(1 - cosines + MIN_DISTANCE)
    toxic_weights = weights * n_toxic / np.maximum(n_examples, 1)
    return toxic_weights.sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)


def _fit_platt_scaling(
    clean_votes: np.ndarray,
    toxic_votes: np.ndarray,
    n_clean: np.ndarray,
    n_toxic: np.ndarray,
) -> tuple[float, float]:
    """Fit a logistic curve to the votes with smoothed targets, and return its slope and intercept."""
    inputs = np.column_stack(
        [np.r_[clean_votes, toxic_votes], np.ones(2 * len(n_clean))]
    )
    smoothed = [1 / (n_clean.sum() + 2), (n_toxic.sum() + 1) / (n_toxic.sum() + 2)]
    targets = np.repeat(smoothed, len(n_clean))
    counts = np.r_[n_clean, n_toxic]
    coefficients = np.zeros(2)
    for _ in range(30):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (counts * fitted * (1 - fitted)) @ inputs + 1e-3 * np.eye(
            2
        )
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (counts * (fitted - targets))
        )
    if coefficients[0] <= 0:
        # The votes are uninformative, so predict the toxic base rate for every text.
        base_rate = np.average(targets, weights=counts)
        return 0.0, float(np.log(base_rate / (1 - base_rate)))
    return float(coefficients[0]), float(coefficients[1])

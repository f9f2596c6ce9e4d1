"""Score document quality with a factorisation machine (Rendle, ICDM 2010).

The features are hashed words, text structure statistics and hashed metadata. Each has a linear
weight and a latent factor vector, and pairwise interactions are dot products of those vectors.
The sum over all pairs is half of (the square of the sum minus the sum of the squares), so scoring
is linear in document length. The model has a fixed size and is broadcast.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    flat_values,
    owners,
    row_sums,
    sigmoid,
)
from reshelve.llm.batches import map_rows, encode_utf8, with_struct_fields
from reshelve.llm.labelled import SampleLimits, fetch_vectors, sample_labelled_texts
from reshelve.llm.text_statistics import count_structure
from reshelve.llm.words import TokenizedTexts, count_bytes, hash_words

# Each statistic is interpolated between its two nearest knots, making its effect piecewise linear.
N_STATISTICS = 9
KNOTS = 9
N_STRUCTURE_FEATURES = N_STATISTICS * KNOTS
N_HASHED_FEATURES = 2**18

EXAMPLES_PER_STEP = 64
MIN_EPOCHS = 3
MIN_STEPS = 200
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.003
FACTOR_DECAY = 0.03


@dataclass(frozen=True)
class QualityClassifier:
    """A factorisation machine that classifies document quality. Create one with `fit`.

    `parameters` has one row per feature: its linear weight followed by its latent factors.
    """

    parameters: np.ndarray
    metadata: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        metadata: Sequence[str] = (),
        rank: int = 8,
        sample: SampleLimits = SampleLimits(),
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the labelled documents, up to the limits set by `sample`.

        `metadata` lists SQL expressions over `docs` whose values, including null, are used as
        categorical features. Labels other than 0 and 1 are ignored, and texts are deduplicated.
        If there are no labels, every score is 0.5.
        """
        examples = sample_labelled_texts(
            docs, labels, label, sample, [_hash_metadata(metadata)]
        )
        features, columns = fetch_vectors(
            examples, F.struct("text", "metadata"), featurize
        )
        order = np.argsort(columns["fingerprint"])
        return cls(
            _train(features, columns["label"], order, rank, seed), tuple(metadata)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` column with the predicted probability of label 1.

        Texts are not truncated, and null is treated as empty. All rows are kept, even duplicates.
        """
        return with_struct_fields(docs, self._scored(docs))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to documents that score at least `min_score`, leaving their columns unchanged."""
        return docs.where(self._scored(docs)["score"] >= min_score)

    def _scored(self, docs: DataFrame) -> Column:
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)

        def score_batch(batch: pa.StructArray) -> dict:
            logits, _ = compute_logits(broadcast_params.value, featurize(batch))
            return {"score": sigmoid(logits.astype(np.float64))}

        inputs = F.struct(
            encode_utf8("text").alias("text"), _hash_metadata(self.metadata)
        )
        return map_rows(inputs, score_batch, "score double")


def compute_logits(
    parameters: np.ndarray, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's logit and the weighted sum of its features' factor vectors."""
    terms = parameters.take(features.numbers, axis=0) * features.values[:, None]
    sums = row_sums(terms, features.bounds)
    sum_squares = row_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), features.bounds
    )
    return (
        sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2,
        sums[:, 1:],
    )


def featurize(batch: pa.StructArray) -> SparseRows:
    """Convert (text, metadata hashes) structs to sparse vectors. Word features are L2-normalised."""
    texts, (metadata, metadata_offsets) = batch.field(0), flat_values(batch.field(1))
    words = TokenizedTexts.of(texts)
    word_rows, word_ids, counts = words.frequencies()
    n_distinct = np.bincount(word_rows, minlength=len(texts))
    scaled = _compute_structure_statistics(texts, words, n_distinct).ravel() * (
        KNOTS - 1
    )
    lower_knot = np.minimum(scaled.astype(np.int64), KNOTS - 2)
    statistic_rows, statistic_ids = np.divmod(np.arange(len(scaled)), N_STATISTICS)
    rows, feature_ids, values = map(
        np.concatenate,
        zip(
            (
                statistic_rows,
                statistic_ids * KNOTS + lower_knot,
                lower_knot + 1 - scaled,
            ),
            (
                statistic_rows,
                statistic_ids * KNOTS + lower_knot + 1,
                scaled - lower_knot,
            ),
            (owners(metadata_offsets), _bucket(metadata), np.ones(len(metadata))),
            (
                word_rows,
                _bucket(hash_words(words.spellings))[word_ids],
                np.sqrt(counts / words.lengths()[word_rows]),
            ),
        ),
    )
    # Sort the features so floating-point rounding, and thus the score, is independent of batching.
    order = np.argsort(rows << 32 | feature_ids)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        feature_ids[order].astype(np.int32),
        values[order].astype(np.float32),
    )


def _compute_structure_statistics(
    texts: pa.Array, words: TokenizedTexts, n_distinct: np.ndarray
) -> np.ndarray:
    """Return `N_STATISTICS` values in [0, 1] per text. Square roots spread out small ratios."""
    counts = count_structure(texts, words)
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    n_digits, n_punctuation = (
        words.total(count_bytes(words.spellings, charset.encode()))
        for charset in (string.digits, string.punctuation)
    )
    statistics = [
        np.log2(n_words) / 16,
        n_chars / n_words / 16,
        np.maximum(n_distinct, 1) / n_words,
        np.sqrt(counts["n_symbols"] / n_words),
        np.sqrt(counts["n_stutters"] / n_words),
        np.sqrt(counts["n_dup_lines"] / n_lines),
        np.sqrt(counts["n_capitals"] / n_chars),
        np.sqrt(n_digits / n_chars),
        np.sqrt(n_punctuation / n_chars),
    ]
    return np.clip(np.column_stack(statistics), 0, 1)


def _train(
    features: SparseRows, labels: np.ndarray, order: np.ndarray, rank: int, seed: int
) -> np.ndarray:
    """Minimise the logistic loss with AdaGrad, updating only the features in each mini-batch."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(
        (N_STRUCTURE_FEATURES + N_HASHED_FEATURES, 1 + rank), np.float32
    )
    if not len(labels):
        return parameters
    active_ids = np.flatnonzero(np.bincount(features.numbers))
    parameters[active_ids, 1:] = rng.normal(0, 0.01, (len(active_ids), rank))
    accumulators = np.ones_like(parameters)
    decay = np.array([WEIGHT_DECAY] + [FACTOR_DECAY] * rank, np.float32)
    learning_rates = np.array([LEARNING_RATE] + [LEARNING_RATE / 10] * rank, np.float32)
    steps_per_epoch = math.ceil(len(labels) / EXAMPLES_PER_STEP)
    for _ in range(max(MIN_EPOCHS, MIN_STEPS // steps_per_epoch)):
        for rows in np.array_split(rng.permutation(order), steps_per_epoch):
            feature_ids, gradient = _compute_gradient(
                parameters, features.take(rows), labels[rows]
            )
            batch_params = parameters.take(feature_ids, axis=0)
            gradient += decay * batch_params
            accumulators[feature_ids] = sum_squares = accumulators.take(
                feature_ids, axis=0
            ) + np.square(gradient)
            parameters[feature_ids] = (
                batch_params - learning_rates * gradient / np.sqrt(sum_squares)
            )
    return parameters


def _compute_gradient(
    parameters: np.ndarray, features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature IDs in the batch and the gradient of the summed loss for each."""
    logits, factor_sums = compute_logits(parameters, features)
    order = np.argsort(features.numbers)
    rows = owners(features.bounds)[order]
    values = features.values[order, None]
    gradients = np.pad(factor_sums, ((0, 0), (1, 0))).take(rows, axis=0)
    gradients -= parameters.take(features.numbers[order], axis=0) * values
    gradients[:, 0] = 1
    gradients *= values * (sigmoid(logits) - labels).astype(np.float32)[rows, None]
    feature_ids, counts = np.unique(features.numbers, return_counts=True)
    return feature_ids, row_sums(gradients, lengths_to_offsets(counts))


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [F.xxhash64(F.lit(sql), F.expr(sql).cast("string")) for sql in metadata]
    return F.array(*hashes).cast("array<bigint>").alias("metadata")


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return N_STRUCTURE_FEATURES + (hashes % N_HASHED_FEATURES).astype(np.int64)

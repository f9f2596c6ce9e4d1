"""A log-bilinear language model trained with noise-contrastive estimation (NCE).

The embeddings of the context units are multiplied by position-specific matrices and summed. A
unit's score is the dot product of this predicted vector with its output embedding, plus its bias
(Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models",
ICML 2012). Each n-gram is a row of unit IDs, with the target in the last column.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from reshelve.llm.arrays import sigmoid

NGRAMS_PER_STEP = 1024
MIN_STEPS = 64
NOISE_SAMPLES = 64
LEARNING_RATE = 0.1
# Precision of the Gaussian prior (L2 penalty) on the embeddings. It matters less on large corpora.
PRIOR_PRECISION = 20.0
CONTEXTS_PER_BATCH = 2048


class LogBilinear(NamedTuple):
    inputs: np.ndarray
    mixers: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def near_unigram(
        cls, unigram: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialise a model that approximates `unigram`, using small random embeddings."""
        inputs, outputs = np.random.default_rng(seed).normal(
            0, 0.05, (2, len(unigram), dimensions)
        )
        context_weights = np.tile(np.eye(dimensions), (context, 1))
        params = inputs, context_weights, outputs, np.log(unigram)
        return cls(*(param.astype(np.float32) for param in params))

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Return the log-softmax (natural log) over all units for each context."""
        logits = self._gathered(contexts) @ self.mixers @ self.outputs.T + self.biases
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def score(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each target's log-probability, evaluating consecutive equal contexts only once."""
        is_new_context = np.r_[True, (ngrams[1:, :-1] != ngrams[:-1, :-1]).any(axis=1)]
        run_starts = np.flatnonzero(is_new_context)
        context_ids = np.cumsum(is_new_context) - 1
        scores = np.empty(len(ngrams))
        for start in range(0, len(run_starts), CONTEXTS_PER_BATCH):
            stop = start + CONTEXTS_PER_BATCH
            log_probs = self.log_probabilities(ngrams[run_starts[start:stop], :-1])
            batch = slice(*np.searchsorted(context_ids, [start, stop]))
            scores[batch] = log_probs[context_ids[batch] - start, ngrams[batch, -1]]
        return scores

    def trained(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        noise_probs: np.ndarray,
        n_corpus_tokens: int,
        rng: np.random.Generator,
    ) -> LogBilinear:
        """Return a copy trained with one AdaGrad pass over distinct n-grams, weighted by count.

        Small inputs get several passes, since one would barely update the parameters.
        """
        model = LogBilinear(*(param.copy() for param in self))
        accumulators = [np.ones_like(param) for param in self]
        weights = (counts / counts.mean()).astype(np.float32)
        steps_per_pass = math.ceil(len(ngrams) / NGRAMS_PER_STEP)
        batches = [
            rows
            for _ in range(math.ceil(MIN_STEPS / steps_per_pass))
            for rows in np.array_split(rng.permutation(len(ngrams)), steps_per_pass)
        ]
        for step, rows in enumerate(batches):
            negatives = rng.choice(len(noise_probs), NOISE_SAMPLES, p=noise_probs)
            gradients = model.gradients(
                ngrams[rows], weights[rows], negatives, noise_probs
            )
            decay = PRIOR_PRECISION * len(rows) / n_corpus_tokens
            gradients.inputs[:] += decay * model.inputs
            gradients.outputs[:] += decay * model.outputs
            learning_rate = LEARNING_RATE * (1 - step / len(batches))
            for param, gradient, accumulator in zip(model, gradients, accumulators):
                accumulator += np.square(gradient)
                param -= learning_rate * gradient / np.sqrt(accumulator)
        return model

    def gradients(
        self,
        ngrams: np.ndarray,
        weights: np.ndarray,
        negatives: np.ndarray,
        noise_probs: np.ndarray,
    ) -> LogBilinear:
        """Compute the gradients of the NCE loss, given `negatives` sampled from `noise_probs`."""
        contexts, targets = ngrams[:, :-1], ngrams[:, -1]
        embeddings = self._gathered(contexts)
        predicted = embeddings @ self.mixers
        offsets = self.biases - np.log(len(negatives) * noise_probs).astype(
            self.biases.dtype
        )
        true_logits = (
            np.einsum("ij,ij->i", predicted, self.outputs[targets]) + offsets[targets]
        )
        noise_logits = predicted @ self.outputs[negatives].T + offsets[negatives]
        true_errors = (weights * (sigmoid(true_logits) - 1))[:, None]
        noise_errors = weights[:, None] * sigmoid(noise_logits)
        pred_grads = (
            true_errors * self.outputs[targets] + noise_errors @ self.outputs[negatives]
        )
        units = np.r_[targets, negatives]
        return LogBilinear(
            self._by_unit(contexts.ravel(), pred_grads @ self.mixers.T),
            embeddings.T @ pred_grads,
            self._by_unit(
                units, np.vstack([true_errors * predicted, noise_errors.T @ predicted])
            ),
            self._by_unit(
                units, np.r_[true_errors.ravel(), noise_errors.sum(axis=0)]
            ).ravel(),
        )

    def _gathered(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs[contexts].reshape(len(contexts), -1)

    def _by_unit(self, units: np.ndarray, rows: np.ndarray) -> np.ndarray:
        width = rows.size // len(units)
        flat_indices = (units[:, None] * width + np.arange(width)).ravel()
        sums = np.bincount(flat_indices, rows.ravel(), len(self.biases) * width)
        return sums.reshape(-1, width).astype(self.biases.dtype)

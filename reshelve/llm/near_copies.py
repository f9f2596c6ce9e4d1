"""Weight labelled examples so that each group of near-duplicates counts as one example.

Two examples are near-duplicates if they have the same label and the MinHash estimate of the Jaccard
similarity of their word bigrams is at least 0.5. Signatures are computed from the full texts on the
executors, so the texts are never collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import list_array
from reshelve.llm.batches import map_rows, with_struct_fields
from reshelve.llm.words import PUNCTUATION_AND_SPACE, TokenizedTexts, hash_words

N_HASHES, N_BANDS = 96, 32
MIN_SIMILARITY = 0.5


def with_group_weights(examples: DataFrame) -> DataFrame:
    """Add `weight` to the output of `sample_labelled_texts`. Weights sum to 1 within each group."""
    with_signatures = with_struct_fields(
        examples, map_rows(F.col("text"), _compute_signatures, "signature array<int>")
    )
    table = (
        with_signatures.select("fingerprint", "label", "signature")
        .toArrow()
        .sort_by("fingerprint")
    )
    signatures = (
        table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, N_HASHES)
    )
    groups = _assign_lsh_groups(signatures, table["label"].to_numpy())
    weights = {
        "fingerprint": table["fingerprint"],
        "weight": 1 / np.bincount(groups)[groups],
    }
    weights = examples.sparkSession.createDataFrame(pa.table(weights))
    return examples.join(F.broadcast(weights), "fingerprint")


def _compute_signatures(texts: pa.Array) -> dict:
    words = TokenizedTexts.of(texts, PUNCTUATION_AND_SPACE, lower=True)
    has_words = words.lengths() > 0
    starts = words.bounds[:-1][has_words]
    hashes = hash_words(words.spellings).astype(np.uint32)[words.ids]
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[starts] = 0
    bigrams = hashes + 3 * prev_hashes
    signatures = np.zeros((len(texts), N_HASHES), np.int32)
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=N_HASHES, dtype=np.uint32) | 1
    )
    for i, multiplier in enumerate(multipliers):
        signatures[has_words, i] = np.minimum.reduceat(
            (bigrams * multiplier).view(np.int32), starts
        )
    return {
        "signature": list_array(
            signatures.ravel(), np.arange(len(texts) + 1) * N_HASHES
        )
    }


def _assign_lsh_groups(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's group ID: the lowest row index in its connected component.

    Rows in the same LSH bucket are compared only with the first row in that bucket.
    """
    edges = []
    for band in np.split(signatures, N_BANDS, axis=1):
        keys = np.column_stack([labels, band])
        _, first_indices, inverse = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        candidates = first_indices[inverse]
        rows = np.flatnonzero(
            (signatures == signatures[candidates]).mean(axis=1) >= MIN_SIMILARITY
        )
        edges += [(rows, candidates[rows]), (candidates[rows], rows)]
    (rows, candidates), groups = np.hstack(edges), np.arange(len(labels))
    while (groups[rows] != groups[candidates]).any():
        np.minimum.at(groups, rows, groups[candidates])
        groups = groups[groups]
    return groups

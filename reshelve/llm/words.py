"""Tokenize a batch of texts into word ids without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reshelve.llm.arrays import (
    flatten_list_array,
    flatten_binary_array,
    owners,
    row_sums,
)

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION_AND_SPACE = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. Each distinct word has a unique id."""

    ids: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Split texts on runs of the ASCII `separators`. `lower` lowercases only A to Z."""
        content, text_offsets = flatten_binary_array(texts)
        is_word_byte = ~byte_membership_mask(content, separators)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = text_offsets[text_offsets < len(content)]
        is_word_start[text_starts] = is_word_byte[text_starts]
        word_bytes = content.translate(_LOWER_CASE if lower else None, separators)
        words = flatten_list_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy().astype(np.int64),
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
            encoded.dictionary,
        )

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, indexed by word id, over the words of each text."""
        return row_sums(word_values[self.ids], self.bounds)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, word id, count) arrays for the distinct words of each text."""
        base = max(len(self.spellings), 1)
        pairs, counts = np.unique(
            owners(self.bounds) * base + self.ids, return_counts=True
        )
        return *np.divmod(pairs, base), counts


def byte_membership_mask(content: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def count_bytes(tokens: pa.Array, byte_set: bytes) -> np.ndarray:
    """Count the bytes of each token that are in `byte_set`."""
    content, offsets = flatten_binary_array(tokens)
    return row_sums(byte_membership_mask(content, byte_set), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
    digests = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(words))


def lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Encode every n-gram of `width` ids, giving each distinct n-gram a unique id."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = renumbered(ids[:-step] << 32 | ids[step:])
        current_width += step
    return ids


def renumbered(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

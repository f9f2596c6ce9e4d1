"""Parity sketches of shingle sets, and two candidate filters with no false negatives.

Each shingle flips the sketch bit selected by its hash. Shingles common to two sets cancel out, so
the Hamming distance between their sketches is at most the size of their symmetric difference. Sets
that meet the similarity threshold differ in at most `d` shingles, where `d` depends on their sizes.
This gives two filters:

1. Prefix filter: when split into blocks, their sketches differ in at most `d` blocks. If blocks are
   sorted in a global order, the sets share one of their first `d + 1` (the pigeonhole principle).
2. Hamming filter: when XOR-folded to any common length, their sketches differ in at most `d` bits.

A block contains only a few shingles, so it must be very wide to be selective. The sketch therefore
has 2^64 bits and is stored as the positions of its set bits. A block's key is the XOR of its
positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reshelve.llm.words import TokenizedTexts, hash_words, window_ids

MIN_BLOCKS = 16
BLOCKS_PER_DIFFERENCE = 2.5
FOLDED_BITS_PER_SHINGLE = 8

# Multipliers from the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match sets of `width`-word shingles with a Jaccard similarity of at least `percent` / 100.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def max_difference(self, size: np.ndarray | int, other_size: np.ndarray | int):
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def sketches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sketch as sorted set-bit positions, one per distinct shingle."""
        words = TokenizedTexts.of(texts, lower=True)
        ids, spans = self._padded(words)
        token_hashes = np.append(hash_words(words.spellings), np.uint64(0))[ids]
        positions = np.zeros(len(ids), np.uint64)
        for offset in range(min(self.width, len(ids))):
            positions[: len(ids) - offset] += token_hashes[offset:]
            positions ^= positions >> 31
            positions *= _HASH_MULTIPLIERS[1]
        return (_unique_values(positions[span]) for span in spans)

    def blocks(
        self, sketch: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield the block keys, block Hamming weights and prefix length for each size band.

        Band `b` covers set sizes in `[2**(b - 1), 2**b)`. A pair is compared in the band of its
        smaller set, so each set is also emitted for the bands of its smallest possible matches.
        """
        size = len(sketch)
        if not size:
            return
        prefix_xor = np.zeros(size + 1, np.uint64)
        np.bitwise_xor.accumulate(sketch, out=prefix_xor[1:])
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        for band in range(min_size.bit_length(), size.bit_length() + 1):
            max_diff = self.max_difference(2**band, 2**band * 100 // self.percent)
            n_blocks = MIN_BLOCKS + int(BLOCKS_PER_DIFFERENCE * max_diff)
            block_ids = (sketch >> 32) * np.uint64(n_blocks) >> 32
            weights = np.bincount(block_ids.view(np.int64), minlength=n_blocks)
            ends = weights.cumsum()
            salts = (
                np.arange(band << 32, (band << 32) + n_blocks, dtype=np.uint64)
                * _HASH_MULTIPLIERS[0]
            )
            keys = (
                prefix_xor[ends] ^ prefix_xor[ends - weights] ^ salts
            ) * _HASH_MULTIPLIERS[2]
            prefix_length = (
                self.max_difference(size, max_size if size < 2**band else 2**band - 1)
                + 1
            )
            yield (keys >> 1).view(np.int64), weights, prefix_length

    def verify(self, left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a match flag and the exact Jaccard similarity of each pair, without hashing."""
        ids, spans = self._padded(
            TokenizedTexts.of(pa.concat_arrays([left, right]), lower=True)
        )
        shingles = window_ids(ids, self.width)
        sets = [_unique_values(shingles[span]) for span in spans]
        pairs = list(zip(sets[: len(left)], sets[len(left) :]))
        total = np.array([len(a) + len(b) for a, b in pairs])
        union = np.array([len(_unique_values(np.concatenate(pair))) for pair in pairs])
        overlap = total - union
        return (union > 0) & (
            100 * overlap >= self.percent * union
        ), overlap / np.maximum(union, 1)

    def _padded(self, words: TokenizedTexts) -> tuple[np.ndarray, list[slice]]:
        """Pad short texts to one shingle. Return word IDs and each text's slice of shingle starts."""
        lengths = words.lengths()
        padding = np.where(lengths > 0, np.maximum(self.width - lengths, 0), 0)
        ids = np.insert(
            words.ids, np.repeat(words.bounds[1:], padding), len(words.spellings)
        )
        offsets = (words.bounds + np.r_[0, padding.cumsum()]).tolist()
        return ids, [slice(a, max(a, b - self.width + 1)) for a, b in pairwise(offsets)]


def folded(sketch: np.ndarray) -> bytes:
    """XOR-fold a sketch to a power-of-two length with at least eight bits per shingle."""
    n_bits = max(64, FOLDED_BITS_PER_SHINGLE << len(sketch).bit_length())
    bits = np.zeros(n_bits // 8, np.uint8)
    positions = (sketch >> 16).view(np.int64) % n_bits
    np.bitwise_xor.at(bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
    return bits.tobytes()


def refold_sketch(bits: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold an already folded sketch down to `n_bytes`, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bits, np.uint64).reshape(-1, n_bytes // 8)
    )


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]

"""A word-level suffix array over one shard of texts, with vectorised batch search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from reshelve.llm.arrays import owners, concat_ranges
from reshelve.llm.words import TokenizedTexts, lookup_indices, renumbered


class SuffixMatches(NamedTuple):
    """Query suffixes whose first `lengths` words match the suffix array range [`low`, `high`)."""

    suffixes: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selection: np.ndarray) -> SuffixMatches:
        return SuffixMatches(*(column[selection] for column in self))


class SuffixArray:
    """The suffixes of a shard's texts in sorted order. Matches never cross text boundaries."""

    def __init__(self, shard: TokenizedTexts):
        self._shard = shard
        n_texts = len(shard.bounds) - 1
        sentinels = len(shard.spellings) + np.arange(n_texts)
        self._ids = np.insert(shard.ids, shard.bounds[1:], sentinels)
        self._texts = owners(shard.bounds + np.arange(n_texts + 1))
        self._order = sort_suffixes(self._ids)

    def occurrences(
        self, matches: SuffixMatches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each occurrence's match index, text index and word offset within that text."""
        starts = self._order[concat_ranges(matches.low, matches.high)]
        text_indices = self._texts[starts]
        match_indices = np.repeat(
            np.arange(len(matches.low)), matches.high - matches.low
        )
        return (
            match_indices,
            text_indices,
            starts - text_indices - self._shard.bounds[text_indices],
        )

    def find(
        self, queries: TokenizedTexts, lengths: np.ndarray
    ) -> Iterator[SuffixMatches]:
        """Binary-search for the first `lengths` words of every query suffix, one word at a time."""
        query_ids, starts = self._translated(queries)
        suffixes = np.arange(len(starts))
        active_matches = SuffixMatches(suffixes, lengths, *self._everything(suffixes))
        depth = 0
        while len(active_matches.suffixes):
            target_ids = query_ids[starts[active_matches.suffixes] + depth]
            shifted_ids, (*_, low, high) = self._ids[depth:], active_matches
            low = self._bisect(
                low, high, lambda i, suffix: shifted_ids[suffix] < target_ids[i]
            )
            high = self._bisect(
                low, high, lambda i, suffix: shifted_ids[suffix] == target_ids[i]
            )
            found = active_matches._replace(low=low, high=high).take(low < high)
            depth += 1
            yield found.take(found.lengths == depth)
            active_matches = found.take(found.lengths > depth)

    def longest(self, queries: TokenizedTexts, groups: np.ndarray) -> SuffixMatches:
        """Binary-search for every query suffix, and return the first longest match in each group.

        Suffixes are compared in power-of-two steps, so very long matches add little cost.
        """
        query_ids, starts = self._translated(queries)
        ids, starts = np.r_[self._ids, query_ids], starts + len(self._ids)
        levels = _build_prefix_doubling_ids(ids, starts, len(self._ids))
        if not levels:
            return SuffixMatches(*np.empty((4, 0), np.int64))

        def sorts_before_query(i: np.ndarray, suffix: np.ndarray) -> np.ndarray:
            lcp = _common_prefix_lengths(levels, suffix, starts[i])
            return ids[suffix + lcp] < ids[starts[i] + lcp]

        ranks = self._bisect(*self._everything(starts), sorts_before_query)
        neighbors = (
            self._order.take(ranks + offset, mode="clip") for offset in (-1, 0)
        )
        lengths = np.maximum(
            *(_common_prefix_lengths(levels, suffix, starts) for suffix in neighbors)
        )
        best = argmin_per_key(groups, -lengths)
        best = best[lengths[best] > 0]

        def matches_prefix(i: np.ndarray, suffix: np.ndarray) -> np.ndarray:
            return (
                _common_prefix_lengths(levels, suffix, starts[best[i]])
                == lengths[best[i]]
            )

        low, high = self._everything(best)
        low = self._bisect(
            low, ranks[best], lambda i, suffix: ~matches_prefix(i, suffix)
        )
        return SuffixMatches(
            best, lengths[best], low, self._bisect(ranks[best], high, matches_prefix)
        )

    def _translated(self, queries: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode queries with the shard's vocabulary, and return the ids and each word's position.

        Out-of-vocabulary words and end-of-text sentinels are encoded as -1.
        """
        ids = lookup_indices(queries.spellings, self._shard.spellings)[queries.ids]
        return np.insert(ids, queries.bounds[1:], -1), np.arange(len(ids)) + owners(
            queries.bounds
        )

    def _everything(self, searches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros_like(searches), np.full_like(searches, len(self._order))

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, is_before: Callable
    ) -> np.ndarray:
        """Return, for each search, the first rank at which `is_before(search, suffix)` is false."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            search_right = is_before(active, self._order[middle])
            low[active[search_right]] = middle[search_right] + 1
            high[active[~search_right]] = middle[~search_right]
            active = active[low[active] < high[active]]
        return low


def sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The last id must be unique."""
    size = len(ids)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys, prefix_length = ids, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


def argmin_per_key(keys: np.ndarray, *order_by: np.ndarray) -> np.ndarray:
    """Return the index of each key's first row when sorted by `order_by`. Keys must be non-negative."""
    indices = np.lexsort((*reversed(order_by), keys))
    return indices[np.diff(keys[indices], prepend=-1) != 0]


def _build_prefix_doubling_ids(
    ids: np.ndarray, query_starts: np.ndarray, shard_size: int
) -> list[np.ndarray]:
    """Build n-gram ids at each position for n = 1, 2, 4... while queries and shard share an n-gram."""
    levels, ngram_ids = [], ids + 1
    while np.isin(ngram_ids[query_starts], ngram_ids[:shard_size], kind="table").any():
        levels.append(ngram_ids.astype(np.int32))
        ngram_ids = renumbered(
            ngram_ids << 32 | np.roll(ngram_ids, -(2 ** (len(levels) - 1)))
        )
    return levels


def _common_prefix_lengths(
    levels: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lcp = np.zeros_like(left)
    for power, ngram_ids in reversed(list(enumerate(levels))):
        lcp += (ngram_ids[left + lcp] == ngram_ids[right + lcp]) * 2**power
    return lcp

"""Byte-level BPE encoding and decoding, using DuckDB queries inside each Spark task.

Texts are pre-tokenized into words with a regex. The distinct words in a batch are exploded to one
row per token position. A recursive query joins these rows with the merge table and merges each
word's leftmost lowest-rank pair until no merges remain. Decoding joins ids with their bytes and
concatenates them in order. Neither direction shuffles, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession

from reshelve.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    range_mask,
    flatten_binary_array,
    flat_values,
    list_array,
    owners,
    concat_ranges,
    row_sums,
    slice_by_budget,
)
from reshelve.llm.batches import map_rows, encode_utf8, with_struct_fields
from reshelve.llm.words import lookup_indices

# Pre-tokenization regex used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")
MAX_VOCABULARY = 2**19
ROWS_PER_QUERY = 2**17
SEGMENT_BYTES = 48
# Pre-tokenization creates a Python object per word, so limit how much text is split at a time.
SPLIT_BYTES = 2**18
CACHE_BYTES = 24 * 2**20

# Each row holds a token and its successor. A pair's rank and its left token's start and stop are
# bit-packed into one integer, so the minimum per word is the leftmost lowest-rank pair. The left
# token is merged into the right token's row. Words with no mergeable pairs are marked as done.
MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state(word, start, stop, token, next, done) AS (
    SELECT word, start, start + 1, token, next, false FROM positions
    UNION ALL (
        WITH least AS (
            SELECT word, min((rank::BIGINT << 40) | (start::BIGINT << 20) | stop) AS pair
            FROM state JOIN merges USING (token, next)
            WHERE NOT done GROUP BY word
        ), best AS (
            SELECT word, (pair >> 40)::INT AS rank, ((pair >> 20) & 1048575)::INT AS start,
                   (pair & 1048575)::INT AS stop
            FROM least
        )
        SELECT word, if(t.start = best.stop, best.start, t.start), t.stop,
               if(t.start = best.stop, rank, token), if(t.stop = best.start, rank, next),
               rank IS NULL
        FROM state t LEFT JOIN best USING (word)
        WHERE NOT done AND t.start IS DISTINCT FROM best.start
    )
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

# With trained ranks, a merge never creates a lower-rank pair, so other occurrences of the leftmost
# pair would be merged next anyway. Merging them together avoids one iteration per occurrence in
# long runs such as "====". Where occurrences overlap, every other one is merged.
MERGE_WITH_REPEATS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next, done) AS (
    SELECT word, start, start + 1, token, next, false FROM positions
    UNION ALL (
        WITH least AS MATERIALIZED (
            SELECT word, start, stop, rank FROM state JOIN merges USING (token, next)
            WHERE NOT done QUALIFY rank = min(rank) OVER (PARTITION BY word)
        ), runs AS (
            SELECT *, row_number() OVER (ORDER BY start) AS n,
                   if(lag(stop) OVER (ORDER BY start) = start, 0, n) AS first
            FROM least
        ), best AS MATERIALIZED (
            SELECT start, stop, rank FROM runs QUALIFY (n - max(first) OVER (ORDER BY n)) % 2 = 0
        )
        SELECT word, coalesce(mine.start, t.start), t.stop, coalesce(mine.rank, token),
               coalesce(ahead.rank, next), word NOT IN (SELECT word FROM least)
        FROM state t
        LEFT JOIN best mine ON mine.stop = t.start
        LEFT JOIN best ahead ON ahead.start = t.stop
        WHERE NOT done AND t.start NOT IN (SELECT start FROM best)
    )
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

DECODE_SQL = """
SELECT count(*) AS n_tokens, unhex(string_agg(spelling, '' ORDER BY position)) AS content
FROM positions JOIN tokens USING (token)
GROUP BY text
ORDER BY text
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file, which has a Base64-encoded token and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(None, lines))
    }


@dataclass(frozen=True)
class BytePairTokenizer:
    """Byte-level BPE tokenizer that treats special tokens as ordinary text. Create one with `of`.

    A text's token ids are packed into one binary value as little-endian unsigned 32-bit integers,
    which training code can memory-map directly.
    """

    _tables: Broadcast
    _pattern: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> BytePairTokenizer:
        """Create a tokenizer. `ranks` must come from BPE training and include all 256 bytes.

        Matches of `pattern` must not contain a visible ASCII character followed by a space.
        """
        if len(ranks) > MAX_VOCABULARY:
            raise ValueError(f"a vocabulary may have at most {MAX_VOCABULARY} tokens")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tables = (
            pa.array(ranks.keys(), pa.large_binary()),
            np.fromiter(ranks.values(), np.int32),
            np.array(merges, np.int32).reshape(-1, 3).T,
        )
        return cls(spark.sparkContext.broadcast(tables), pattern)

    def encode(self, docs: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add `token_ids` and `n_tokens` columns. Null or empty texts produce no tokens.

        Texts and words are never truncated, and invalid UTF-8 bytes are encoded too. Pairs with
        equal rank are merged left to right. Each input row, including duplicates, produces one
        output row. Existing columns with the same names are replaced.
        """
        codec = _Codec(self._tables, self._pattern)
        schema = "token_ids binary, n_tokens bigint"
        return with_struct_fields(
            docs, map_rows(encode_utf8(text), codec.encode, schema)
        )

    def decode(self, df: DataFrame, token_ids: Column | str = "token_ids") -> DataFrame:
        """Decode token ids into a binary `decoded` column. Null ids decode to empty bytes.

        An out-of-vocabulary id fails the job, since it means the wrong vocabulary is in use.
        """
        codec = _Codec(self._tables, self._pattern)
        return with_struct_fields(
            df, map_rows(encode_utf8(token_ids), codec.decode, "decoded binary")
        )


class _Codec:
    """Executor-side encoder and decoder. Lazily opens one in-memory database per task."""

    def __init__(self, tables: Broadcast, pattern: str):
        self._tables = tables
        self._pattern = pattern
        self._known_phrases = pa.array([], pa.large_binary())
        self._known_tokens = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        vocab, ranks, merges = self._tables.value
        conn = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        conn.from_arrow(pa.table(list(merges), ["token", "next", "rank"])).create(
            "merges"
        )
        tokens = conn.from_arrow(pa.table({"token": ranks, "content": vocab}))
        tokens.select("token, hex(content) AS spelling").create("tokens")
        return conn

    @cached_property
    def _byte_tokens(self) -> np.ndarray:
        return self._tokens_of(flatten_list_array(bytes(range(256)), np.arange(257)))

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        vocab, ranks, _ = self._tables.value
        return np.bincount(ranks, pc.binary_length(vocab).to_numpy()).astype(np.int64)

    def encode(self, texts: pa.Array) -> dict:
        phrases, text_offsets = _split_before_spaces(texts)
        phrases = phrases.dictionary_encode()
        tokens = self._encode_phrases(phrases.dictionary).take(phrases.indices)
        ids, offsets = flat_values(_concat_lists(tokens, text_offsets))
        packed_ids = flatten_list_array(
            ids.astype(ID_TYPE).tobytes(), offsets * ID_TYPE.itemsize
        )
        return {"token_ids": packed_ids, "n_tokens": np.diff(offsets)}

    def decode(self, packed_ids: pa.Array) -> dict:
        content, byte_offsets = flatten_binary_array(packed_ids)
        offsets, remainders = np.divmod(byte_offsets, ID_TYPE.itemsize)
        if remainders.any():
            raise ValueError("token ids must be whole 32-bit integers")
        ids = np.frombuffer(content, ID_TYPE)
        text_ids = owners(offsets).astype(np.int32)
        indices = np.arange(len(ids), dtype=np.int32)
        positions = pa.table(
            {"text": text_ids, "position": indices, "token": ids.view(np.int32)}
        )
        chunks = []
        for start in range(0, len(ids), ROWS_PER_QUERY):
            batch = positions.slice(start, ROWS_PER_QUERY)
            decoded = self._query(DECODE_SQL, batch)
            if decoded["n_tokens"].to_numpy().sum() != len(batch):
                raise ValueError("a token id is not in the vocabulary")
            chunks.append(flatten_binary_array(decoded["content"].combine_chunks())[0])
        lengths = row_sums(self._token_lengths[ids], offsets)
        return {
            "decoded": flatten_list_array(b"".join(chunks), lengths_to_offsets(lengths))
        }

    def _query(self, sql: str, positions: pa.Table) -> pa.Table:
        self._database.register("positions", positions)
        return self._database.sql(sql).to_arrow_table()

    def _tokens_of(self, words: pa.Array) -> np.ndarray:
        """Look up the token id of each whole word, or -1 if it is not in the vocabulary."""
        vocab, ranks, _ = self._tables.value
        return np.append(ranks, np.int32(-1))[lookup_indices(words, vocab)]

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        """Encode distinct phrases. Each task caches the earliest, which include frequent ones."""
        # This argument order builds the hash table on the batch rather than on the larger cache.
        batch_indices = lookup_indices(self._known_phrases, phrases)
        indices = np.full(len(phrases), -1)
        indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        uncached = phrases.filter(indices < 0)
        indices[indices < 0] = len(self._known_phrases) + np.arange(len(uncached))
        # Arrow, Python and DuckDB use separate heaps. Release Arrow memory for the other two.
        pa.default_memory_pool().release_unused()
        encoded = [self._known_tokens]
        for batch_slice in slice_by_budget(
            pc.binary_length(uncached).to_numpy(), SPLIT_BYTES
        ):
            words, offsets = self._split(uncached[batch_slice])
            encoded.append(_concat_lists(self._encode_words(words), offsets))
        tokens = pa.concat_arrays(encoded)
        if self._known_phrases.nbytes + uncached.nbytes + tokens.nbytes <= CACHE_BYTES:
            self._known_phrases = pa.concat_arrays([self._known_phrases, uncached])
            self._known_tokens = tokens
        return tokens.take(indices)

    def _split(self, phrases: pa.Array) -> tuple[pa.Array, np.ndarray]:
        find_words = regex.compile(self._pattern).findall
        matches = [
            find_words(phrase.decode(errors="surrogateescape"))
            for phrase in phrases.to_numpy(zero_copy_only=False)
        ]
        words = [
            word.encode(errors="surrogateescape")
            for word in chain.from_iterable(matches)
        ]
        return pa.array(words, pa.large_binary()), lengths_to_offsets(
            list(map(len, matches))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        whole_word_ids = self._tokens_of(words)
        is_long = pc.binary_length(words).to_numpy() > SEGMENT_BYTES
        categories = np.where(whole_word_ids >= 0, 0, 1 + is_long)
        in_vocab, short, long = (
            np.flatnonzero(categories == category) for category in range(3)
        )
        encoded = [
            list_array(whole_word_ids[in_vocab], np.arange(len(in_vocab) + 1)),
            self._contract(words.take(short), MERGE_LEFTMOST_SQL),
            self._encode_long_words(words.take(long)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([in_vocab, short, long]))
        )

    def _encode_long_words(self, words: pa.Array) -> pa.Array:
        """Encode long words in segments, since merging is quadratic in word length.

        A split preserves the encoding if and only if its two adjacent tokens, re-encoded as one
        word, yield the same two tokens. Invalid splits are removed until none remain. In a run of
        repeats, removing a split invalidates the next, so each pass removes more subsequent splits.
        """
        content, offsets = flatten_binary_array(words)
        splits = np.union1d(offsets, np.arange(0, len(content), SEGMENT_BYTES))
        for n_passes in count():
            segments = self._contract(
                flatten_list_array(content, splits), MERGE_WITH_REPEATS_SQL
            )
            tokens, token_offsets = flat_values(segments)
            inner = np.flatnonzero(~np.isin(splits, offsets))
            left = tokens[token_offsets[inner] - 1]
            right = tokens[token_offsets[inner]]
            starts = splits[inner] - self._token_lengths[left]
            stops = splits[inner] + self._token_lengths[right]
            pairs = np.frombuffer(content, np.uint8)[
                concat_ranges(starts, stops)
            ].tobytes()
            pairs = flatten_list_array(pairs, lengths_to_offsets(stops - starts))
            reencoded, pair_offsets = flat_values(
                self._contract(pairs, MERGE_WITH_REPEATS_SQL)
            )
            is_valid = (np.diff(pair_offsets) == 2) & (
                reencoded[pair_offsets[:-1]] == left
            )
            if is_valid.all():
                return _concat_lists(segments, np.searchsorted(splits, offsets))
            invalid = np.flatnonzero(~is_valid)
            to_drop = range_mask(
                invalid, np.minimum(invalid + 4**n_passes, len(inner)), len(inner)
            )
            splits = np.delete(splits, inner[to_drop])

    def _contract(self, words: pa.Array, sql: str) -> pa.Array:
        """Apply BPE merges with the given query and return a list of token ids per word."""
        dict_encoded = words.dictionary_encode()
        content, offsets = flatten_binary_array(dict_encoded.dictionary)
        tokens = self._byte_tokens[np.frombuffer(content, np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_ids = owners(offsets).astype(np.int32)
        positions = pa.table({"word": word_ids, "token": tokens, "next": next_tokens})
        results = [positions.select(["word", "token"]).slice(0, 0)]
        for batch_slice in slice_by_budget(np.diff(offsets), ROWS_PER_QUERY):
            batch = positions[offsets[batch_slice.start] : offsets[batch_slice.stop]]
            starts = pa.array(np.arange(len(batch), dtype=np.int32))
            results.append(self._query(sql, batch.append_column("start", starts)))
        word_ids, tokens = (
            column.to_numpy() for column in pa.concat_tables(results).columns
        )
        return list_array(tokens, lengths_to_offsets(np.bincount(word_ids))).take(
            dict_encoded.indices
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases wherever a space follows a visible ASCII character."""
    content, offsets = flatten_binary_array(texts)
    data = np.frombuffer(content, np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return flatten_list_array(content, splits), np.searchsorted(splits, offsets)


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    values, list_offsets = flat_values(lists)
    return list_array(values, list_offsets[offsets])

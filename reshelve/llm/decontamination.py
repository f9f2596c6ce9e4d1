"""Detect and remove documents that overlap with a benchmark, using suffix arrays over the corpus.

Each task splits its texts into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in blocks of about `block_bytes`, each requiring one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import (
    lengths_to_offsets,
    range_mask,
    list_array,
    owners,
    concat_ranges,
    struct_array,
)
from reshelve.llm.batches import (
    map_batches,
    map_rows,
    temp_column_name,
    encode_utf8,
    with_struct_fields,
)
from reshelve.llm.suffix_arrays import SuffixArray, argmin_per_key
from reshelve.llm.words import PUNCTUATION_AND_SPACE, TokenizedTexts
from reshelve.session import materialize

WINDOW_SIZE = 10
BLOCK_BYTES = 8 * 2**20

CONTAMINATION_SCHEMA = """n_words bigint, hit_spans array<struct<start: bigint, stop: bigint>>,
    item_ids array<string>,
    longest_match struct<n_words: bigint, doc_word: bigint, item_id: string, item_word: bigint>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag documents that contain `window` consecutive words of an item, or all of a shorter item.

    `benchmark` must have `item_id` and `text` columns. Adds these columns to each document:

    - `n_words`; `hit_spans`, the zero-based ranges of matched words; `n_hit`, the number of words
      in those ranges; and `contaminated`, true if there is any match;
    - `item_ids`, the ids of the matched items as sorted strings;
    - `longest_match`, the length of the longest verbatim match and its offsets in the document and
      item, with ties broken by earliest position. Null if it is shorter than `window` words.

    Null texts have no words, and items without words never match. Duplicate item ids are reported
    once, and null ids are treated as empty strings. An empty benchmark flags no documents. Texts
    and items may have any length. Each input row, including duplicates, produces one output row.
    Existing columns with the same names are replaced.
    """
    result_col = temp_column_name("found")
    spans = F.col(result_col)["hit_spans"]
    n_hit = F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["stop"] - s["start"]
    )
    result = (
        F.col(result_col)
        .withField("n_hit", n_hit)
        .withField("contaminated", F.size(spans) > 0)
    )
    return with_struct_fields(
        _search(docs, benchmark, window, block_bytes, result_col), result
    ).drop(result_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out the documents that `find_contamination` flags and return the rest unchanged."""
    result_col = temp_column_name("found")
    annotated = _search(docs, benchmark, window, block_bytes, result_col)
    return annotated.where(F.size(F.col(result_col)["hit_spans"]) == 0).drop(result_col)


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match for each item that shares at least one word with the corpus.

    Returns `item_id`, `n_words`, `item_word`, `doc_id` and `doc_word`, with ties broken by lowest
    value in that order. Documents with a null id cannot be referenced and are excluded.
    """
    texts = docs.where("doc_id IS NOT NULL")
    values = F.struct(encode_utf8("text").alias("text"), F.col("doc_id").cast("bigint"))
    schema = "item_id string, n_words bigint, item_word bigint, doc_id bigint, doc_word bigint"
    sort_key = F.struct(
        (-F.col("n_words")).alias("rank"), "n_words", "item_word", "doc_id", "doc_word"
    )
    per_block = [
        map_batches(texts, values, partial(_longest_match_per_item, block), schema)
        for block in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    per_item = (
        reduce(DataFrame.union, per_block)
        .groupBy("item_id")
        .agg(F.min(sort_key).alias("best"))
    )
    return per_item.select("item_id", "best.*").drop("rank")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    result_col: str,
) -> DataFrame:
    """Add `result_col`, a `CONTAMINATION_SCHEMA` struct with the merged results of all blocks."""
    if window < 1:
        raise ValueError("a window needs at least one word")

    def search_block(block: Broadcast, name: str) -> Column:
        search = partial(_search_shard, block, window)
        return F.struct(
            map_rows(encode_utf8("text"), search, CONTAMINATION_SCHEMA).alias(name)
        )

    blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)
    block_col = temp_column_name("more")
    annotated = with_struct_fields(docs, search_block(next(blocks), result_col))
    for block in blocks:
        unmerged = with_struct_fields(
            materialize(annotated, "searched"), search_block(block, block_col)
        )
        annotated = unmerged.withColumn(
            result_col, _merge_findings(F.col(result_col), F.col(block_col))
        ).drop(block_col)
    return annotated


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the item ids and tokenized texts in one or more blocks, each sorted by id."""
    items = benchmark.select(
        F.expr("coalesce(string(item_id), '') AS item_id"),
        encode_utf8("text").alias("text"),
    )
    n_bytes = items.selectExpr("sum(octet_length(item_id) + length(text) + 1)").first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        table = block.distinct().toArrow().sort_by("item_id")
        words = _tokenize(table["text"].combine_chunks())
        yield benchmark.sparkSession.sparkContext.broadcast(
            (table["item_id"].combine_chunks(), vars(words))
        )


def _merge_findings(a: Column, b: Column) -> Column:
    """Merge the contamination results of two benchmark blocks."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        extended = last.withField("stop", F.greatest(last["stop"], span["stop"]))
        merged = F.array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
        return F.when(last["stop"] >= span["start"], merged).otherwise(
            F.array_append(spans, span)
        )

    spans = F.sort_array(F.concat(a["hit_spans"], b["hit_spans"]))
    matches = a["longest_match"], b["longest_match"]
    ranked = [
        F.when(m.isNotNull(), F.struct(-m["n_words"], m.alias("match")))
        for m in matches
    ]
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(spans, F.slice(spans, 1, 0), merge_span).alias("hit_spans"),
        F.sort_array(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"),
        F.least(*ranked)["match"].alias("longest_match"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, PUNCTUATION_AND_SPACE, lower=True)


class _BenchmarkBlock:
    """A block of benchmark items. Ids are dictionary-encoded, preserving their sort order."""

    def __init__(self, block: Broadcast):
        item_ids, words = block.value
        dict_encoded = item_ids.dictionary_encode()
        self.words = TokenizedTexts(**words)
        self.names = dict_encoded.dictionary
        self.numbers = dict_encoded.indices.to_numpy().astype(np.int64)
        self.suffix_rows = owners(self.words.bounds)


def _search_shard(block: Broadcast, window: int, texts: pa.Array) -> dict:
    items = _BenchmarkBlock(block)
    shard = _tokenize(texts)
    index = SuffixArray(shard)
    lengths = np.minimum(items.words.lengths(), window)[items.suffix_rows]
    is_hit = np.zeros(len(shard.ids), bool)
    text_item_pairs = [np.empty(0, np.int64)]
    for hits in index.find(items.words, lengths):
        if len(hits.suffixes):
            # Deduplicate windows shared by multiple items so each is located only once.
            _, first_indices, windows = np.unique(
                hits.low, return_index=True, return_inverse=True
            )
            hit_windows, hit_texts, word_offsets = index.occurrences(
                hits.take(first_indices)
            )
            starts = shard.bounds[hit_texts] + word_offsets
            is_hit |= range_mask(starts, starts + hits.lengths[0], len(is_hit))
            item_codes = items.numbers[items.suffix_rows[hits.suffixes]]
            text_item_pairs.append(
                _find_text_item_pairs(hit_windows, hit_texts, windows, item_codes)
            )

    text_indices, item_codes = np.divmod(
        np.unique(np.concatenate(text_item_pairs)), 2**32
    )
    span_texts, starts, stops = _find_hit_spans(is_hit, shard.bounds)
    passages = TokenizedTexts(
        shard.ids[is_hit], lengths_to_offsets(stops - starts), shard.spellings
    )
    matched_texts, matches = _longest_match_per_text(
        items, passages, span_texts, starts, window
    )
    rows = np.arange(len(texts) + 1)
    return {
        "n_words": shard.lengths(),
        "hit_spans": list_array(
            struct_array(start=starts, stop=stops), span_texts.searchsorted(rows)
        ),
        "item_ids": list_array(
            items.names.take(item_codes), text_indices.searchsorted(rows)
        ),
        "longest_match": matches.take(pc.index_in(rows[:-1], pa.array(matched_texts))),
    }


def _longest_match_per_text(
    items: _BenchmarkBlock,
    passages: TokenizedTexts,
    texts: np.ndarray,
    starts: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, pa.Array]:
    """Find each text's longest match. `passages` are the hit spans, at `starts` in `texts`."""
    index = SuffixArray(items.words)
    spans = owners(passages.bounds)
    hits = index.longest(passages, texts[spans])
    hits = hits.take(hits.lengths >= min_words)
    hit_indices, rows, item_words = index.occurrences(hits)
    first = argmin_per_key(hit_indices, items.numbers[rows], item_words)
    spans = spans[hits.suffixes]
    matches = struct_array(
        n_words=hits.lengths,
        doc_word=starts[spans] + hits.suffixes - passages.bounds[spans],
        item_id=items.names.take(items.numbers[rows[first]]),
        item_word=item_words[first],
    )
    return texts[spans], matches


def _longest_match_per_item(block: Broadcast, docs: pa.StructArray) -> dict:
    items = _BenchmarkBlock(block)
    index = SuffixArray(_tokenize(docs.field(0)))
    hits = index.longest(items.words, items.suffix_rows)
    hit_indices, text_indices, doc_words = index.occurrences(hits)
    doc_ids = docs.field(1).to_numpy()[text_indices]
    rows = items.suffix_rows[hits.suffixes]
    first = argmin_per_key(hit_indices, doc_ids, doc_words)
    return {
        "item_id": items.names.take(items.numbers[rows]),
        "n_words": hits.lengths,
        "item_word": hits.suffixes - items.words.bounds[rows],
        "doc_id": doc_ids[first],
        "doc_word": doc_words[first],
    }


def _find_text_item_pairs(
    text_windows: np.ndarray,
    texts: np.ndarray,
    item_windows: np.ndarray,
    items: np.ndarray,
) -> np.ndarray:
    """Join texts and items on shared windows, bit-packing each pair into one integer."""
    text_windows, texts = np.divmod(np.unique(text_windows << 32 | texts), 2**32)
    item_windows, items = np.divmod(np.unique(item_windows << 32 | items), 2**32)
    starts, stops = (
        item_windows.searchsorted(text_windows, side) for side in ("left", "right")
    )
    return np.repeat(texts, stops - starts) << 32 | items[concat_ranges(starts, stops)]


def _find_hit_spans(
    is_hit: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index of each span of matched words, and its start and stop in that text."""
    padded_mask = np.insert(is_hit, offsets, False).astype(np.int8)
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    starts, stops = (np.flatnonzero(np.diff(padded_mask) == delta) for delta in (1, -1))
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    return (
        text_indices,
        starts - text_starts[text_indices],
        stops - text_starts[text_indices],
    )

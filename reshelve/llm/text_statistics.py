"""Compute document-level word, line, character and repetition counts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from reshelve.llm.arrays import range_mask, owners, row_sums
from reshelve.llm.batches import map_rows, encode_utf8
from reshelve.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    count_bytes,
    renumbered,
    window_ids,
)

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
# In UTF-8, every byte outside this range starts a code point.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 8

SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_stutters bigint"""


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over whitespace-delimited words. All are 0 for a null text.

    - `n_words` and `word_chars`: words, and the code points in them.
    - `n_symbols` and `n_capitals`: characters in `SYMBOLS`, and uppercase letters A to Z.
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.
    - `n_stutters`: words identical to the preceding word.
    """
    return map_rows(encode_utf8(text), _compute_all_statistics, SCHEMA)


def count_structure(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute all `text_statistics` counts except the expensive `n_repeat_words`."""
    lines = TokenizedTexts.of(texts, b"\n")
    has_word = count_bytes(lines.spellings, WHITE_SPACE) < _byte_lengths(
        lines.spellings
    )
    text_indices, line_ids, _ = lines.frequencies()
    n_lines = lines.total(has_word)
    n_distinct_lines = np.bincount(
        text_indices[has_word[line_ids]], minlength=len(texts)
    )
    repeats_previous = np.diff(words.ids, prepend=-1) == 0
    repeats_previous[words.bounds[:-1][words.lengths() > 0]] = False
    n_chars = _byte_lengths(words.spellings) - count_bytes(
        words.spellings, UTF8_CONTINUATION_BYTES
    )
    return {
        "n_words": words.lengths(),
        "word_chars": words.total(n_chars),
        "n_symbols": words.total(count_bytes(words.spellings, SYMBOLS)),
        "n_capitals": words.total(count_bytes(words.spellings, CAPITALS)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_stutters": row_sums(repeats_previous, words.bounds),
    }


def _compute_all_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    # Scope word ids to each text so that n-grams cannot match between texts or across a boundary.
    ngram_ids = window_ids(
        renumbered(owners(words.bounds) << 32 | words.ids), REPEAT_WINDOW
    )
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = range_mask(starts, starts + REPEAT_WINDOW, len(words.ids))
    return count_structure(texts, words) | {
        "n_repeat_words": row_sums(is_repeated, words.bounds)
    }


def _byte_lengths(tokens: pa.Array) -> np.ndarray:
    return pc.binary_length(tokens).to_numpy()

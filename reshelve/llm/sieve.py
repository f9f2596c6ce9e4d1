"""Join wide rows against a large key set, shuffling only the rows that may match.

A key set too large to broadcast is summarised as a blocked Bloom filter (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007): a bit array of at most 32 MB, in
which each key sets one bit in each word of one block. An exact join follows, so false positives
increase the shuffle size but never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.columns import quoted
from reshelve.llm.batches import temp_column_name
from reshelve.session import MaterializedTable, materialize

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 2**19


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys` and rows whose `key` definitely is not.

    `keys` is scanned twice. The false positive rate is about 1% at 25 million keys, and approaches
    100% at ten times as many.
    """
    n_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, max_blocks)
    block_id = F.expr(f"pmod(xxhash64({quoted(key)}), {n_blocks})")
    masks = [
        F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, {quoted(key)}), {6 * word_index}) & 63))"
        )
        for word_index in range(WORDS_PER_BLOCK)
    ]
    block_col = temp_column_name("block")
    words_col = temp_column_name("words")
    blocks = keys.groupBy(block_id.alias(block_col)).agg(
        F.array(*map(F.bit_or, masks)).alias(words_col)
    )
    joined = df.join(
        F.broadcast(materialize(blocks, "sieve")), block_id == F.col(block_col), "left"
    )
    may_match = F.col(words_col).isNotNull()
    for word_index, mask in enumerate(masks):
        may_match &= F.col(words_col)[word_index].bitwiseAND(mask) != 0
    return joined.where(may_match).drop(block_col, words_col), joined.where(
        ~may_match
    ).drop(block_col, words_col)


def anti_join_keys(df: DataFrame, keys: MaterializedTable, key: str) -> DataFrame:
    """Return the rows of `df` whose `key` is not in `keys`, unchanged."""
    right_key = temp_column_name("key")
    right = keys.joinable.select(F.col(key).alias(right_key))
    join_condition = F.col(key) == F.col(right_key)
    if keys.is_small:
        return df.join(right, join_condition, "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, keys.rows, key)
    return unmatched.union(candidates.join(right, join_condition, "left_anti"))


def join_one_per_key(df: DataFrame, keys: MaterializedTable, key: str) -> DataFrame:
    """Inner join each row of `keys` to one arbitrary row of `df` with the same `key`.

    Map-side deduplication emits one row per key from each task, and the join reuses that shuffle.
    """
    if keys.is_small:
        return df.join(keys.joinable, key).dropDuplicates([key])
    candidates, _ = split_by_bloom_filter(df, keys.rows, key)
    return candidates.dropDuplicates([key]).join(keys.rows.hint("merge"), key)

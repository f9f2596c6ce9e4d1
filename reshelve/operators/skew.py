"""Many-to-one joins on skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
That does not apply when one side is aggregated by the join key, which is the usual case here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.columns import quoted
from reshelve.session import parallelism

SALT = "_salt"
SALTS_PER_TASK = 4


def salt(salt_cols: Sequence[str], n_salts: int) -> Column:
    """Return a salt in [0, n_salts). Hashing keeps it deterministic across task retries."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` to `lookup_df` (one row per key), salting keys to distribute rows across tasks.

    `salt_cols` must distinguish rows with the same key. Lookup rows are replicated only for the
    salts their key actually uses, which avoids inflating rare keys. `df` is evaluated a second
    time for just the key and salt columns.
    """
    n_salts = SALTS_PER_TASK * parallelism(df.sparkSession)
    salted = df.withColumn(SALT, salt(salt_cols, n_salts))
    salted_lookup = salted.select(*key, SALT).distinct().join(lookup_df, list(key))
    return restore_column_order(
        salted.join(salted_lookup, [*key, SALT], how), df, lookup_df
    )


def disable_broadcast(documents: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting `documents`.

    Nested documents are much larger in memory than on disk, so the planner underestimates them.
    """
    return documents.hint("merge")


def restore_column_order(joined: DataFrame, *input_dfs: DataFrame) -> DataFrame:
    """Restore the input column order, since joining by name moves the join keys to the front."""
    return joined.select(
        *dict.fromkeys(quoted(name) for df in input_dfs for name in df.columns)
    )

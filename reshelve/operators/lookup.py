"""Enrich documents from database tables, with joins instead of a query per document."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.columns import ID, quoted
from reshelve.errors import DuplicateKeyError
from reshelve.operators.running import OrderedGroups
from reshelve.operators.skew import SALT, restore_column_order, salt, salted_join
from reshelve.session import (
    MAX_BROADCAST_BYTES,
    MaterializedTable,
    parallelism,
    total_bytes,
)

MIN_STREAM_SALTS = 16


class Lookup:
    """A lookup table with one row per key. A single pass checks uniqueness and measures its size."""

    def __init__(
        self,
        table: DataFrame,
        key: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.key = list(key)
        self.table = table.dropna(subset=self.key)
        n_bytes, duplicate_key = (
            self.table.groupBy(*key)
            .agg(
                total_bytes(table.columns).alias("_bytes"), F.count("*").alias("_rows")
            )
            .agg(F.sum("_bytes"), F.max(F.when(F.expr("_rows > 1"), F.struct(*key))))
            .first()
        )
        if duplicate_key is not None:
            raise DuplicateKeyError(
                f"the lookup table has several rows for {duplicate_key.asDict()}"
            )
        self.is_small = (n_bytes or 0) <= max_broadcast_bytes

    def attach(
        self, df: DataFrame, field: str, spread_by: Sequence[str] = (ID,)
    ) -> DataFrame:
        """Add the matching lookup row as the struct column `field`, or null if there is no match.

        A small table is broadcast. Otherwise the join is salted on the `spread_by` columns to
        distribute rows with the same join key across tasks.
        """
        value_columns = [
            quoted(name) for name in self.table.columns if name not in self.key
        ]
        table = self.table.select(*self.key, F.struct(*value_columns).alias(field))
        if self.is_small:
            return restore_column_order(
                df.join(F.broadcast(table), self.key, "left"), df, table
            )
        if not df.isStreaming:
            return salted_join(df, table, self.key, spread_by)
        # A stream's salt values are not known in advance, so replicate the table for every salt.
        # The square root of the task count balances replication cost against hot-key skew.
        n_salts = max(MIN_STREAM_SALTS, math.isqrt(parallelism(df.sparkSession)))
        replicated = table.withColumn(
            SALT, F.expr(f"explode(sequence(0L, {n_salts - 1}))")
        )
        salted = df.withColumn(SALT, salt(spread_by, n_salts))
        return restore_column_order(
            salted.join(replicated, [*self.key, SALT], "left"), df, table
        )


class KeySet(MaterializedTable):
    """A materialized set of distinct keys with a known size, used to filter large tables."""

    def __init__(self, keys: DataFrame, max_broadcast_bytes: int | None = None):
        super().__init__(keys.distinct(), "keys", max_broadcast_bytes)

    @property
    def keys(self) -> DataFrame:
        """The keys as the right side of a join, with a broadcast hint if the set is small."""
        return self.joinable

    def pick(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Filter `df` to rows whose key is in this set, using a join that tolerates hot keys."""
        if self.is_small:
            return restore_column_order(
                df.join(self.keys, self.rows.columns, "left_semi"), df
            )
        return salted_join(df, self.rows, self.rows.columns, spread_by, "inner")


def join_as_of(
    requests: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_column: str,
    tiebreaker: str,
    field: str,
) -> DataFrame:
    """Add the latest history row for each request's key, as of its time, as the struct `field`.

    Both sides must have the `key` columns and `time_column`, and requests must be distinct. Ties
    between history rows are resolved by the highest `tiebreaker`. The two sides are unioned and
    ordered by time, which avoids a many-to-many join of requests and history rows on hot keys.
    """
    value_columns = [
        name for name in history.columns if name not in (*key, time_column, tiebreaker)
    ]
    request_columns = [
        name for name in requests.columns if name not in (*key, time_column)
    ]
    history_events = history.dropna(subset=[*key, time_column]).select(
        *key,
        time_column,
        F.col(tiebreaker).alias("_tie"),
        F.struct(time_column, tiebreaker, *value_columns).alias("_entry"),
    )
    # `_request` is null for history rows, so they sort before requests with the same time.
    request_events = requests.select(
        *key, time_column, F.struct(*request_columns).alias("_request")
    )
    timeline = history_events.unionByName(request_events, allowMissingColumns=True)
    return (
        OrderedGroups.of(timeline, key, [time_column, "_request", "_tie"])
        .max_before(field, F.col("_entry"))
        .rows()
        .where("_request IS NOT NULL")
        .select("_request.*", *key, time_column, field)
    )


def nest_children(
    parents: DataFrame, children: DataFrame, key: Sequence[str], field: str
) -> DataFrame:
    """Add a sorted array of child rows to each parent, or an empty array if it has none.

    Orphaned children are filtered out before aggregation, so arrays are built only for parents
    that exist.
    """
    child = F.struct(*(quoted(name) for name in children.columns if name not in key))
    child_arrays = (
        children.join(parents.select(*key), list(key), "left_semi")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list(child)).alias(field))
    )
    joined = restore_column_order(
        parents.join(child_arrays, list(key), "left"), parents, child_arrays
    )
    return joined.withColumn(field, F.coalesce(field, F.array()))

"""Running aggregates and row numbers over ordered groups of any size.

A standard window processes a whole group in one task. This module instead range-partitions rows
into blocks of roughly equal size, regardless of group boundaries. Windows are evaluated within
each block, and a group that spans blocks carries its running aggregate over to the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reshelve.functions.json_text import TIMESTAMP_FORMAT_OPTIONS
from reshelve.functions.nested import with_computed_column
from reshelve.session import parallelism

BLOCKS_PER_TASK = 8
MAX_BLOCKS = 2**15
SAMPLES_PER_BLOCK = 16

_GROUP = "_group"
_SORT_KEY = "_sort_place"
_BLOCK = "_block"
_CARRY_OVER = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered ascending with nulls first within each group. Construct with `of`."""

    _rows: DataFrame
    _order: Sequence[str]
    # True for rows whose group contains a block boundary. Only these groups can span blocks.
    _may_span: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        sample_source: tuple[DataFrame, int] | None = None,
    ) -> OrderedGroups:
        """Partition `df` into blocks. `order_cols` must uniquely identify rows within a group.

        The group and order columns are read several times, so materialize expensive inputs first.
        `sample_source` optionally provides a cheaper DataFrame to sample boundaries from, with its
        approximate row count. It should include all large groups.
        """
        # The constant puts all rows in one group when there are no grouping columns.
        group_key = F.struct(F.lit(0).alias("_all"), *group_cols)
        sort_key = F.struct(_GROUP, *order_cols)
        population, n_rows = sample_source or (df, df.count())
        sort_keys = population.withColumn(_GROUP, group_key).select(
            sort_key.alias("place")
        )
        boundaries, group_hashes = _sample_block_boundaries(sort_keys, n_rows)
        df = df.withColumn(_GROUP, group_key)
        hash_literals = ", ".join(f"{value}L" for value in group_hashes)
        may_span = F.expr(
            f"xxhash64({_GROUP}) IN ({hash_literals})" if boundaries else "false"
        )
        # Groups without a boundary get a null sort key, so they remain unsplit in block 0.
        keyed = df.withColumn(_SORT_KEY, F.when(may_span, sort_key))
        return cls(
            _with_block_ids(keyed, boundaries).drop(_SORT_KEY), order_cols, may_span
        )

    def sum_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the sum of `value` over the group's preceding rows, or 0 if there are none."""
        return self._before(
            output_col, value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def max_before(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the maximum `value` over the group's preceding rows. Keep `value` small in size."""
        return self._before(output_col, value, F.max, F.greatest)

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        return replace(self, _rows=self._rows.withColumn(name, value))

    def rows(self) -> DataFrame:
        return self._rows.drop(_GROUP, _BLOCK)

    def _before(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[str, str], Column],
    ) -> OrderedGroups:
        # One row per boundary plus one per group containing a boundary: at most 2 * MAX_BLOCKS.
        carry_over = (
            self._rows.where(self._may_span)
            .groupBy(_GROUP, _BLOCK)
            .agg(aggregate(value).alias(_CARRY_OVER))
            .withColumn(
                _CARRY_OVER,
                aggregate(_CARRY_OVER).over(Window.partitionBy(_GROUP).orderBy(_BLOCK)),
            )
            .selectExpr(_GROUP, f"{_BLOCK} + 1 AS {_BLOCK}", _CARRY_OVER)
        )
        preceding_window = (
            Window.partitionBy(_BLOCK, _GROUP)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = (
            self._rows.withColumn(output_col, aggregate(value).over(preceding_window))
            .join(F.broadcast(carry_over), [_BLOCK, _GROUP], "left")
            .withColumn(output_col, combine(output_col, _CARRY_OVER))
            .drop(_CARRY_OVER)
        )
        return replace(self, _rows=df)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add zero-based row numbers within each group, or globally if `group_cols` is empty.

    Pass the total row count as `n_rows`, if known, to avoid a scan.
    """
    sample_source = None if n_rows is None else (df, n_rows)
    return (
        OrderedGroups.of(df, group_cols, order_cols, sample_source)
        .sum_before(output_col, F.lit(1))
        .rows()
    )


def _sample_block_boundaries(
    sort_keys: DataFrame, n_rows: int
) -> tuple[list[str], list[int]]:
    """Return the blocks' sorted lower bounds as JSON, and the hashes of their groups.

    Sampling affects only how balanced the blocks are, never correctness.
    """
    n_blocks = min(MAX_BLOCKS, BLOCKS_PER_TASK * parallelism(sort_keys.sparkSession))
    fraction = min(1.0, n_blocks * SAMPLES_PER_BLOCK / max(n_rows, 1))
    is_boundary = f"(place, i) -> (i + 1) % {SAMPLES_PER_BLOCK} = 0"
    return (
        sort_keys.sample(fraction, seed=0)
        .selectExpr(f"filter(sort_array(collect_set(place)), {is_boundary}) AS cuts")
        .selectExpr(f"slice(cuts, 1, {MAX_BLOCKS - 1}) AS cuts")
        .select(
            F.transform(
                "cuts", lambda boundary: F.to_json(boundary, TIMESTAMP_FORMAT_OPTIONS)
            ),
            F.expr(f"array_distinct(transform(cuts, cut -> xxhash64(cut.{_GROUP})))"),
        )
        .first()
    )


def _with_block_ids(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign block ids by binary search over `boundaries`, using one projection per bit."""
    block_id = F.col(_BLOCK)
    sort_key = F.col(_SORT_KEY)
    array_type = ArrayType(df.schema[_SORT_KEY].dataType)
    df = df.withColumn(_BLOCK, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), array_type, TIMESTAMP_FORMAT_OPTIONS),
            block_id,
        )
        df = df.withColumn(
            _BLOCK, block_id * 2 + F.when(midpoint <= sort_key, 1).otherwise(0)
        )
    return with_computed_column(df, _BLOCK, block_id)

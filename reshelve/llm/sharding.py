"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own permutation of the slots of a prime-sized lookup table. Shards take turns
claiming the first free slot in their permutation (Eisenbud et al., "Maglev", NSDI 2016). This
balances slots evenly across shards, and adding or removing a shard remaps few other slots.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.llm.batches import temp_column_name

# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 2**21
MIN_SLOTS = 2**16
SLOTS_PER_SHARD = 100


@dataclass(frozen=True)
class ShardTable:
    """Lookup table from slot to shard. Build one with `fill`."""

    owners: np.ndarray

    @classmethod
    def fill(
        cls, shards: Sequence[int] | Mapping[int, float], n_slots: int | None = None
    ) -> ShardTable:
        """Build a lookup table from shard ids, or from a mapping of ids to positive weights.

        Slots are allocated in proportion to weight. `n_slots` must be prime. Keep it fixed when
        the shards change, or nearly all documents will be reassigned.
        """
        weights = shards if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        if not weights or min(weights.values()) <= 0:
            raise ValueError(
                "there must be at least one shard, and weights must be positive"
            )
        target_size = min(
            max(MIN_SLOTS, SLOTS_PER_SHARD * len(weights)), MAX_SLOTS // 2
        )
        n_slots = n_slots or next(filter(_is_prime, count(target_size)))
        if not len(weights) <= n_slots <= MAX_SLOTS or not _is_prime(n_slots):
            raise ValueError(
                f"the slots must be a prime from {len(weights)} to {MAX_SLOTS}"
            )

        slot_to_shard: list[int | None] = [None] * n_slots
        heap = sorted(
            (1 / weight, shard, 1, *get_offset_and_skip(shard, n_slots))
            for shard, weight in weights.items()
        )
        for _ in range(n_slots):
            _, shard, turn, slot, skip = heap[0]
            while slot_to_shard[slot] is not None:
                slot = (slot + skip) % n_slots
            slot_to_shard[slot] = shard
            heapq.heapreplace(
                heap, ((turn + 1) / weights[shard], shard, turn + 1, slot, skip)
            )
        return cls(np.array(slot_to_shard, np.int32))

    def assign(self, docs: DataFrame, key: Column | str = "doc_id") -> DataFrame:
        """Add `slot` and `shard` columns using one hash and one lookup per row, with no shuffle.

        The key is cast to string before hashing, so its type does not matter. Rows with equal keys
        share a shard, as do all rows with a null key. Other columns never affect the assignment.
        Returns one row per input row, overwriting any existing `slot` or `shard` column.
        """
        key = F.col(key) if isinstance(key, str) else key
        slot = F.pmod(F.xxhash64(key.cast("string")), F.lit(len(self.owners))).cast(
            "int"
        )
        slot_col = temp_column_name("slot")
        shard_col = temp_column_name("shard")
        table = pa.table(
            {
                slot_col: np.arange(len(self.owners), dtype=np.int32),
                shard_col: self.owners,
            }
        )
        lookup = F.broadcast(docs.sparkSession.createDataFrame(table))
        return (
            docs.join(lookup, slot == F.col(slot_col))
            .drop("slot", "shard")
            .withColumnsRenamed({slot_col: "slot", shard_col: "shard"})
        )

    def moves(
        self, docs: DataFrame, target: ShardTable, key: Column | str = "doc_id"
    ) -> DataFrame:
        """Return the rows that `target` reassigns, with their `old_shard` and new `shard`."""
        current = (
            self.assign(docs, key)
            .drop("old_shard")
            .withColumnRenamed("shard", "old_shard")
        )
        return target.assign(current, key).where("shard != old_shard")

    def write(
        self, docs: DataFrame, path: str, key: Column | str = "doc_id"
    ) -> DataFrame:
        """Write Parquet files partitioned by `shard`, and return a DataFrame that reads them.

        `path` must not exist yet. A shard too large for one task, for example because of key skew,
        is split across several tasks. Empty shards get no `shard=N` directory.
        """
        assigned = self.assign(docs, key)
        assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
        return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def get_offset_and_skip(shard: int, n_slots: int) -> tuple[int, int]:
    """Return a shard's permutation offset and skip. With prime `n_slots`, any skip visits all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    return (
        int.from_bytes(digest[:8]) % n_slots,
        int.from_bytes(digest[8:16]) % (n_slots - 1) + 1,
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )

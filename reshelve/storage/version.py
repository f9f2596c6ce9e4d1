"""Snapshot metadata for a collection, as stored in its version files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Part:
    """A data folder and its known statistics. Relative paths resolve against the store root."""

    folder: str
    rows: int | None = None
    key_bytes: int | None = None
    buckets: int | None = None


@dataclass(frozen=True)
class Version:
    """A collection snapshot: the `base` documents with `changes` applied in order."""

    number: int
    schema: StructType
    key: Sequence[str]
    format: str
    options: Mapping[str, str]
    settings: Mapping[str, object] = field(default_factory=dict)
    base: Sequence[Part] = ()
    changes: Sequence[Part] = ()
    # Checkpoint values that jobs commit with their data so they can resume after a restart.
    progress: Mapping[str, object] = field(default_factory=dict)
    # Row counts and quarantine location for the write that produced this version.
    written: int = 0
    rejected: int = 0
    quarantine: str | None = None
    quarantine_schema: str | None = None

    @property
    def is_blank(self) -> bool:
        return not (self.base or self.changes)

    @property
    def size(self) -> int | None:
        """The document count, or None if it cannot be determined from metadata."""
        row_counts = [part.rows for part in self.base]
        return None if self.changes or None in row_counts else sum(row_counts)

    @property
    def n_partitions(self) -> int | None:
        return self.settings.get("partitions")

    @property
    def partition_key(self) -> Sequence[str]:
        return self.settings.get("partition_by", self.key)

    def emptied(self, schema: StructType) -> Version:
        return replace(self, schema=schema, base=(), changes=())

    def with_part(self, part: Part) -> Version:
        """Add `part` as a change set if its keys may overlap existing data, or else to the base."""
        if self.key and not self.is_blank:
            return replace(self, changes=[*self.changes, part])
        return replace(self, base=[*self.base, part])

    def without_outcome(self) -> Version:
        return replace(
            self, written=0, rejected=0, quarantine=None, quarantine_schema=None
        )

    def to_json(self) -> dict:
        return asdict(replace(self, schema=self.schema.jsonValue()))

    @classmethod
    def from_json(cls, data: dict) -> Version:
        parts = {
            name: [Part(**part) for part in data[name]] for name in ("base", "changes")
        }
        data = {name: value for name, value in data.items() if name != "name"}
        return cls(**{**data, **parts, "schema": StructType.fromJson(data["schema"])})

"""A versioned collection of keyed documents that can be rewritten while it is being read.

Spark cannot overwrite files that the same plan reads, and partial writes must not be visible.
Every write therefore goes to a new folder and is committed by publishing a small version file
that references it. Files are never overwritten or deleted.

A keyed write stores only its changes, so its cost is independent of the collection's size.
Changes are merged on read with an anti join until `compact` merges them into the base.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from reshelve.columns import IS_DELETED, ID, REJECT_REASON, document_schema, quoted
from reshelve.errors import (
    MissingCollectionError,
    DuplicateKeyError,
    SchemaConflictError,
)
from reshelve.functions import schemas
from reshelve.session import MAX_BROADCAST_BYTES, total_bytes
from reshelve.storage import buckets
from reshelve.storage.files import Folder, VersionFiles
from reshelve.storage.version import Part, Version

log = logging.getLogger(__name__)

MAX_CHANGE_SETS = 8

_KIND = "stored_as"
_PARTITION = "key_range"


class Collection:
    """A handle to a collection that may not exist yet. Get one from `Store.collection`.

    Supports concurrent readers but only one writer at a time. All writes quarantine rows with a
    `_reason`. `onto` is the version the rows were derived from, for optimistic concurrency: the
    write fails if a newer one has been committed. `progress` is committed atomically with the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        home: str,
        name: str,
        format: str,
        options: Mapping[str, str],
    ):
        self.spark = spark
        self.name = name
        self.location = f"{root.path}/{home}"
        self._root = root
        self._home = home
        self._format = format
        self._options = options
        self._versions = VersionFiles(root, f"{home}/versions")

    # Metadata

    def exists(self) -> bool:
        return self._versions.has(1)

    def create(
        self,
        schema: StructType | str,
        key: Sequence[str] = (ID,),
        settings: Mapping[str, object] | None = None,
    ) -> bool:
        """Create an empty collection if it does not exist. Return whether it was created.

        The `buckets` setting buckets the base by key, so later reads and writes need not shuffle
        it. Alternatively, `partitions` hash-partitions all rows into that many folders by the key
        or the `partition_by` columns, which enables partition pruning for key lookups and slice
        reads.
        """
        if self.exists():
            return False
        self._publish(self._blank(schema, key, settings))
        return True

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        number = number or self._versions.last_number()
        if not number:
            raise MissingCollectionError(
                f"no collection {self.name!r} in {self._root.path}"
            )
        return Version.from_json(self._versions.read(number))

    def history(self, since: int = 1) -> Iterator[Version]:
        """Iterate over all versions starting at `since`, oldest first."""
        return map(self.version, range(since, self._versions.last_number() + 1))

    def configure(self, **settings: object) -> Version:
        """Add or update settings. Partitioning cannot be changed."""
        if settings.keys() & {"partitions", "partition_by"}:
            raise ValueError("partitions are fixed when a collection is created")
        current = self.version().without_outcome()
        return self._publish(
            replace(current, settings={**current.settings, **settings})
        )

    # Reading

    def read(
        self, version: Version | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read all documents, or only those matching `keys` on a full or partial key.

        The result is a snapshot and is not affected by later writes.
        """
        version = version or self.version()
        if (
            keys is None
            or not version.n_partitions
            or {*version.partition_key} - {*keys.columns}
        ):
            return self._read(version, keys)
        partitions_df = keys.select(
            _hash_range_partition(version, version.n_partitions)
        ).distinct()
        return self._read(
            version, keys, [number for (number,) in partitions_df.collect()]
        )

    def partitions_of(self, keys: DataFrame, version: Version) -> list[int] | None:
        """Return the partitions to scan for `keys`, or None if pruning is not possible.

        `version` must contain a row for every key, so the partitions can be listed from its folder
        names. `keys` is only evaluated if `version` has no data.
        """
        if not version.n_partitions or {*version.partition_key} - {*keys.columns}:
            return None
        if version.is_blank:
            return keys.agg(
                F.collect_set(_hash_range_partition(version, version.n_partitions))
            ).first()[0]
        paths = [self._path(part.folder) for part in (*version.base, *version.changes)]
        return sorted(
            {number for path in paths for number in self._partitions_in(path)}
        )

    def read_partitions(
        self, numbers: Sequence[int] | None, version: Version
    ) -> DataFrame:
        """Read the partitions returned by `partitions_of`, or all documents if given None."""
        return self._read(version, None, numbers)

    def read_slice(self, number: int, count: int, version: Version) -> DataFrame:
        """Read one of `count` disjoint, zero-indexed slices that together cover `read(version)`.

        Documents are assigned to slices by key hash, regardless of the storage layout.
        """
        n = version.n_partitions or 1
        partitions = range(number * n // count, -(-(number + 1) * n // count))
        return self._read(version, None, partitions).where(
            _hash_range_partition(version, count) == number
        )

    def rejects(self, since: int = 1) -> DataFrame:
        """Read the rows quarantined from version `since` onward, with their `_reason`.

        Columns whose type changed between those writes are returned as strings.
        """
        current, folders_by_schema = self.version(), {}
        for version in self.history(since):
            if version.quarantine:
                folders_by_schema.setdefault(version.quarantine_schema, []).append(
                    version.quarantine
                )
        if not folders_by_schema:
            empty_df = self._scan(current, ()).select(*current.key)
            return empty_df.withColumn(REJECT_REASON, F.lit(None).cast("string"))
        return schemas.union_by_name(
            self._scan(
                current, [*map(Part, folders)], StructType.fromJson(json.loads(schema))
            )
            for schema, folders in folders_by_schema.items()
        )

    # Writing

    def replace(self, rows: DataFrame, *, onto: Version | None = None) -> Version:
        """Overwrite the collection's data and schema with those of `rows`."""
        pending = (onto or self.version()).emptied(document_schema(rows))
        return self._publish(self._with_rows(pending, rows))

    def append(
        self, rows: DataFrame, progress: Mapping[str, object] | None = None
    ) -> Version:
        """Append rows to a collection without a key, such as a journal."""
        current = self.version()
        if current.key:
            raise ValueError(f"{self.name!r} has a key: use upsert")
        return self._publish(self._with_rows(current, rows), progress)

    def upsert(
        self,
        rows: DataFrame,
        progress: Mapping[str, object] | None = None,
        *,
        rejects: Sequence[DataFrame] = (),
        onto: Version | None = None,
        check_keys: bool = False,
    ) -> Version:
        """Insert or replace whole documents, and delete those flagged `_deleted`.

        `rows` must have unique keys. New fields are added to the collection's schema.
        `rejects` are additional rows to quarantine, with a `_reason` and any other columns.
        With `check_keys`, the staged keys are read back and any duplicate fails the write.
        """
        pending = self._with_rows(
            self._with_room_for_changes(onto or self.version()), rows, rejects
        )
        if check_keys and pending.written:
            staged_df = self._scan(pending, [*pending.base, *pending.changes][-1:])
            key_counts_df = staged_df.groupBy(*pending.key).agg(
                F.count("*").alias("_rows")
            )
            if duplicate := key_counts_df.where("_rows > 1").drop("_rows").first():
                raise DuplicateKeyError(
                    f"the write has several rows for {duplicate.asDict()}"
                )
        return self._publish(pending, progress)

    def attach(
        self, path: str, schema: StructType | str, key: Sequence[str] = (ID,)
    ) -> Version:
        """Upsert existing files without copying them, creating the collection if needed.

        The files must be in the store's format and have unique keys. They are never modified.
        """
        initial = self._blank(schema, key)
        pending = (
            self._with_room_for_changes(self.version()) if self.exists() else initial
        )
        if pending.n_partitions:
            raise ValueError(
                f"{self.name!r} is partitioned, so files must be copied in by upsert"
            )
        part = Part(Folder(self.spark, path).path.removeprefix(f"{self._root.path}/"))
        schema = schemas.extend(pending.schema, initial.schema)
        return self._publish(
            replace(pending.with_part(part).without_outcome(), schema=schema)
        )

    def altered(self, version: Version, patch: StructType) -> Version:
        """Return an uncommitted copy of `version`, with `patch` merged into its schema, for upserts.

        Stored documents are rewritten only if a type changes, and must all conform to the new schema.
        """
        schema = schemas.merge_schemas(version.schema, patch)
        if version.is_blank or not schemas.find_type_conflicts(version.schema, schema):
            return replace(version, schema=schema)
        df = self.read(version)
        validated_df = df.withColumn(
            REJECT_REASON, schemas.first_type_mismatch(df, schema)
        )
        migrated = self._with_rows(
            version.emptied(schema), schemas.conform_to_schema(validated_df, schema)
        )
        if migrated.rejected:
            raise SchemaConflictError(
                f"{migrated.rejected} documents of {self.name!r} do not fit the new schema; "
                f"see {self._path(migrated.quarantine)}"
            )
        return migrated

    def compact(self, only_if_costly: bool = False) -> Version:
        """Merge all change sets into the base so that reads are plain scans again.

        With `only_if_costly`, compact only if every read would otherwise shuffle the base.
        """
        current = self.version()
        avoids_shuffle = _can_broadcast_keys(current.changes) or all(
            part.buckets for part in current.base
        )
        if not current.changes or (only_if_costly and avoids_shuffle):
            return current
        return self._publish(self._compacted(current))

    # Reports

    def report(self, title: str, metrics: Mapping[str, object]) -> None:
        """Log a run's metrics and save them in the collection's `reports` folder."""
        log.info("%s: %s %s", self.location, title, metrics)
        name = (
            f"{self._versions.last_number():010d}-{title}-{uuid.uuid4().hex[:8]}.json"
        )
        self._root.publish_json(
            f"{self._home}/reports/{name}", {"title": title, **metrics}
        )

    def reports(self) -> list[dict]:
        """Return the saved reports in version order."""
        folder = f"{self._home}/reports"
        names = [name for name in self._root.names(folder) if name.endswith(".json")]
        return [self._root.read_json(f"{folder}/{name}") for name in names]

    def _blank(
        self,
        schema: StructType | str,
        key: Sequence[str],
        settings: Mapping[str, object] | None = None,
    ) -> Version:
        schema = schemas.as_schema(schema).toNullable()
        if not set(key) <= set(schema.names):
            raise ValueError(
                f"the schema of {self.name!r} lacks a column of the key {key}"
            )
        if {"buckets", "partitions"} <= set(settings or ()):
            raise ValueError("a collection has buckets or partitions, not both")
        return Version(0, schema, key, self._format, self._options, settings or {})

    def _path(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self._root.path}/{folder}"

    def _scan(
        self,
        version: Version,
        parts: Sequence[Part],
        schema: StructType | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        paths, schema = [
            self._path(part.folder) for part in parts
        ], schema or version.schema
        if len(parts) == 1 and parts[0].buckets:
            layout = version.format, version.options, version.key, parts[0].buckets
            return buckets.load(self.spark, paths[0], schema, *layout)
        reader = self.spark.read.format(version.format).options(**version.options)
        if version.n_partitions:
            reader = reader.option("recursiveFileLookup", True)
            if partitions is not None:
                paths = [
                    folder
                    for path in paths
                    for folder in self._folders(path, partitions)
                ]
        return reader.schema(schema).load(paths)

    def _folders(self, path: str, partitions: Sequence[int]) -> list[str]:
        """Return a part's folders for the given partitions, or its root if it has no others."""
        existing = self._partitions_in(path)
        requested = set(partitions)
        if existing <= requested:
            return [path]
        return [
            f"{path}/{_PARTITION}={number}" for number in sorted(existing & requested)
        ]

    def _partitions_in(self, path: str) -> set[int]:
        names = Folder(self.spark, path).names()
        prefix = f"{_PARTITION}="
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _read(
        self,
        version: Version,
        keys: DataFrame | None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        key_schema = StructType([version.schema[name] for name in version.key])

        def read_live_rows(
            parts: Sequence[Part], schema: StructType, newer: Sequence[Part]
        ) -> DataFrame:
            """Read the requested rows that are neither deleted nor superseded by `newer` changes."""
            df = _drop_tombstones(self._scan(version, parts, schema, partitions))
            if keys is not None:
                df = df.join(keys, keys.columns, "left_semi")
            if newer:
                changed_df = self._scan(version, newer, key_schema, partitions)
                changed_df = (
                    F.broadcast(changed_df)
                    if _can_broadcast_keys(newer)
                    else changed_df
                )
                df = df.join(changed_df, key_schema.names, "left_anti")
            return df.select(*map(quoted, version.schema.names))

        change_schema = StructType(
            [*version.schema, StructField(IS_DELETED, BooleanType())]
        )
        changes = version.changes
        change_dfs = [
            read_live_rows([part], change_schema, changes[i + 1 :])
            for i, part in enumerate(changes)
        ]
        return reduce(
            DataFrame.union,
            change_dfs,
            read_live_rows(version.base, version.schema, changes),
        )

    def _with_rows(
        self, pending: Version, rows: DataFrame, rejects: Sequence[DataFrame] = ()
    ) -> Version:
        """Write documents and rejects in one pass, and add them to an uncommitted version."""
        schema = schemas.extend(pending.schema, document_schema(rows))
        for rejects_df in rejects:
            rows = rows.unionByName(rejects_df, allowMissingColumns=True)
        n_buckets = pending.settings.get("buckets") if pending.is_blank else None
        if pending.is_blank:
            rows = (
                _drop_tombstones(rows).repartition(n_buckets, *pending.key)
                if n_buckets
                else _drop_tombstones(rows)
            )
        written_schema = rows.schema.toNullable().json()
        partition_cols = []
        if pending.n_partitions:
            rows = rows.withColumn(
                _PARTITION, _hash_range_partition(pending, pending.n_partitions)
            )
            rows = rows.hint("rebalance", _PARTITION)
            partition_cols = [_PARTITION]

        # Collect metrics in the final stage, where Spark counts a retried task only once.
        reason = REJECT_REASON if REJECT_REASON in rows.columns else "NULL"
        metrics = Observation()
        rows = rows.observe(
            metrics,
            F.expr(f"count(1) - count({reason}) AS written"),
            F.expr(f"count({reason}) AS rejected"),
            total_bytes(pending.key).alias("key_bytes"),
        )
        folder = data_folder = (
            f"{self._home}/data/{pending.number + 1:010d}-{uuid.uuid4().hex[:8]}"
        )
        if REJECT_REASON in rows.columns:
            rows = rows.withColumn(
                _KIND, F.expr(f"nvl2({REJECT_REASON}, 'rejects', 'documents')")
            )
            data_folder = f"{folder}/{_KIND}=documents"
            partition_cols = [_KIND, *partition_cols]
        writer = (
            rows.write.partitionBy(*partition_cols)
            .format(pending.format)
            .options(**pending.options)
        )
        if n_buckets:
            buckets.save(self.spark, writer, self._path(folder), pending.key, n_buckets)
        else:
            writer.save(self._path(folder))

        written, rejected, key_bytes = (
            metrics.get[n] for n in ("written", "rejected", "key_bytes")
        )
        if written:
            pending = pending.with_part(
                Part(data_folder, written, key_bytes, n_buckets)
            )
        pending = replace(
            pending.without_outcome(), schema=schema, written=written, rejected=rejected
        )
        if not rejected:
            return pending
        quarantine = f"{folder}/{_KIND}=rejects"
        return replace(pending, quarantine=quarantine, quarantine_schema=written_schema)

    def _compacted(self, version: Version) -> Version:
        return self._with_rows(version.emptied(version.schema), self.read(version))

    def _with_room_for_changes(self, version: Version) -> Version:
        """Compact if a reader would otherwise have to merge too many change sets."""
        return (
            self._compacted(version)
            if len(version.changes) >= MAX_CHANGE_SETS
            else version
        )

    def _publish(
        self, pending: Version, progress: Mapping[str, object] | None = None
    ) -> Version:
        version = replace(
            pending,
            number=pending.number + 1,
            progress={**pending.progress, **(progress or {})},
        )
        self._versions.publish(version.number, {"name": self.name, **version.to_json()})
        log.info(
            "%s: version %d, %d written", self.location, version.number, version.written
        )
        if version.rejected:
            log.info(
                "%s: %d rejected", self._path(version.quarantine), version.rejected
            )
        return version


def _hash_range_partition(version: Version, count: int) -> Column:
    """Assign each row to one of `count` equal hash ranges by its partition key."""
    columns = ", ".join(map(quoted, version.partition_key))
    return F.expr(
        f"int(shiftright(shiftrightunsigned(xxhash64({columns}), 33) * {count}, 31))"
    )


def _can_broadcast_keys(parts: Sequence[Part]) -> bool:
    sizes = [part.key_bytes for part in parts]
    return None not in sizes and sum(sizes) <= MAX_BROADCAST_BYTES


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    """Filter out tombstones, keeping rejected ones so that they can be quarantined."""
    if IS_DELETED not in rows.columns:
        return rows
    rejected_clause = (
        f" OR {REJECT_REASON} IS NOT NULL" if REJECT_REASON in rows.columns else ""
    )
    return rows.where(f"{IS_DELETED} IS NOT TRUE{rejected_clause}").drop(IS_DELETED)

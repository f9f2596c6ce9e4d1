"""Idempotent operations that move documents between collections."""

from pyspark.sql import Column, DataFrame

from reshelve.errors import VerificationError
from reshelve.operators import compare, verbs
from reshelve.plans.migration import Migration
from reshelve.storage.collection import Collection
from reshelve.storage.store import Store


def rebuild(
    store: Store, source: str, target: str, migration: Migration = Migration()
) -> bool:
    """Create `target` from the definition of `source`, migrate into it, then switch the aliases.

    Returns whether the target was created. After the cutover the target may contain newer writes,
    so a rerun copies nothing. The source is kept.
    """
    source_metadata = store.describe(source)
    target_collection = store.collection(target)
    created = target_collection.create(
        source_metadata["schema"], source_metadata["key"], source_metadata["settings"]
    )
    if target_collection.version().progress.get("rebuilt_from") != source:
        migration.run(
            store.collection(source),
            target_collection,
            progress={"rebuilt_from": source},
        )
    for alias in source_metadata["aliases"]:
        store.alias(alias).switch(source, target)
    target_collection.report(
        "rebuild", {"created": created, "aliases": source_metadata["aliases"]}
    )
    return created


def archive(store: Store, source: str, where: Column, destination: Column) -> list[str]:
    """Move matching documents to the collections named by `destination`, and return those names.

    Documents are removed from the source only after all archives are written. If the run stops in
    between, the next one upserts the same documents again, so none are lost or duplicated.
    """
    collection = store.collection(source)
    base_version = collection.version()
    documents = collection.read(base_version)
    to_archive = documents.where(where).withColumn("_destination", destination)
    archive_names = store.route(to_archive, "_destination", base_version.key)
    if archive_names:
        collection.replace(documents.where(~where.eqNullSafe(True)), onto=base_version)
    return archive_names


def mirror(source: DataFrame, target: Collection, change_log: Collection) -> None:
    """Sync `target` with `source` by applying only the differences, and verify the result.

    The changes overwrite `change_log`, which is created if it does not exist.
    """
    base_version = target.version()
    key = base_version.key
    stored = target.read(base_version)
    changes = compare.compute_sync_changes(source, stored, key)
    change_log.create(changes.schema, key)
    if not change_log.replace(changes).size:
        return
    new_version = target.upsert(
        verbs.apply_per_row_actions(change_log.read(), stored, key), onto=base_version
    )
    if not compare.checksums_match(source, target.read(new_version)):
        raise VerificationError(f"{target.name!r} still differs from its source")
    target.report("mirror", {"changes": new_version.written})


def upsert_newer(
    source: DataFrame, target: Collection, version_column: str
) -> DataFrame:
    """Upsert the documents that are missing from `target` or newer than its version of them.

    Returns the `outcome` for each key in the source or target, evaluated lazily.
    """
    base_version = target.version()
    key = base_version.key
    stored = target.read(base_version)
    target.upsert(
        compare.select_newer_documents(source, stored, version_column, key),
        onto=base_version,
    )
    return compare.get_upsert_outcomes(source, stored, version_column, key)

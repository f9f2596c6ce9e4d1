"""Migrate documents between two live search clusters, staging them in a store."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from reshelve.columns import ID
from reshelve.errors import MissingCollectionError
from reshelve.functions import json_text, schemas
from reshelve.operators import verbs
from reshelve.plans.migration import Migration, Transform
from reshelve.sources import batches, scroll
from reshelve.sources.cluster import SearchIndex
from reshelve.storage.collection import Collection
from reshelve.storage.store import Store


def transfer(
    source: SearchIndex,
    target: SearchIndex,
    store: Store,
    schema: StructType | str | None = None,
    *,
    query: Mapping | None = None,
    transform: Transform | None = None,
    action: str = "index",
    keep_empty: bool = False,
    mapping_patch: Mapping | None = None,
    connections: int = 8,
    batch_size: int = 500,
) -> Collection:
    """Scan `source`, transform its documents, and send the results to `target`.

    With a `schema`, documents are parsed into typed columns and other fields are dropped.
    Otherwise they are kept as raw JSON. Each cluster receives at most `connections` concurrent
    requests, while the transform runs at full Spark parallelism. The phases write the collections
    'snapshot', 'outbox' and 'receipt' to `store`, each with its own quarantine, and a rerun on the
    same store skips completed phases. Returns 'receipt', which holds the target's response status
    for each document.
    """
    verbs.check_action(action)
    if not target.exists():
        raise MissingCollectionError(f"the target cluster has no index {target.name!r}")
    if mapping_patch:
        mapping = source.features().get("mappings")
        target.put_mapping(
            json_text.merge(mapping, dict(mapping_patch), lists_by_position=True)
        )

    snapshot, outbox, receipt = map(store.collection, ("snapshot", "outbox", "receipt"))
    if _is_pending(snapshot):
        pages = source.scan(store.spark, connections, query, batch_size)
        if schema is None:
            hits = scroll.read_schemaless_hits(pages)
        else:
            hits = scroll.read_hits(pages, schemas.as_schema(schema))
        snapshot.replace(hits.drop("response_id"))
    if _is_pending(outbox):
        migration = Migration(transform=transform, action=action, keep_empty=keep_empty)
        migration.run(snapshot, outbox, stage=True)
    if _is_pending(receipt):
        responses = target.send(outbox.read().coalesce(connections), action, batch_size)
        receipt.replace(batches.reject_failed_responses(responses))
    return receipt


def _is_pending(collection: Collection) -> bool:
    collection.create(f"{ID} string")
    return collection.version().number == 1

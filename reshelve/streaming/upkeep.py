"""Incrementally update stored collections from document streams or change feeds.

Each micro-batch writes only the affected documents, and writes are idempotent, so replaying a
batch after a crash causes no data loss or duplicates. Journals, parents and claims are
hash-partitioned by id, so a batch also reads only the partitions that contain its documents.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reshelve.columns import (
    ACTION,
    CLAIMS,
    IS_DELETED,
    ID,
    POSITION,
    REJECT_REASON,
    SEQ,
    document_schema,
)
from reshelve.errors import MissingCollectionError
from reshelve.operators import compare, feeds, verbs
from reshelve.operators.lookup import KeySet
from reshelve.plans.migration import Migration, Transform
from reshelve.session import materialize
from reshelve.storage.collection import Collection
from reshelve.streaming.runner import for_each_batch

# Compact the journal, dropping obsolete changes, when it reaches this many folders.
MAX_JOURNAL_FOLDERS = 32
DEFAULT_PARTITIONS = 16

PARENT_KEY = "parent_key"


def migrate_stream(
    documents: DataFrame,
    migration: Migration,
    target: Collection,
    checkpoint: str,
    latest_by: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a migration on a document stream. Fails fast if the target does not exist.

    If a batch can contain multiple versions of a document, `latest_by` must name the ordering
    column used to deduplicate them. Without it, batches are not shuffled.
    """
    key = target.version().key
    if migration.page is not None:
        raise ValueError("a stream has no pages")

    def migrate_batch(batch: DataFrame, batch_id: int) -> None:
        if latest_by:
            batch = verbs.collapse(batch, key, F.struct(latest_by), "index").drop(
                CLAIMS
            )
        if target.version().progress.get(checkpoint) != batch_id:
            migration.run(batch, target, progress={checkpoint: batch_id})

    return for_each_batch(documents, migrate_batch, checkpoint, interval)


@dataclass(frozen=True)
class ChangeFeedApplier:
    """Maintains `target` as `source` plus a change feed applied in order, including late changes.

    A late change can alter the effect of subsequent ones: a late create takes precedence over the
    create that arrived first. Changes are therefore stored in `journal`, and each affected document
    is recomputed from them and the initial source snapshot. Invalid changes go to the journal's
    quarantine. `target` may be the source itself. `transform` is applied to the resulting
    documents, which include `last_seq`; it must preserve all rows and pass through unknown columns.

    Create the source with `partitions` to avoid a full scan per batch. If the target starts empty,
    set `backfill_slices`: each batch then also backfills one slice of the unchanged documents.
    """

    source: Collection
    target: Collection
    journal: Collection
    transform: Transform = lambda documents: documents
    backfill_slices: int = 0

    def follow(
        self, feed: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming the change feed. Fails fast if the target does not exist."""
        if not self.target.exists():
            raise MissingCollectionError(f"there is no target {self.target.name!r}")
        source_version = self.source.version()
        settings = {
            "source_version": source_version.number,
            "partitions": source_version.n_partitions or DEFAULT_PARTITIONS,
            "partition_by": source_version.partition_key,
        }
        self.journal.create(feed.schema, key=(), settings=settings)
        return for_each_batch(
            feed, partial(self._apply, checkpoint), checkpoint, interval
        )

    def backfill(self, max_slices: int | None = None) -> None:
        """Backfill the next slices of the source. Call only while `follow` is stopped.

        Documents with journaled changes are skipped to avoid overwriting or undeleting them.
        """
        journal_version = self.journal.version()
        source_version = self.source.version(journal_version.settings["source_version"])
        null_seq = F.lit(None).cast(journal_version.schema[SEQ].dataType)
        next_slice, num_slices = self.target.version().progress.get(
            "backfill", (0, self.backfill_slices)
        )
        for slice_index in range(next_slice, num_slices)[:max_slices]:
            changed_keys = (
                self.journal.read_slice(slice_index, num_slices, journal_version)
                .select(*source_version.key)
                .distinct()
            )
            source_docs = self.source.read_slice(
                slice_index, num_slices, source_version
            )
            unchanged_docs = source_docs.join(
                changed_keys, list(source_version.key), "left_anti"
            )
            backfill_docs = self.transform(
                unchanged_docs.withColumn(feeds.LAST_SEQ, null_seq)
            )
            self.target.upsert(
                backfill_docs, {"backfill": (slice_index + 1, num_slices)}
            )

    def rejects(self) -> DataFrame:
        """Return the distinct invalid changes."""
        return self.journal.rejects().distinct()

    def _apply(self, checkpoint: str, batch: DataFrame, batch_id: int) -> None:
        journal_version = self.journal.version()
        source_version = self.source.version(journal_version.settings["source_version"])
        key = list(source_version.key)
        if len(journal_version.base) >= MAX_JOURNAL_FOLDERS:
            journal_version = self.journal.replace(
                feeds.drop_obsolete_changes(self.journal.read(journal_version), key)
            )
        prior_folders = journal_version.base
        if journal_version.progress.get(checkpoint) != batch_id:
            validated_batch = batch.withColumn(REJECT_REASON, feeds.invalid_reason())
            journal_version = self.journal.append(
                validated_batch, progress={checkpoint: batch_id}
            )

        affected_keys = KeySet(
            feeds.get_last_resets(feeds.filter_valid_changes(batch), key)
        )
        # Read the newly appended folder in full. A replayed batch is already in the prior folders.
        appended_version = replace(
            journal_version, base=journal_version.base[len(prior_folders) :]
        )
        partitions = self.journal.partitions_of(affected_keys.rows, appended_version)
        changes = self.journal.read(appended_version)
        if prior_folders:
            history = self.journal.read_partitions(
                partitions, replace(journal_version, base=prior_folders)
            )
            prior_changes = feeds.filter_changes_since_reset(
                history, affected_keys.keys, key
            )
            changes = changes.union(materialize(prior_changes, "earlier-changes"))
        source_docs = self.source.read_partitions(partitions, source_version).drop(
            feeds.LAST_SEQ
        )
        base_docs = feeds.get_base_documents(source_docs, affected_keys.keys, key)
        self.target.upsert(
            self.transform(feeds.compute_final_state(changes, base_docs, key))
        )
        self.backfill(max_slices=1)


def sync_child_table(
    feed: DataFrame,
    extract_children: Callable[[DataFrame], DataFrame],
    parents: Collection,
    claims: Collection,
    children: Collection,
    checkpoint: str,
    interval: str | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> StreamingQuery:
    """Keep `children` in sync with a feed of index and delete actions on parent documents.

    `extract_children` maps parents, which have `parent_key` and `seq`, to children with their own
    `_id`, their `_position`, and those two columns. Child id collisions are resolved by latest
    parent, then highest position. `parents` stores each parent's latest change, and `claims` the
    child ids it produces, so a superseded child can be restored when the winner is removed. Only
    changed and winning parents are split. The three collections are created if they do not exist.
    """
    parent_changes = feed.where(f"{ID} IS NOT NULL AND {ACTION} IN ('index', 'delete')")

    def split_parents(changes: DataFrame) -> DataFrame:
        return extract_children(
            changes.where(f"{ACTION} = 'index'").withColumn(PARENT_KEY, F.col(ID))
        )

    def extract_claims(changes: DataFrame) -> DataFrame:
        return split_parents(changes).select(
            ID, SEQ, F.col(POSITION).alias("position"), PARENT_KEY
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing_parents = materialize(
            parents.read(keys=KeySet(batch.select(ID)).keys), "old-parents"
        )
        latest_changes = verbs.collapse(batch, [ID], F.col(SEQ), "index").drop(CLAIMS)
        updated_parents = materialize(
            compare.select_newer_documents(latest_changes, existing_parents, SEQ),
            "new-parents",
        )
        claim_tombstones = extract_claims(
            existing_parents.join(updated_parents, ID, "left_semi")
        ).withColumn(IS_DELETED, F.lit(True))
        claim_changes = extract_claims(updated_parents).unionByName(
            claim_tombstones, allowMissingColumns=True
        )
        claims.upsert(claim_changes)

        affected_child_ids = KeySet(claim_changes.select(ID))
        latest_claim = F.max(F.struct(SEQ, "position", PARENT_KEY)).alias("best")
        winning_claims = (
            claims.read(keys=affected_child_ids.keys)
            .groupBy(ID)
            .agg(latest_claim)
            .select(ID, "best.*")
        )
        winning_claims = materialize(
            winning_claims.withColumnRenamed("position", POSITION), "winners"
        )
        unchanged_parent_ids = winning_claims.select(F.col(PARENT_KEY).alias(ID)).join(
            updated_parents, ID, "left_anti"
        )
        candidate_parents = updated_parents.unionByName(
            parents.read(keys=KeySet(unchanged_parent_ids).keys)
        )
        child_upserts = split_parents(candidate_parents).join(
            winning_claims, [ID, SEQ, POSITION], "left_semi"
        )
        child_tombstones = affected_child_ids.rows.join(
            winning_claims, ID, "left_anti"
        ).withColumn(IS_DELETED, F.lit(True))
        children.upsert(
            child_upserts.unionByName(child_tombstones, allowMissingColumns=True)
        )
        # Write parents last: until they are committed, a replayed batch reruns every step above.
        parents.upsert(updated_parents)

    partition_settings = {"partitions": partitions, "partition_by": [ID]}
    parents.create(parent_changes.schema, settings=partition_settings)
    claims.create(
        extract_claims(parent_changes).schema, [ID, SEQ, "position"], partition_settings
    )
    children.create(document_schema(split_parents(parent_changes)))
    return for_each_batch(parent_changes, process_batch, checkpoint, interval)

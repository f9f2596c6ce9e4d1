"""Streaming jobs, run by replaying recorded traffic.

Each job replays entire tables in several batches. The query stops after each batch and restarts
from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from reshelve.functions import nested
from reshelve.jobs import sales
from reshelve.jobs.tables import read_feed, read_spread, read_table
from reshelve.jobs.workspace import estimate_num_partitions, stored_copy
from reshelve.operators import feeds
from reshelve.operators.lookup import Lookup
from reshelve.session import scratch_folder
from reshelve.storage.store import Store
from reshelve.streaming import monitors, upkeep
from reshelve.streaming.runner import rehearse


def stream_migrate_documents(
    spark: SparkSession, data_dir: str, label: str = "v1"
) -> DataFrame:
    """Upsert a stream of sales, applying the criteria rewrite where it is still pending."""
    target = stored_copy(spark, data_dir, "target_docs")
    migration = sales.build_revision_migration([sales.build_criteria_revision(label)])
    checkpoint = scratch_folder(spark, "progress")
    rehearse(
        lambda documents: upkeep.migrate_stream(
            documents, migration, target, checkpoint
        ),
        read_spread(spark, data_dir, "sale_docs"),
    )
    return target.read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a live change feed to the target, recording each document's last sequence number."""
    store = Store.scratch(spark, "live")
    checkpoint = scratch_folder(spark, "progress")
    documents = read_table(spark, data_dir, "target_docs")
    documents = documents.selectExpr("*", f"bigint(NULL) AS {feeds.LAST_SEQ}")
    settings = {"partitions": estimate_num_partitions(spark, data_dir, "target_docs")}
    target = store.save("sale", documents, settings=settings)
    applier = upkeep.ChangeFeedApplier(target, target, store.collection("journal"))
    rehearse(
        lambda feed: applier.follow(feed, checkpoint),
        read_feed(spark, data_dir, spread=True),
    )
    return target.read()


def stream_catch_up_rebuild(
    spark: SparkSession, data_dir: str, slices: int = 4
) -> DataFrame:
    """Build a pruned copy of a collection while writes continue, then switch the read alias.

    The backfill runs in slices between micro-batches of live changes.
    """

    def prune_documents(documents: DataFrame) -> DataFrame:
        projected = documents.drop("description", feeds.LAST_SEQ)
        return nested.update_field(projected, "bus", sales.without_retired)

    store = Store.scratch(spark, "live")
    checkpoint = scratch_folder(spark, "progress")
    settings = {"partitions": estimate_num_partitions(spark, data_dir, "target_docs")}
    source = store.save(
        "sale_v1", read_table(spark, data_dir, "target_docs"), settings=settings
    )
    read_alias = store.alias("sale")
    read_alias.update(add=[source.name])

    target = store.collection("sale_v2")
    target.create(prune_documents(source.read()).schema)
    applier = upkeep.ChangeFeedApplier(
        source, target, store.collection("journal"), prune_documents, slices
    )
    rehearse(
        lambda feed: applier.follow(feed, checkpoint),
        read_feed(spark, data_dir, spread=True),
    )
    applier.backfill()
    read_alias.switch(source.name, target.name)
    return read_alias.read().drop("member")


def stream_split_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep per-unit documents in sync with a live feed of full sale documents and deletes."""

    def explode_units(parents: DataFrame) -> DataFrame:
        return sales.build_unit_documents(parents, upkeep.PARENT_KEY, "seq")

    store = Store.scratch(spark, "live")
    checkpoint = scratch_folder(spark, "progress")
    parents, claims, units = map(store.collection, ("sale", "claim", "sale_unit"))
    num_partitions = estimate_num_partitions(spark, data_dir, "bulk_changes")
    rehearse(
        lambda feed: upkeep.sync_child_table(
            feed,
            explode_units,
            parents,
            claims,
            units,
            checkpoint,
            partitions=num_partitions,
        ),
        read_feed(spark, data_dir, spread=True).select(
            "seq", "bulk_action", "_id", "id", "bus"
        ),
    )
    return units.read()


def stream_enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid changes in a live feed and enrich them with provider details."""
    providers = Lookup(read_table(spark, data_dir, "providers"), ["provider_id"])
    output_dir = scratch_folder(spark, "clean-feed")
    checkpoint = scratch_folder(spark, "progress")
    changes = read_feed(spark, data_dir, spread=True)
    rehearse(
        lambda feed: monitors.clean_feed(
            feed, providers, "provider", output_dir, checkpoint
        ),
        changes,
    )
    schema = providers.attach(changes, "provider").schema.add("verdict", "string")
    return (
        spark.read.schema(schema)
        .parquet(output_dir)
        .where("verdict = 'valid'")
        .drop("verdict")
    )


def stream_hourly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a report of a live feed's volume and lag by hour and bulk action."""
    report = Store.scratch(spark, "live").collection("hourly_progress")
    checkpoint = scratch_folder(spark, "progress")
    changes = read_table(spark, data_dir, "bulk_changes")
    rehearse(
        lambda feed: monitors.hourly_progress(feed, report, checkpoint),
        changes.select("seq", "sent_at", "received_at", "bulk_action", "_id"),
    )
    return report.read()


def stream_scroll_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize live scroll scans, splitting on gaps longer than the keep-alive timeout."""
    sessions = Store.scratch(spark, "live").collection("scan_stretch")
    checkpoint = scratch_folder(spark, "progress")
    rehearse(
        lambda pages: monitors.sessionize_scans(pages, sessions, checkpoint),
        read_table(spark, data_dir, "scroll_pages"),
    )
    return sessions.read()


def stream_match_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live changes with the target's acks, and flag changes not acknowledged in time."""
    output_dir = scratch_folder(spark, "matches")
    checkpoint = scratch_folder(spark, "progress")
    rehearse(
        lambda changes, acks: monitors.join_changes_with_acks(
            changes, acks, output_dir, checkpoint
        ),
        read_table(spark, data_dir, "bulk_changes").select("seq", "_id", "received_at"),
        read_table(spark, data_dir, "bulk_acks").drop("error_text"),
    )
    return monitors.read_confirmations(spark, output_dir)

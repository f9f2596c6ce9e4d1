"""Jobs that apply the change feed to the target and analyze the outcomes."""

from pyspark.sql import DataFrame, SparkSession

from reshelve.columns import ACTION, ID, SEQ
from reshelve.jobs.tables import read_feed, read_table
from reshelve.jobs.workspace import bucketed_copy, stored_copy
from reshelve.operators import feeds, profiling
from reshelve.plans import feed_writes
from reshelve.session import scratch_folder


def write_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's index actions, upserting the latest document for each id."""
    return _apply_one_action(spark, data_dir, "index")


def write_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's creates, inserting the first for each new id and rejecting the rest."""
    return _apply_one_action(spark, data_dir, "create")


def write_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's partial updates, rejecting those with unknown ids."""
    return _apply_one_action(spark, data_dir, "update")


def write_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's deletes, rejecting those with no matching document."""
    return _apply_one_action(spark, data_dir, "delete")


def apply_mixed_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire feed in order and quarantine invalid or failed changes."""
    target = bucketed_copy(spark, data_dir, "target_docs")
    feed_writes.apply_feed(target, read_feed(spark, data_dir))
    return target.read()


def bulk_item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each change's outcome on the target, including conflicts and missing documents."""
    return feeds.compute_item_outcomes(
        read_feed(spark, data_dir), read_table(spark, data_dir, "target_docs")
    )


def compact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed while preserving its effect on any target."""
    return feeds.compact(feeds.filter_valid_changes(read_feed(spark, data_dir)))


def resend_failed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify undelivered changes and write the full records, partitioned by decision."""
    acks = read_table(spark, data_dir, "bulk_acks")
    undelivered_df = feeds.find_undelivered_changes(read_feed(spark, data_dir), acks)
    output_dir = scratch_folder(spark, "undelivered")
    undelivered_df.write.partitionBy("decision").parquet(output_dir)
    written_df = spark.read.schema(undelivered_df.schema).parquet(output_dir)
    return written_df.select(SEQ, ID, ACTION, "attempts", "last_status", "decision")


def approx_hot_documents(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot documents, which get at least `min_share` of all writes and slow a migration."""
    hot_keys = profiling.heavy_hitters(read_feed(spark, data_dir), ID, min_share)
    return hot_keys.toDF(ID, "approx_changes", "total_changes")


def _apply_one_action(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    target = (bucketed_copy if action == "update" else stored_copy)(
        spark, data_dir, "target_docs"
    )
    feed_writes.apply_one_action(target, read_feed(spark, data_dir), action)
    return target.read()

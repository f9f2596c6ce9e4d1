"""Reconcile a target with its source and repair any differences."""

from pyspark.sql import DataFrame, SparkSession

from reshelve.columns import ID
from reshelve.jobs.tables import read_table
from reshelve.jobs.workspace import bucketed_copy
from reshelve.operators import compare
from reshelve.plans import moves
from reshelve.storage.store import Store


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether source and target match for each id, and which fields differ."""
    return compare.reconcile(*_read_source_and_target(spark, data_dir))


def diff_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units of each sale that differ between source and target, matched by market."""
    return compare.diff_elements(
        *_read_source_and_target(spark, data_dir), "bus", "bu"
    ).selectExpr(
        ID,
        "bu",
        "nth",
        "difference",
        "_source.active AS source_active",
        "_target.active AS target_active",
        "differing_fields",
    )


def compare_group_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which providers' sales are in sync, using checksums computed separately per side."""
    source, target = _read_source_and_target(spark, data_dir)
    group_cols = ["provider_id"]
    return compare.compare_checksums(
        compare.group_checksums(source, group_cols),
        compare.group_checksums(target, group_cols),
        group_cols,
    )


def mirror_source_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the target to match the source, and return the applied changes."""
    target = bucketed_copy(spark, data_dir, "target_docs")
    changes = Store.scratch(spark, "mirror").collection("sent_change")
    moves.mirror(read_table(spark, data_dir, "sale_docs"), target, changes)
    return changes.read()


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sale_docs"), read_table(
        spark, data_dir, "target_docs"
    )

"""Preview, apply, roll back and count versioned rewrites of sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import ID
from reshelve.functions import history
from reshelve.functions.history import HISTORY_COLUMN, Revision
from reshelve.jobs import sales
from reshelve.jobs.tables import read_table
from reshelve.jobs.workspace import stored_copy
from reshelve.operators.lookup import KeySet
from reshelve.plans.migration import Migration


def dry_run_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the criteria rewrite, returning the position and old and new value of each change."""
    stack_args = ", ".join(
        f"'{name}', old.{name}, new.{name}" for name in ("name", "code", "label")
    )
    return (
        read_table(spark, data_dir, "sale_docs")
        .where(~history.has_revision(sales.build_criteria_revision().code))
        .selectExpr(ID, "posexplode(bus.locales) AS (unit_pos, locales)")
        .selectExpr(
            "* EXCEPT (locales)",
            "posexplode(locales.criteria_filters) AS (locale_pos, criteria)",
        )
        .selectExpr(
            "* EXCEPT (criteria)", "posexplode(criteria) AS (criterion_pos, old)"
        )
        .withColumn("new", sales.rewritten(F.col("old")))
        .selectExpr(
            "* EXCEPT (old, new)",
            f"stack(3, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .where("NOT old_value <=> new_value")
    )


def rewrite_criteria_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite criteria in place, skipping sales whose history already records the revision."""
    collection = stored_copy(spark, data_dir, "sale_docs")
    sales.build_revision_migration([sales.build_criteria_revision()]).run(
        collection, collection
    )
    return collection.read()


def apply_pending_versions(
    spark: SparkSession, data_dir: str, revisions: Sequence[Revision] | None = None
) -> DataFrame:
    """Apply each sale's pending revisions in place, in a single rewrite of the collection."""
    revisions = sales.all_revisions() if revisions is None else revisions
    collection = stored_copy(spark, data_dir, "sale_docs")
    pending_aggs = [
        F.count_if(~history.has_revision(r.code)).alias(f"version_{r.code}")
        for r in revisions
    ]
    pending_counts = (
        collection.read().agg(F.count("*").alias("documents"), *pending_aggs).first()
    )
    sales.build_revision_migration(revisions).run(collection, collection)
    collection.report("versions", pending_counts.asDict())
    return collection.read()


def roll_back_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the criteria rewrite in place where it is the latest version; report outcomes."""
    revision = sales.build_criteria_revision()
    outcome = history.rollback_outcome(revision.code)
    collection = stored_copy(spark, data_dir, "sale_docs")
    outcomes = collection.read().select(ID, outcome.alias("outcome"))
    rolled_back = KeySet(outcomes.where("outcome = 'rolled_back'"))
    Migration(
        where=outcome == "rolled_back",
        transform=lambda docs: history.roll_back(docs, revision),
    ).run(collection, collection)
    joined = collection.read().join(rolled_back.keys, ID, "left")
    return joined.withColumn("outcome", F.coalesce("outcome", outcome))


def version_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source and target sales where each version is applied, repeated or missing."""
    stores = {
        "source": read_table(spark, data_dir, "sale_docs"),
        "target": read_table(spark, data_dir, "target_docs"),
    }
    source, target = (
        documents.selectExpr(
            f"'{store}' AS store", f"array_compact({HISTORY_COLUMN}.code) AS codes"
        )
        for store, documents in stores.items()
    )
    coverage_exprs = [
        f"""struct('{store}' AS store, code,
                   count_if(store = '{store}') AS docs_with,
                   count_if(store = '{store}' AND times > 1) AS docs_repeated,
                   {documents.count()} - count_if(store = '{store}') AS docs_without)"""
        for store, documents in stores.items()
    ]
    return (
        source.union(target)
        .selectExpr("*", "explode(array_distinct(codes)) AS code")
        .selectExpr(
            "store", "code", "size(codes) - size(array_remove(codes, code)) AS times"
        )
        .groupBy("code")
        .agg(F.expr(f"array({', '.join(coverage_exprs)}) AS per_store"))
        .selectExpr("inline(per_store)")
    )

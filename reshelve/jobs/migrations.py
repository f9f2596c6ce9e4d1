"""End-to-end migrations of the sale collection, either to another collection or in place."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import CLAIMS, ID, REJECT_REASON
from reshelve.functions import history, nested, schemas
from reshelve.jobs import sales
from reshelve.jobs.tables import SCHEMAS, read_spread, read_table, table_path
from reshelve.jobs.workspace import (
    bucketed_copy,
    create_empty_collection,
    estimate_num_partitions,
    stored_copy,
)
from reshelve.operators import flattening, results, verbs
from reshelve.operators.lookup import KeySet
from reshelve.operators.paging import Page
from reshelve.plans import moves
from reshelve.plans.migration import Migration
from reshelve.plans.resumable import run_resumable
from reshelve.storage.store import Store

SCHEMA_PATCH = """
    meta struct<rank: int, note: string>,
    bus array<struct<id: string>>,
    tech_histo array<struct<code: bigint>>,
    added boolean
"""

# Relational tables derived from sales: table name -> (source array path, column renames).
FLAT_TABLES = {
    "sales": ("", {}),
    "units": ("bus", {}),
    "locales": ("bus.locales", {}),
    "images": ("bus.locales.images", {"value": "image"}),
    "criteria": ("bus.locales.criteria_filters", {}),
    "history": ("tech_histo", {"code": "history_code"}),
}


def copy_unpublished_sales(
    spark: SparkSession,
    data_dir: str,
    source_store: Store | None = None,
    target_store: Store | None = None,
) -> DataFrame:
    """Copy the full document of each sale with an unpublished unit into an existing collection.

    The tables are first loaded into the given stores. `target_store` defaults to `source_store`.
    """
    source_store = source_store or Store.scratch(spark, "sale")
    target_store = target_store or source_store
    source = source_store.collection("sale")
    source.attach(table_path(data_dir, "sale_docs"), SCHEMAS["sale_docs"])
    target = target_store.save("sale_copy", read_spread(spark, data_dir, "target_docs"))

    Migration(where=sales.has_unpublished_unit()).run(source, target)
    return target.read()


def add_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the first locale's image count to each unit and upsert the sales."""
    target = stored_copy(spark, data_dir, "target_docs")
    Migration(transform=sales.count_images).run(
        read_spread(spark, data_dir, "sale_docs"), target
    )
    return target.read()


def migrate_one_page(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str | None = "provider_id IS NOT NULL",
    page_no: int = 2,
    page_size: int = 50,
) -> DataFrame:
    """Migrate one page of the matching sales, in id order. Sales without units are skipped."""
    source = read_table(spark, data_dir, "sale_docs")
    target = create_empty_collection(spark, "sale_page", source.schema)
    page = Page(page_no, page_size)
    Migration(where=condition, page=page, transform=_mark_empty_if_no_units).run(
        source, target
    )
    return target.read()


def migrate_with_mapping_patch(
    spark: SparkSession, data_dir: str, patch: str | None = SCHEMA_PATCH
) -> DataFrame:
    """Convert all sales to a patched schema and quarantine those that do not conform."""
    source = read_spread(spark, data_dir, "sale_docs")
    target = create_empty_collection(spark, "sale_patched", source.schema)
    Migration(schema_patch=patch).run(source, target)
    return target.read()


def prune_units_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the retired market's units in place, skipping sales that would have no units left."""

    def prune_units(documents: DataFrame) -> DataFrame:
        return _mark_empty_if_no_units(
            nested.update_field(documents, "bus", sales.without_retired)
        )

    collection = stored_copy(spark, data_dir, "sale_docs")
    Migration(transform=prune_units).run(collection, collection)
    return collection.read()


def keep_empty_results(
    spark: SparkSession, data_dir: str, market: str = "fr"
) -> DataFrame:
    """Upsert each sale with only its units in `market`, or as an empty document if none match."""

    def filter_units_by_market(documents: DataFrame) -> DataFrame:
        units = F.filter("bus", lambda unit: unit["bu"] == market)
        return _mark_empty_if_no_units(documents.withColumn("bus", units))

    target = stored_copy(spark, data_dir, "target_docs")
    migration = Migration(transform=filter_units_by_market, keep_empty=True)
    migration.run(read_spread(spark, data_dir, "sale_docs"), target)
    return target.read()


def sync_fields_to_target(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ("title", "meta.tag")
) -> DataFrame:
    """Sync `fields` to the target as partial updates, leaving all other fields unchanged.

    Null source values are ignored, and sales missing from the target are rejected.
    """
    target = bucketed_copy(spark, data_dir, "target_docs")
    Migration(fields=fields, action="update").run(
        read_table(spark, data_dir, "sale_docs"), target
    )
    return target.read()


def rekey_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey sales by the id in their body, deduplicating by keeping the greatest former id.

    Superseded duplicates and sales without an id are recorded in the quarantine.
    """
    source = read_table(spark, data_dir, "sale_docs")
    rekeyed_df = source.withColumns(
        {"former_id": F.col(ID), ID: F.col("id").cast("string")}
    )
    valid_df = rekeyed_df.where(f"{ID} IS NOT NULL")
    deduplicated_df = verbs.collapse(valid_df, [ID], F.col("former_id"), "index")
    superseded_df = verbs.find_superseded_changes(
        valid_df.select(ID, "former_id"), [ID], ["former_id"]
    )
    missing_id_df = rekeyed_df.where(f"{ID} IS NULL").select("former_id")

    target = create_empty_collection(spark, "sale_by_id", source.schema)
    target.upsert(
        deduplicated_df.withColumnRenamed(CLAIMS, "n_claims"),
        rejects=[
            superseded_df.withColumn(REJECT_REASON, F.lit("superseded")),
            missing_id_df.withColumn(REJECT_REASON, F.lit("missing_id")),
        ],
    )
    return target.read()


def resume_stopped_migration(
    spark: SparkSession, data_dir: str, steps: int = 2
) -> DataFrame:
    """Append a history entry to every sale exactly once, across an interrupted and resumed run."""
    settings = {"partitions": estimate_num_partitions(spark, data_dir, "sale_docs")}
    documents = read_table(spark, data_dir, "sale_docs")
    collection = Store.scratch(spark, "sale_docs").save(
        "sale_docs", documents, settings=settings
    )
    migration = Migration(
        transform=lambda docs: docs.withColumn(
            history.HISTORY_COLUMN, history.append_history_entry(9, "v9")
        )
    )
    # Stop after one step, resume to completion, then rerun as a no-op.
    for stop_after in (1, None, None):
        run_resumable("v9", migration, collection, collection, steps, stop_after)
    return collection.read()


def copy_across_stores(
    spark: SparkSession,
    data_dir: str,
    dump_store: Store | None = None,
    target_store: Store | None = None,
) -> DataFrame:
    """Dump all sales to compressed JSON Lines and restore them into a columnar table.

    The schema is stored with the dump, which avoids schema inference and preserves all values.
    """
    dump_store = dump_store or Store.scratch(
        spark, "dump", "json", {"compression": "gzip"}
    )
    target_store = target_store or Store.scratch(spark, "restore")
    dump = dump_store.save("sale", read_spread(spark, data_dir, "sale_docs"))
    return target_store.save("sale_restored", dump.read()).read()


def flatten_sales_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sales into linked tables for a relational target and read them all back.

    Each table scans only the fields it needs, so the total cost is about one full source scan.
    """
    store = Store.scratch(spark, "relational")
    schema = schemas.as_schema(SCHEMAS["sale_docs"])
    for name, (array_path, column_renames) in FLAT_TABLES.items():
        read_schema = schemas.keep_paths(
            schema, [ID, *flattening.get_required_paths(schema, array_path)]
        )
        flat_df = flattening.flatten_to_table(
            read_table(spark, data_dir, "sale_docs", read_schema), array_path
        )
        table = store.save(
            name, flat_df.withColumnsRenamed(column_renames), [ID, "item_path"]
        )
        table.report("flattening", {"rows": table.version().written})
    return store.read(list(FLAT_TABLES), "table_name").drop("parent_path")


def rebuild_and_switch_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild 'sale' as 'sale_v2' and return the documents read through the switched alias."""
    store = Store.scratch(spark, "rebuild")
    store.save("sale", read_spread(spark, data_dir, "sale_docs"))
    store.save("other", read_spread(spark, data_dir, "target_docs"))
    read_alias = store.alias("sale_read")
    read_alias.update(add=["sale", "other"])
    moves.rebuild(store, "sale", "sale_v2")
    return read_alias.read()


def upsert_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales without overwriting newer target records and report each record's outcome."""
    target = stored_copy(spark, data_dir, "target_docs")
    outcomes = moves.upsert_newer(
        read_table(spark, data_dir, "sale_docs"), target, "updated_at"
    )
    source_outcomes = KeySet(outcomes.where("outcome != 'untouched'"))
    return (
        target.read()
        .join(source_outcomes.keys, ID, "left")
        .fillna({"outcome": "untouched"})
    )


def archive_stale_sales(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00"
) -> DataFrame:
    """Move sales last updated before `cutoff` into monthly archive collections."""
    store = Store.scratch(spark, "archive")
    store.save("sale", read_spread(spark, data_dir, "sale_docs"))
    archives = moves.archive(
        store,
        "sale",
        where=F.col("updated_at") < F.lit(cutoff).cast("timestamp_ntz"),
        destination=F.format_string(
            "sale_%04d_%02d", F.year("updated_at"), F.month("updated_at")
        ),
    )
    return store.read(["sale", *archives], "collection_name")


def _mark_empty_if_no_units(documents: DataFrame) -> DataFrame:
    return results.mark_empty(documents, F.zeroifnull(F.array_size("bus")) == 0)

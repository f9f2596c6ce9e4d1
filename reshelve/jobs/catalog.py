"""Jobs for stored migration plans: describe, create and copy collections, and switch aliases."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import COLLECTION_KEY, DUMP_KEY, SOURCE
from reshelve.functions import json_text, variants
from reshelve.jobs.tables import SCHEMAS, read_table, table_path
from reshelve.operators import mappings, schemaless, typed_tables
from reshelve.operators.callbacks import Callback
from reshelve.operators.python_rows import from_records
from reshelve.plans import indices
from reshelve.plans.settings import Plan, filter_by_type, run_plan
from reshelve.storage.store import Store

MAX_CONCURRENT_RUNS = 8
PLAN_REPORT_SCHEMA = """plan_id bigint, status string, matched bigint, skipped bigint, rejected bigint,
    applied bigint, target_rows bigint"""
SERIES_REPORT_SCHEMA = """plan_id bigint, status string, report struct<matched: bigint, processed: bigint,
    dropped: bigint, emitted: bigint, rejected: bigint, superseded: bigint, written: bigint>"""
FIELD_REPORT_SCHEMA = """_index string, _type string, field_path string, field_type string,
    n_values bigint, max_value double, n_misfits bigint"""
TYPE_PATCH = """{"properties": {
    "score": {"type": "float"},
    "age": {"type": "byte"},
    "legs": {"properties": {"nights": {"type": "short"}}},
    "address": {"properties": {"zip": {"type": "integer"}}},
    "nick": {"type": "keyword"},
    "votes": {"type": "flattened"}
}}"""


def describe_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collection's declared fields, shards, aliases and size."""
    catalog = read_table(spark, data_dir, "index_catalog")
    return mappings.describe_collections(
        catalog, read_table(spark, data_dir, "raw_docs")
    )


def merge_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each plan's patch into its source schema and report the origin of each value."""
    plans = read_table(spark, data_dir, "migration_plans")
    return mappings.apply_mapping_patches(
        plans, read_table(spark, data_dir, "index_catalog")
    )


def create_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty target from each plan's source definition, unless the target exists."""
    plans = read_table(spark, data_dir, "migration_plans")
    catalog = read_table(spark, data_dir, "index_catalog")
    return indices.create_targets(Store.scratch(spark, "indices"), plans, catalog)


def run_copy_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each stored plan without a query on an isolated target copy and return a report.

    Updates overwrite stored bodies that are not JSON objects.
    """
    source_store, catalog_indices = _load_dump_into_store(spark, data_dir)
    stored_plans = read_table(spark, data_dir, "migration_plans").where(
        "search_query IS NULL"
    )

    def dry_run(plan: Plan) -> dict:
        target_store = Store.scratch(spark, f"plan-{plan.plan_id}")
        if plan.to_index in catalog_indices:
            target = source_store.collection(plan.to_index)
            documents = filter_by_type(target.read(), plan.to_type)
            definition = target.version().settings
            target_store.save(plan.to_index, documents, indices.INDEX_KEY, definition)
        return _run_and_report(replace(plan, repair=True), source_store, target_store)

    return _dry_run_plans(stored_plans, dry_run)


def run_query_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each stored plan with a query, copying sales into an isolated copy of the target."""
    stored_plans = read_table(spark, data_dir, "migration_plans").where(
        "search_query IS NOT NULL"
    )

    def create_store(table: str, index: str | None) -> Store:
        store = Store.scratch(spark, table)
        if index:
            store.collection(index).attach(table_path(data_dir, table), SCHEMAS[table])
        return store

    def dry_run(plan: Plan) -> dict:
        source_store = create_store("sale_docs", plan.from_index)
        return _run_and_report(
            plan, source_store, create_store("target_docs", plan.to_index)
        )

    return _dry_run_plans(stored_plans, dry_run)


def marking_callback(plan: Plan) -> Callback:
    """Return a callback that sets `plan_<plan_id>` to the document id. Empty bodies stay empty."""
    marker_key = f"plan_{plan.plan_id}"
    return lambda body, doc_id: body and {**body, marker_key: doc_id}


def run_plan_series(
    spark: SparkSession,
    data_dir: str,
    callback_factory: Callable[[Plan], Callback] = marking_callback,
) -> DataFrame:
    """Run the stored plans without a query sequentially on a shared store, with a callback.

    Returns the final documents. Each plan's status and counts are written to 'plan_report'.
    """
    store, catalog_indices = _load_dump_into_store(spark, data_dir)
    report_store = Store.scratch(spark, "reports")
    outcomes = []
    stored_plans = read_table(spark, data_dir, "migration_plans").where(
        "search_query IS NULL"
    )
    for row in indices.iter_settings_rows(stored_plans, "plan_id"):
        plan = Plan(**row.asDict(), record_plan_id=True)
        # An index missing from the catalog is not a valid target, even if it has documents.
        target_store = (
            store
            if plan.to_index in catalog_indices
            else Store.scratch(spark, "nowhere")
        )
        outcome = run_plan(plan, store, target_store, callback_factory(plan))
        outcomes.append({"plan_id": plan.plan_id, **asdict(outcome)})
    report_store.save(
        "plan_report", from_records(spark, outcomes, SERIES_REPORT_SCHEMA), ["plan_id"]
    )

    schema = f"_index string, {indices.INDEX_SCHEMA.toDDL()}, plan_id bigint"
    documents = from_records(spark, [], schema)
    if names := store.collection_names():
        documents = documents.unionByName(
            store.read(names, "_index"), allowMissingColumns=True
        )
    top_keys = F.sort_array(F.map_keys(variants.members(schemaless.BODY)))
    return schemaless.with_parsed_body(documents).select(
        *DUMP_KEY,
        F.col("plan_id").alias("last_plan_id"),
        top_keys.alias("top_keys"),
        SOURCE,
    )


def load_collections_by_mapping(
    spark: SparkSession, data_dir: str, patch: str = TYPE_PATCH
) -> DataFrame:
    """Load each collection into a typed table using its patched mapping and return field stats.

    Each table's name is the JSON array of its index and type.
    """
    parsed_patch = json_text.load_object(patch)
    if parsed_patch is None:
        raise ValueError("the patch must be a JSON object")
    (store, _), typed_store = _load_dump_into_store(spark, data_dir), Store.scratch(
        spark, "typed"
    )

    def load_collection(collection: Row) -> list[dict]:
        index = store.collection(collection["_index"])
        declared_mappings = (
            json_text.load_object(index.version().settings.get("mappings")) or {}
        )
        mapping = json_text.merge(
            declared_mappings.get(collection["_type"]), parsed_patch
        )
        fields = typed_tables.declared_fields(mapping) or []
        typed_df = typed_tables.to_table(
            filter_by_type(index.read(), collection["_type"]), fields
        )
        table = typed_store.save(json_text.dump(list(collection)), typed_df)
        report = typed_tables.build_field_report(table.read(), table.rejects(), fields)
        return [collection.asDict() | field_stats for field_stats in report]

    collections = (
        read_table(spark, data_dir, "raw_docs").select(*COLLECTION_KEY).distinct()
    )
    reports = _run_concurrently(
        spark, load_collection, indices.iter_settings_rows(collections, "_index")
    )
    return from_records(
        spark, [row for report in reports for row in report], FIELD_REPORT_SCHEMA
    )


def switch_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch each plan's alias from source to target and list alias members with their sizes."""
    store, catalog_indices = _load_dump_into_store(spark, data_dir)
    plans = read_table(spark, data_dir, "migration_plans")
    for plan in indices.iter_settings_rows(plans, "plan_id"):
        if plan.alias_name and plan.from_index and plan.to_index in catalog_indices:
            store.alias(plan.alias_name).switch(plan.from_index, plan.to_index)

    memberships = [
        {"alias_name": alias, "index_name": member}
        for alias in store.alias_names()
        for member in store.alias(alias).members()
    ]
    documents = read_table(spark, data_dir, "raw_docs")
    doc_counts = documents.groupBy(F.col("_index").alias("index_name")).count()
    return (
        from_records(spark, memberships, "alias_name string, index_name string")
        .join(doc_counts, "index_name", "left")
        .selectExpr("alias_name", "index_name", "zeroifnull(count) AS n_docs")
    )


def consolidate_alias_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each alias's indices into one, deduplicating documents by type and id."""
    catalog = read_table(spark, data_dir, "index_catalog")
    documents = read_table(spark, data_dir, "raw_docs")
    return indices.consolidate_aliases(
        Store.scratch(spark, "merged"), catalog, documents
    )


def _load_dump_into_store(spark: SparkSession, data_dir: str) -> tuple[Store, set[str]]:
    store = Store.scratch(spark, "indices")
    catalog = read_table(spark, data_dir, "index_catalog")
    return store, indices.load_dump(
        store, catalog, read_table(spark, data_dir, "raw_docs")
    )


def _dry_run_plans(
    stored_plans: DataFrame, dry_run: Callable[[Plan], dict]
) -> DataFrame:
    """Dry-run plans concurrently. Aliases are not switched, since runs may share a source store."""
    spark = stored_plans.sparkSession
    rows = indices.iter_settings_rows(stored_plans.drop("alias_name"), "plan_id")
    reports = _run_concurrently(spark, dry_run, (Plan(**row.asDict()) for row in rows))
    return from_records(spark, reports, PLAN_REPORT_SCHEMA)


def _run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(MAX_CONCURRENT_RUNS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _run_and_report(plan: Plan, source: Store, target: Store) -> dict:
    outcome = run_plan(plan, source, target)
    row = {"plan_id": plan.plan_id, "status": outcome.status}
    if outcome.report is None:
        return row
    return row | {
        "matched": outcome.report.matched,
        "skipped": outcome.report.dropped,
        "rejected": outcome.report.rejected,
        "applied": outcome.report.written,
        "target_rows": filter_by_type(
            target.collection(plan.to_index).read(), plan.to_type
        ).count(),
    }

"""Store search indices as collections.

An index is a collection of schemaless documents keyed by type and id. Its definition, the JSON
strings `index_settings` and `mappings`, is stored in the collection's settings.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reshelve.columns import CLAIMS, ID, SOURCE
from reshelve.operators import mappings, verbs
from reshelve.operators.lookup import Lookup
from reshelve.operators.python_rows import from_records
from reshelve.storage.store import Store

INDEX_KEY = ("_type", ID)
INDEX_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*INDEX_KEY, SOURCE)]
)
DEFINITION_COLUMNS = ("index_settings", "mappings")


def iter_settings_rows(settings: DataFrame, order_by: str) -> Iterator[Row]:
    """Iterate over a settings table in order on the driver. Each row configures a separate step."""
    return settings.orderBy(order_by).toLocalIterator()


def create_indices(store: Store, definitions: Iterable[Row]) -> None:
    """Create an empty index from each row's `index_name` and definition, unless it exists."""
    for row in definitions:
        definition = {name: row[name] for name in DEFINITION_COLUMNS}
        store.collection(row["index_name"]).create(INDEX_SCHEMA, INDEX_KEY, definition)


def load_dump(store: Store, catalog: DataFrame, documents: DataFrame) -> set[str]:
    """Load a document dump, creating the indices and aliases in its catalog.

    Returns the index names in the catalog. Documents from unlisted indices are stored too.
    """
    catalog_names, indices_by_alias = set(), {}
    for row in iter_settings_rows(catalog, "index_name"):
        create_indices(store, [row])
        catalog_names.add(row["index_name"])
        for alias in set(row["aliases"] or ()) - {None}:
            indices_by_alias.setdefault(alias, []).append(row["index_name"])
    store.route(documents.select("_index", *INDEX_SCHEMA.names), "_index", INDEX_KEY)
    for alias, index_names in indices_by_alias.items():
        store.alias(alias).update(add=index_names)
    return catalog_names


def create_targets(store: Store, plans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Create each plan's `to_index` with the definition of its `from_index`, unless it exists.

    Returns each plan's `outcome` and its target's definition immediately after that plan, with
    plans applied in `plan_id` order.
    """
    catalog_indices = catalog.select("index_name", *DEFINITION_COLUMNS)
    store_only_indices = _read_index_definitions(store).join(
        catalog_indices, "index_name", "left_anti"
    )
    sources = catalog_indices.select("index_name", F.struct(*DEFINITION_COLUMNS))
    existing = catalog_indices.union(store_only_indices).select(
        "index_name", F.struct(*DEFINITION_COLUMNS)
    )
    enriched_plans = (
        plans.selectExpr("plan_id", "from_index", "to_index")
        .withColumn("is_valid", F.expr("(from_index != '' AND to_index != '') IS TRUE"))
        .join(sources.toDF("from_index", "source"), "from_index", "left")
        .join(existing.toDF("to_index", "existing"), "to_index", "left")
    )
    new_targets = (
        enriched_plans.where("is_valid AND source IS NOT NULL AND existing IS NULL")
        .groupBy("to_index")
        .agg(
            F.min("plan_id").alias("created_by"),
            F.min_by("source", "plan_id").alias("created"),
        )
    )
    definitions = new_targets.selectExpr("to_index AS index_name", "created.*")
    create_indices(store, iter_settings_rows(definitions, "index_name"))
    outcome = """CASE WHEN NOT is_valid THEN 'invalid' WHEN plan_id = created_by THEN 'created'
                      WHEN target IS NOT NULL THEN 'exists' ELSE 'no_source' END"""
    return (
        enriched_plans.join(new_targets, "to_index", "left")
        .withColumn("target", F.expr("if(created_by <= plan_id, created, existing)"))
        .selectExpr("plan_id", "to_index", f"{outcome} AS outcome", "target.*")
    )


def consolidate_aliases(
    store: Store, catalog: DataFrame, documents: DataFrame
) -> DataFrame:
    """Write one index per alias, deduplicated by type and id, and read them back.

    Keeps the copy from the member index whose name sorts last. `n_copies` counts the member
    indices that contained the document.
    """
    members = mappings.get_alias_members(catalog)
    aliases = members.groupBy("index_name").agg(F.collect_list("alias_name"))
    alias_documents = (
        Lookup(aliases.toDF("_index", "names"), ["_index"])
        .attach(documents, "aliases")
        .selectExpr(
            "explode(aliases.names) AS alias_name", *INDEX_KEY, "_index", SOURCE
        )
    )
    deduplicated = verbs.collapse(
        alias_documents, ["alias_name", *INDEX_KEY], F.col("_index"), "index"
    )
    deduplicated = deduplicated.withColumnRenamed(CLAIMS, "n_copies")
    index_names = store.route(deduplicated, "alias_name", INDEX_KEY)
    return (
        store.read(index_names, "alias_name") if index_names else deduplicated.limit(0)
    )


def _read_index_definitions(store: Store) -> DataFrame:
    definitions = [
        {"index_name": name, **store.collection(name).version().settings}
        for name in store.collection_names()
    ]
    schema = "index_name string, index_settings string, mappings string"
    return from_records(store.spark, definitions, schema)

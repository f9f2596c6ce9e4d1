"""Jobs that profile, repair and transform the dump of schemaless collections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import (
    ACTION,
    COLLECTION_KEY,
    DUMP_KEY,
    IS_EMPTY,
    ID,
    ORIGIN,
    POSITION,
    REJECT_REASON,
    SOURCE,
)
from reshelve.functions import variants
from reshelve.jobs.tables import SCHEMAS, read_spread, read_table
from reshelve.jobs.workspace import (
    create_empty_collection,
    save_as_collection,
    stored_copy,
)
from reshelve.operators import body_queries, callbacks, mappings, profiling, schemaless
from reshelve.plans.migration import Migration
from reshelve.storage.store import Store

# Prepended to the document id to build the `far` field.
STAMP_PREFIX = "FAAAAAAR"
REVIEW_SCHEMA = (
    "id bigint, score double, verified boolean, posted timestamp_ntz, remark string"
)
REVIEW_SEARCH_REQUEST = """{
    "query": {"bool": {
        "should": [
            {"range": {"score": {"gte": 4.5}}},
            {"range": {"legs.nights": {"gt": 10}}},
            {"match": {"tags": "Île"}}
        ],
        "must_not": [{"term": {"state": "cancelled"}}, {"term": {"opt_in": false}}]
    }},
    "_source": ["id", "tags", "address.town", "legs.nights"]
}"""


def stamp_fields_in_place(
    spark: SparkSession, data_dir: str, run_time: str | None = "2024-01-01 00:00:00"
) -> DataFrame:
    """Set `far` to the prefixed id and `DT` to the run timestamp in every document, in place.

    Uses the current time if `run_time` is None. Non-object bodies are rejected and left unchanged.
    """
    if run_time is None:
        run_time = spark.sql(
            f"SELECT date_format(now(), '{variants.TIME_FORMAT}')"
        ).first()[0]

    def set_fields(body: dict, doc_id: str) -> dict:
        return {**body, "far": STAMP_PREFIX + doc_id, "DT": run_time}

    dump = stored_copy(spark, data_dir, "raw_docs", DUMP_KEY)
    migration = Migration(
        transform=lambda docs: callbacks.map_documents(docs, set_fields, key=DUMP_KEY)
    )
    migration.run(dump, dump)
    return (
        schemaless.with_parsed_body(dump.read())
        .withColumn("members", variants.members(schemaless.BODY))
        .selectExpr(
            *DUMP_KEY,
            "string(members['far']) AS far",
            "string(members['DT']) AS DT",
            "array_size(map_keys(members)) AS n_keys",
            SOURCE,
        )
    )


def split_legs(body: dict, doc_id: str) -> dict | list | None:
    """Drop cancelled bookings, split those with a list of legs, and pass the rest through."""
    if body.get("state") == "cancelled":
        return None
    if isinstance(body.get("legs"), list):
        return [leg if isinstance(leg, dict) else None for leg in body["legs"]]
    return body


def flat_map_documents(
    spark: SparkSession, data_dir: str, callback: callbacks.Callback = split_legs
) -> DataFrame:
    """Return every document emitted by `callback`, with its source id, position and new id."""
    emitted_df = (
        callbacks.flat_map_documents(
            read_spread(spark, data_dir, "raw_docs"), callback, key=DUMP_KEY
        )
        .where(f"NOT {IS_EMPTY}")
        .selectExpr(
            *COLLECTION_KEY,
            f"{ORIGIN} AS {ID}",
            f"{POSITION} AS leg_pos",
            f"{ID} AS new_id",
            SOURCE,
            REJECT_REASON,
        )
    )
    table = save_as_collection("emitted", emitted_df, [*DUMP_KEY, "leg_pos"])
    missing_id_df = table.rejects().where(f"{REJECT_REASON} = 'missing_id'")
    return (
        table.read()
        .unionByName(missing_id_df, allowMissingColumns=True)
        .drop(REJECT_REASON)
    )


def migrate_with_callback(
    spark: SparkSession,
    data_dir: str,
    callback: callbacks.Callback = split_legs,
    actions: Sequence[str] = ("index", "create"),
) -> DataFrame:
    """Apply `callback` to every document and write the results keyed by new id, once per action.

    For duplicate ids, `index` keeps the last result and `create` keeps the first.
    """
    transform = partial(callbacks.flat_map_documents, callback=callback, key=DUMP_KEY)
    provenance = {"parent_key": F.col(ORIGIN), "leg_pos": F.col(POSITION)}
    migrations = [
        Migration(transform=transform, action=a, provenance=provenance) for a in actions
    ]
    source = read_spread(spark, data_dir, "raw_docs")
    store = Store.scratch(spark, "migrated")
    schema = (
        transform(source)
        .withColumns(provenance)
        .select(*DUMP_KEY, *provenance, SOURCE)
        .schema
    )
    for migration in migrations:
        target = store.collection(migration.action)
        target.create(schema, DUMP_KEY)
        migration.run(source, target)
    return store.read(actions, ACTION)


def copy_schemaless_by_request(
    spark: SparkSession, data_dir: str, request: str = REVIEW_SEARCH_REQUEST
) -> DataFrame:
    """Copy the documents matching a JSON search request, projected to the requested fields."""
    search = body_queries.to_request(request)
    project_fields = partial(
        body_queries.select_fields, paths=search.fields, key=DUMP_KEY
    )
    migration = Migration(
        where=search.where,
        transform=schemaless.pass_objects if search.fields is None else project_fields,
    )
    target = create_empty_collection(spark, "selected", SCHEMAS["raw_docs"], DUMP_KEY)
    migration.run(read_table(spark, data_dir, "raw_docs"), target)
    return profiling.with_scalar_counts(target.read()).select(
        *DUMP_KEY, "n_scalars", SOURCE
    )


def init_schema(
    spark: SparkSession,
    data_dir: str,
    type_name: str = "review",
    schema: str = REVIEW_SCHEMA,
) -> DataFrame:
    """Apply an initial schema to documents of one type. `rejected_at` identifies any mismatch."""
    documents = read_table(spark, data_dir, "raw_docs").where(
        F.col("_type") == type_name
    )
    table = save_as_collection(
        type_name, schemaless.apply_schema(documents, schema), DUMP_KEY
    )
    rejected_df = table.rejects().selectExpr(
        *DUMP_KEY, f"{REJECT_REASON} AS rejected_at"
    )
    return table.read().unionByName(rejected_df, allowMissingColumns=True)


def rename_dotted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively replace dots in keys with underscores, for targets that reject dotted keys."""
    renamed_df = schemaless.replace_in_keys(
        read_spread(spark, data_dir, "raw_docs"), ".", "_"
    )
    return save_as_collection("undotted", renamed_df, DUMP_KEY).read()


def normalize_one_or_many(
    spark: SparkSession, data_dir: str, field: str = "tags"
) -> DataFrame:
    """Normalize a field holding either a single value or an array to an array of strings."""
    return schemaless.read_field_as_array(
        read_table(spark, data_dir, "raw_docs"), field
    )


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed JSON types per collection and field path, as input for a schema patch."""
    return profiling.field_types(read_spread(spark, data_dir, "raw_docs"))


def find_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that a strict target would reject under each collection's declared schema."""
    catalog = read_table(spark, data_dir, "index_catalog")
    return mappings.find_schema_conflicts(
        read_spread(spark, data_dir, "raw_docs"), catalog
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text field's cardinality to help choose exact-match or full-text indexing."""
    return profiling.text_field_cardinality(read_table(spark, data_dir, "raw_docs"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document size quantiles per collection to help choose batch sizes."""
    return profiling.size_quantiles(read_table(spark, data_dir, "raw_docs"))

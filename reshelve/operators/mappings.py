"""Work with index mappings, the JSON schemas declared by a search store.

A catalog has one row per index, with `index_name`, `aliases`, `index_settings` and `mappings`.
The mappings are a JSON object from type name to schema, and a schema lists its fields under
`properties`.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from reshelve.columns import COLLECTION_KEY, DUMP_KEY, ID, SOURCE
from reshelve.errors import SchemaConflictError
from reshelve.functions import json_text, variants
from reshelve.operators.lookup import Lookup
from reshelve.operators.profiling import field_occurrences
from reshelve.operators.python_rows import expand_rows

# JSON types accepted by each mapping type. Unlisted mapping types accept any JSON type.
ACCEPTED_TYPES = {
    "string": ["string"],
    "date": ["string"],
    "long": ["long"],
    "double": ["long", "double"],
    "boolean": ["boolean"],
}

# Spark data type for each mapping type.
COLUMN_TYPES = {
    "string": StringType(),
    "text": StringType(),
    "keyword": StringType(),
    "constant_keyword": StringType(),
    "wildcard": StringType(),
    "ip": StringType(),
    "date": TimestampNTZType(),
    "byte": ByteType(),
    "short": ShortType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def to_schema(mapping: object, like: DataType | None = None) -> StructType:
    """Convert an object mapping to a Spark schema. Unsupported types raise `SchemaConflictError`.

    Mappings do not specify which fields are arrays. A field becomes an array if it is one in the
    reference schema `like`, or if it is absent from `like` and declared `nested`. Fields with
    neither a type nor subfields are skipped because their column type cannot be inferred.
    """
    schema = StructType()
    if _accepted_types(mapping) != ["object"]:
        return schema
    existing_types = (
        {field.name: field.dataType for field in like}
        if isinstance(like, StructType)
        else {}
    )
    for name, field_mapping in mapping["properties"].items():
        declared_type = (
            str(field_mapping.get("type", "object"))
            if isinstance(field_mapping, dict)
            else "object"
        )
        existing_type = existing_types.get(name)
        is_array = isinstance(existing_type, ArrayType) or (
            existing_type is None and declared_type == "nested"
        )
        nested_schema = to_schema(
            field_mapping,
            (
                existing_type.elementType
                if isinstance(existing_type, ArrayType)
                else existing_type
            ),
        )
        data_type = (
            nested_schema if nested_schema.names else COLUMN_TYPES.get(declared_type)
        )
        if data_type is not None:
            schema.add(name, ArrayType(data_type) if is_array else data_type)
        elif declared_type not in ("object", "nested"):
            raise SchemaConflictError(
                f"no column type can hold {name!r}, a {declared_type}"
            )
    return schema


def get_alias_members(catalog: DataFrame) -> DataFrame:
    """Return the distinct (`alias_name`, `index_name`) pairs."""
    return catalog.selectExpr(
        "explode(array_distinct(array_compact(aliases))) AS alias_name", "index_name"
    )


def describe_collections(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the schema, settings, aliases and size of each declared or non-empty collection."""
    shards = variants.get_path("_settings", "$.number_of_shards")
    indices = variants.with_parsed_json(catalog, "index_settings", "_settings").select(
        F.col("index_name").alias("_index"),
        F.lit(True).alias("in_catalog"),
        F.expr("sort_array(array_distinct(array_compact(aliases))) AS aliases"),
        variants.as_long(shards).try_cast("int").alias("shards"),
    )
    properties = variants.members(variants.get_path("schema", "$.properties"))
    declared_fields = (
        variants.with_parsed_json(catalog, "mappings", "_mappings")
        .select(
            F.col("index_name").alias("_index"),
            F.explode(variants.members("_mappings")).alias("_type", "schema"),
        )
        .select(*COLLECTION_KEY, F.sort_array(F.map_keys(properties)).alias("fields"))
    )
    sizes = documents.groupBy(*COLLECTION_KEY).agg(
        F.count("*").alias("n_docs"), F.sum(F.octet_length(SOURCE)).alias("n_bytes")
    )
    return (
        sizes.join(declared_fields, list(COLLECTION_KEY), "full")
        .join(indices, "_index", "left")
        .selectExpr(
            *COLLECTION_KEY,
            "coalesce(in_catalog, false) AS in_catalog",
            "coalesce(aliases, array()) AS aliases",
            "coalesce(fields, array()) AS declared_fields",
            "shards",
            "zeroifnull(n_docs) AS n_docs",
            "zeroifnull(n_bytes) AS n_bytes",
        )
    )


def apply_mapping_patches(plans: DataFrame, catalog: DataFrame) -> DataFrame:
    """Merge each plan's `mapping_patch` into its source schema and return one row per scalar."""
    sources = catalog.selectExpr("index_name AS from_index", "mappings")
    return expand_rows(
        plans.where("mapping_patch IS NOT NULL").join(sources, "from_index", "left"),
        _iter_patched_scalars,
        inputs=["mappings", "from_type", "mapping_patch"],
        outputs="field_path string, leaf_value string, origin string",
        keep=["plan_id"],
    )


def find_schema_conflicts(documents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the fields of each document that violate its collection's declared schema.

    Documents and schemas are both flattened to paths and then joined. A field is validated only
    if its parent is declared as an object, so nothing is reported below a field that is itself
    undeclared or of the wrong type.
    """
    declared_objects = expand_rows(
        catalog.withColumnRenamed("index_name", "_index"),
        _iter_declared_objects,
        inputs=["mappings"],
        outputs="_type string, parent string, accepts map<string, array<string>>",
        keep=["_index"],
    )
    fields = field_occurrences(documents, DUMP_KEY).withColumn(
        "parent",
        F.expr(
            "left(field_path, length(field_path) - instr(reverse(field_path), '/'))"
        ),
    )
    problem = """CASE
        WHEN json_type = 'unreadable' THEN 'unreadable'
        WHEN NOT map_contains_key(declared.accepts, field_path) THEN 'undeclared'
        WHEN json_type IN ('list', 'null') THEN NULL
        WHEN NOT array_contains(declared.accepts[field_path], json_type) THEN 'wrong_type' END"""
    return (
        Lookup(declared_objects, [*COLLECTION_KEY, "parent"])
        .attach(fields, "declared", spread_by=[ID])
        .where("declared IS NOT NULL")
        .selectExpr(*DUMP_KEY, "field_path", f"{problem} AS problem")
        .where("problem IS NOT NULL")
        .distinct()
    )


def _iter_patched_scalars(
    mappings: str | None, type_name: str | None, patch_text: str
) -> Iterator[tuple]:
    patch = json_text.load_object(patch_text)
    if not patch:
        return
    schema = (json_text.load_object(mappings) or {}).get(type_name)
    patched_paths = {path for path, _ in _iter_scalars(patch)}
    for path, value in _iter_scalars(
        json_text.merge(schema, patch, lists_by_position=True)
    ):
        if value is not None:
            value = (
                json_text.storable(value)
                if isinstance(value, str)
                else json_text.dump(value)
            )
        yield path, value, "patch" if path in patched_paths else "source"


def _iter_scalars(value: object, path: str = "") -> Iterator[tuple[str, object]]:
    if not isinstance(value, (dict, list)):
        yield path, value
        return
    for key, item in value.items() if isinstance(value, dict) else enumerate(value):
        yield from _iter_scalars(item, json_text.extend_pointer(path, str(key)))


def _iter_declared_objects(mappings: str | None) -> Iterator[tuple]:
    """Yield (type name, path, accepted types per field) for every object that has properties."""
    queue = [
        (name, "", schema)
        for name, schema in (json_text.load_object(mappings) or {}).items()
    ]
    for type_name, path, mapping in queue:
        if _accepted_types(mapping) == ["object"]:
            fields = {
                json_text.extend_pointer(path, k): v
                for k, v in mapping["properties"].items()
            }
            yield type_name, path, [
                (field, _accepted_types(v)) for field, v in fields.items()
            ]
            queue.extend((type_name, field, v) for field, v in fields.items())


def _accepted_types(mapping: object) -> list[str] | None:
    if not isinstance(mapping, dict):
        return None
    if isinstance(mapping.get("properties"), dict):
        return ["object"]
    return ACCEPTED_TYPES.get(str(mapping.get("type")))

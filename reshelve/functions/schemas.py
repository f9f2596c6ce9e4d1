"""Merge and prune nested schemas, and cast documents from one schema to another.

Fields are matched by name at every depth. Spark's built-in struct cast is positional, which
misaligns values when a field is inserted in the middle. Paths use dot notation and traverse
arrays, so `bus.locales.lang` refers to a field of every locale of every unit.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from reshelve.columns import METADATA_COLUMNS, document_schema, quoted
from reshelve.errors import SchemaConflictError
from reshelve.functions.json_text import TIMESTAMP_FORMAT_OPTIONS

_PADDED_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_COMPLEX_TYPES = (StructType, ArrayType, MapType)


def as_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def merge_schemas(schema: DataType, patch: DataType) -> DataType:
    """Merge `patch` into `schema`: override types, keep omitted fields and append new ones."""
    if _both_instances_of(ArrayType, schema, patch):
        return ArrayType(merge_schemas(schema.elementType, patch.elementType))
    if not _both_instances_of(StructType, schema, patch):
        return patch.toNullable() if isinstance(patch, _COMPLEX_TYPES) else patch
    fields = {field.name: field for field in schema.toNullable()}
    for new in patch:
        old = fields.get(new.name, new)
        data_type = merge_schemas(old.dataType, new.dataType)
        fields[new.name] = StructField(
            new.name, data_type, metadata=old.metadata | new.metadata
        )
    return StructType(list(fields.values()))


def find_type_conflicts(schema: DataType, other: DataType, path: str = "") -> list[str]:
    """Return the paths that exist in both schemas with different types."""
    if _both_instances_of(ArrayType, schema, other):
        return find_type_conflicts(schema.elementType, other.elementType, path)
    if not _both_instances_of(StructType, schema, other):
        return [] if _is_same_type(schema, other) else [path]
    return [
        conflict
        for name, left_type, right_type in _shared_fields(schema, other)
        for conflict in find_type_conflicts(
            left_type, right_type, _join_path(path, name)
        )
    ]


def extend(schema: StructType, incoming: StructType) -> StructType:
    """Add new fields from `incoming`. Raise `SchemaConflictError` if a type would change."""
    conflicts = find_type_conflicts(schema, incoming)
    if conflicts:
        raise SchemaConflictError(
            f"the write would change the type of {', '.join(conflicts)}"
        )
    return merge_schemas(schema, incoming)


def struct_paths(schema: StructType) -> Iterator[str]:
    """Yield the quoted path of every field, recursing into structs but not arrays."""
    for field in schema:
        yield quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield from (
                f"{quoted(field.name)}.{path}" for path in struct_paths(field.dataType)
            )


def keep_paths(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to `paths`, preserving its field order. Unknown paths are ignored."""
    return _prune(schema, set(paths), keep=True) or StructType()


def drop_paths(schema: StructType, paths: Iterable[str]) -> StructType:
    """Drop `paths` from `schema`, along with any structs left empty."""
    return _prune(schema, set(paths), keep=False) or StructType()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast documents to `schema`. Missing fields and values that cannot be cast become null."""
    source_schema = df.schema
    cast_cols = [
        (
            cast_value(
                F.col(quoted(field.name)),
                source_schema[field.name].dataType,
                field.dataType,
            )
            if field.name in source_schema.names
            else _typed_null(field.dataType)
        )
        for field in schema
    ]
    metadata_cols = [name for name in source_schema.names if name in METADATA_COLUMNS]
    return df.select(*cast_cols, *metadata_cols).toDF(*schema.names, *metadata_cols)


def widen_schema(df: DataFrame, fields: StructType) -> DataFrame:
    """Add or cast columns to match the types in `fields` exactly, keeping all other columns."""
    schema = df.schema
    if all(
        f.name in schema.names and _is_same_type(schema[f.name].dataType, f.dataType)
        for f in fields
    ):
        return df
    other_fields = [
        field for field in document_schema(df) if field.name not in fields.names
    ]
    return conform_to_schema(df, StructType([*other_fields, *fields]))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. Columns with type conflicts become strings (JSON if nested)."""
    dfs = list(dfs)
    conflicting_cols = {
        name
        for left_df, right_df in combinations(dfs, 2)
        for name, left_type, right_type in _shared_fields(
            left_df.schema, right_df.schema
        )
        if find_type_conflicts(left_type, right_type)
    }

    def cast_to_string(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        is_nested = isinstance(field.dataType, _COMPLEX_TYPES)
        return (
            F.to_json(value, TIMESTAMP_FORMAT_OPTIONS)
            if is_nested
            else value.cast("string")
        )

    aligned_dfs = [
        df.withColumns(
            {f.name: cast_to_string(f) for f in df.schema if f.name in conflicting_cols}
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def first_type_mismatch(df: DataFrame, schema: StructType) -> Column:
    """Return the path of the first value `conform_to_schema` cannot cast, or null if none."""
    checks = [
        _find_mismatch_path(F.col(quoted(name)), from_type, to_type, name)
        for name, from_type, to_type in _shared_fields(df.schema, schema)
        if find_type_conflicts(from_type, to_type)
    ]
    return F.coalesce(*checks, _typed_null(StringType()))


def cast_value(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Cast a value, matching nested fields by name. Numbers are never truncated to fit."""
    if _is_same_type(from_type, to_type):
        return value
    if _both_instances_of(ArrayType, from_type, to_type):
        return F.transform(
            value, lambda x: cast_value(x, from_type.elementType, to_type.elementType)
        )
    if _both_instances_of(StructType, from_type, to_type):
        cast_cols = {
            name: cast_value(value[name], *types)
            for name, *types in _shared_fields(from_type, to_type)
        }
        fields = [
            (
                cast_cols[f.name] if f.name in cast_cols else _typed_null(f.dataType)
            ).alias(f.name)
            for f in to_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(from_type, _COMPLEX_TYPES) or isinstance(to_type, _COMPLEX_TYPES):
        raise SchemaConflictError(
            f"cannot convert {from_type.simpleString()} to {to_type.simpleString()}"
        )
    converted = value.try_cast(to_type)
    if isinstance(to_type, IntegralType) and isinstance(from_type, StringType):
        return F.when(value.rlike(_PADDED_INTEGER_PATTERN), converted)
    if isinstance(to_type, IntegralType) and isinstance(from_type, FractionalType):
        return F.when(converted == value, converted)
    return converted


def _find_mismatch_path(
    value: Column, from_type: DataType, to_type: DataType, path: str
) -> Column:
    if _both_instances_of(ArrayType, from_type, to_type):
        mismatch_paths = F.transform(
            value,
            lambda x: _find_mismatch_path(
                x, from_type.elementType, to_type.elementType, path
            ),
        )
        return F.get(F.array_compact(mismatch_paths), 0)
    if _both_instances_of(StructType, from_type, to_type):
        checks = [
            _find_mismatch_path(
                value[name], from_field_type, to_field_type, _join_path(path, name)
            )
            for name, from_field_type, to_field_type in _shared_fields(
                from_type, to_type
            )
            if find_type_conflicts(from_field_type, to_field_type)
        ]
        return F.coalesce(*checks)
    return F.when(
        value.isNotNull() & cast_value(value, from_type, to_type).isNull(), path
    )


def _prune(
    data_type: DataType, paths: set[str], keep: bool, path: str = ""
) -> DataType | None:
    if path and path in paths:
        return data_type if keep else None
    if isinstance(data_type, ArrayType):
        element_type = _prune(data_type.elementType, paths, keep, path)
        return (
            None
            if element_type is None
            else ArrayType(element_type, data_type.containsNull)
        )
    if not isinstance(data_type, StructType):
        return None if keep else data_type
    fields = [
        StructField(field.name, pruned, field.nullable, field.metadata)
        for field in data_type
        if (pruned := _prune(field.dataType, paths, keep, _join_path(path, field.name)))
        is not None
    ]
    return StructType(fields) if fields else None


def _shared_fields(
    left: StructType, right: StructType
) -> Iterator[tuple[str, DataType, DataType]]:
    for field in left:
        if field.name in right.names:
            yield field.name, field.dataType, right[field.name].dataType


def _both_instances_of(type_class: type, left: DataType, right: DataType) -> bool:
    return isinstance(left, type_class) and isinstance(right, type_class)


def _is_same_type(left: DataType, right: DataType) -> bool:
    """Check whether two types are equal, ignoring nullability and metadata."""
    return left.simpleString() == right.simpleString()


def _join_path(path: str, name: str) -> str:
    return f"{path}.{name}" if path else name


def _typed_null(data_type: DataType) -> Column:
    return F.lit(None).cast(data_type)

"""Convert schemaless documents to a table that has a column for every field of a mapping.

A field with `properties` accepts an object or a list of objects, and is stored as an array of
structs. Numbers are stored at their declared width. Fields that are not numeric, boolean or date
accept any value: strings in text fields are stored unchanged, everything else as JSON text.

That JSON is serialized in Python from the original body, because variants have limited nesting
depth and numeric precision. Spark then validates and casts the declared members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from reshelve.columns import (
    METADATA_COLUMNS,
    DUMP_KEY,
    ID,
    RAW,
    REJECT_REASON,
    SOURCE,
    quoted,
)
from reshelve.functions import json_text, variants
from reshelve.functions.nested import evaluate_once, with_computed_column
from reshelve.operators.mappings import COLUMN_TYPES
from reshelve.operators.python_rows import expand_rows

TYPE_MISMATCH_PREFIX = "wrong_type:"


@dataclass(frozen=True)
class Field:
    """A declared field. `path` is its JSON pointer, and `fields` is None unless it is an object.

    Spark column names are case-insensitive, so `column` is `name` with underscores appended as
    needed to avoid collisions.
    """

    name: str
    column: str
    path: str
    declared_type: str | None
    fields: Sequence[Field] | None

    @property
    def data_type(self) -> DataType | None:
        """The Spark data type, or None for objects and unrecognized types."""
        return COLUMN_TYPES.get(self.declared_type) if self.fields is None else None


def declared_fields(mapping: object, path: str = "") -> list[Field] | None:
    properties = mapping.get("properties") if isinstance(mapping, dict) else None
    if not isinstance(properties, dict):
        return None
    fields = []
    used_names = {""} if path else {"", *DUMP_KEY, *METADATA_COLUMNS}
    for name, field_mapping in properties.items():
        column = name
        pointer = json_text.extend_pointer(path, name)
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        type_name = (
            field_mapping.get("type") if isinstance(field_mapping, dict) else None
        )
        type_name = type_name if isinstance(type_name, str) else None
        fields.append(
            Field(
                name,
                column,
                pointer,
                type_name,
                declared_fields(field_mapping, pointer),
            )
        )
    return fields


def to_table(
    documents: DataFrame, fields: Sequence[Field], key: Sequence[str] = (ID,)
) -> DataFrame:
    """Convert documents to typed rows for `Store.save`.

    Nulls are valid for any type, and undeclared keys are ignored. A body that is not an object or
    has type mismatches is rejected and preserved in `_raw`. The reject reason is 'unreadable', or
    `TYPE_MISMATCH_PREFIX` followed by a JSON list of the mismatched paths.
    """

    def project_declared_fields(text: str | None) -> Iterator[tuple]:
        obj = json_text.load_object(text)
        yield (
            (
                None
                if obj is None
                else json_text.dump(_extract_declared_members(fields, obj))
            ),
        )

    projected = expand_rows(
        documents,
        project_declared_fields,
        [SOURCE],
        "_declared string",
        keep=[*key, SOURCE],
    )
    parsed = variants.with_parsed_json(projected, "_declared", "_body")
    body = F.col("_body")
    validated = with_computed_column(parsed, "_checked", _convert_object(fields, body))
    mismatches = F.col("_checked.misfits")
    reason = F.when(body.isNull(), "unreadable").when(
        F.size(mismatches) > 0,
        F.concat(F.lit(TYPE_MISMATCH_PREFIX), F.to_json(F.array_distinct(mismatches))),
    )
    return validated.select(
        *key,
        *(
            F.col("_checked.typed")[field.column].alias(field.column)
            for field in fields
        ),
        reason.alias(REJECT_REASON),
        F.when(reason.isNotNull(), F.col(SOURCE)).alias(RAW),
    )


def build_field_report(
    table: DataFrame, rejects: DataFrame, fields: Sequence[Field]
) -> list[dict]:
    """Return the value count, maximum and type mismatch count per field, including parents."""
    field_values = list(
        _iter_field_values(
            fields, F.array(F.struct(*(quoted(f.column) for f in fields)))
        )
    )
    if not field_values:
        return []
    aggregations = []
    for field, values in field_values:
        row_max = (
            F.array_max(values)
            if isinstance(field.data_type, NumericType)
            else F.lit(None)
        )
        n_values = F.zeroifnull(F.sum(F.size(values)))
        aggregations.append(F.struct(n_values, F.max(row_max.cast("double"))))
    paths = F.from_json(
        F.substr(REJECT_REASON, F.lit(len(TYPE_MISMATCH_PREFIX) + 1)), "array<string>"
    )
    mismatch_counts = dict(
        rejects.select(F.explode(paths)).groupBy("col").count().collect()
    )
    return [
        {
            "field_path": field.path,
            "field_type": field.declared_type,
            "n_values": n_values,
            "max_value": max_value,
            "n_misfits": mismatch_counts.get(field.path, 0),
        }
        for (field, _), (n_values, max_value) in zip(
            field_values, table.agg(*aggregations).first()
        )
    ]


def _extract_declared_members(fields: Sequence[Field], obj: dict) -> dict:
    """Extract the declared members for `_convert_object`, or the full JSON if none are declared."""
    if not fields:
        return {"text": json_text.dump(obj)}
    return {
        f.name: _extract_member(f, obj[f.name])
        for f in fields
        if obj.get(f.name) is not None
    }


def _extract_member(field: Field, value: object) -> object:
    def prune_container(item: object) -> object:
        """Replace a list or object with `[]`; it is a type mismatch regardless of its contents."""
        return [] if isinstance(item, (list, dict)) else item

    if field.fields is not None:
        return [
            (
                _extract_declared_members(field.fields, item)
                if isinstance(item, dict)
                else prune_container(item)
            )
            for item in (value if isinstance(value, list) else [value])
        ]
    data_type = field.data_type
    if data_type is None or (
        isinstance(data_type, StringType) and not isinstance(value, str)
    ):
        return json_text.dump(value)
    return prune_container(value)


def _checked(typed: Column, mismatches: Iterable[Column]) -> Column:
    empty_array = F.array().cast("array<string>")
    return F.struct(
        typed.alias("typed"), F.concat(empty_array, *mismatches).alias("misfits")
    )


def _convert_object(fields: Sequence[Field], value: Column) -> Column:
    """Return a struct of the converted object (`typed`) and its type mismatch paths (`misfits`)."""
    if not fields:
        # A struct without fields cannot be stored.
        return _checked(variants.as_string(variants.get_path(value, "$.text")), [])
    members = [
        evaluate_once(
            variants.fields(value, f.name)[f.name], partial(_convert_field, f)
        ).alias(f.column)
        for f in fields
    ]

    def combine_fields(converted: Column) -> Column:
        typed = F.struct(
            *(converted[f.column]["typed"].alias(f.column) for f in fields)
        )
        mismatches = (converted[f.column]["misfits"] for f in fields)
        return _checked(F.when(variants.is_object(value), typed), mismatches)

    return evaluate_once(F.struct(*members), combine_fields)


def _convert_field(field: Field, value: Column) -> Column:
    def flag_mismatch(condition: Column) -> Column:
        return F.array_compact(F.array(F.when(condition, field.path)))

    is_present = ~variants.is_absent(value)
    data_type = field.data_type
    if field.fields is not None:
        items = F.coalesce(variants.as_array(value), F.array(value))
        has_non_object = F.exists(
            items, lambda v: ~variants.is_absent(v) & ~variants.is_object(v)
        )
        return evaluate_once(
            F.transform(items, lambda item: _convert_object(field.fields, item)),
            lambda objects: _checked(
                F.when(is_present, objects["typed"]),
                [flag_mismatch(has_non_object), F.flatten(objects["misfits"])],
            ),
        )
    if data_type is None or data_type == StringType():
        return _checked(variants.as_string(value), [])
    typed = variants.as_scalar(
        value, data_type, allow_text=isinstance(data_type, NumericType)
    )
    if isinstance(data_type, FractionalType):
        typed = evaluate_once(
            typed, lambda number: F.when(F.abs(number) < float("inf"), number)
        )
    return evaluate_once(
        typed,
        lambda scalar: _checked(scalar, [flag_mismatch(is_present & scalar.isNull())]),
    )


def _iter_field_values(
    fields: Sequence[Field], objects: Column
) -> Iterator[tuple[Field, Column]]:
    """Recursively yield each field with an array of its non-null values per row."""
    for field in fields:
        values = F.array_compact(objects[field.column])
        if field.fields is not None:
            values = F.array_compact(F.flatten(values))
        yield field, values
        yield from _iter_field_values(field.fields or (), values)

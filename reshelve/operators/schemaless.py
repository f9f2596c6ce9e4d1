"""Transform schemaless documents, whose bodies are stored as JSON strings in `_source`."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshelve.columns import METADATA_COLUMNS, DUMP_KEY, RAW, REJECT_REASON, SOURCE
from reshelve.functions import json_text, schemas, variants
from reshelve.operators import results
from reshelve.operators.python_rows import expand_rows

BODY = "_body"


def with_parsed_body(
    documents: DataFrame, wide_integers_as_text: bool = False
) -> DataFrame:
    """Add `_body` containing the parsed body, or null if it is not a JSON object."""
    parsed = variants.with_parsed_json(documents, SOURCE, BODY, wide_integers_as_text)
    return parsed.withColumn(BODY, F.when(variants.is_object(F.col(BODY)), F.col(BODY)))


def pass_objects(documents: DataFrame) -> DataFrame:
    """Pass bodies through unchanged, marking `{}` as empty and rejecting non-objects."""
    n_keys = F.size(variants.members(BODY))
    validated = results.reject(
        with_parsed_body(documents), F.when(F.isnull(BODY), "unreadable")
    )
    return results.mark_empty(validated, n_keys == 0).drop(BODY)


def apply_schema(
    documents: DataFrame, schema: StructType | str, key: Sequence[str] = DUMP_KEY
) -> DataFrame:
    """Cast bodies to typed columns. Numbers and booleans may be encoded as strings.

    Documents that do not match the schema are rejected. The reason is the first mismatched field,
    or `_source` for a non-object body. Rejected rows have null typed columns and retain their
    original body in `_raw`.
    """
    schema = schemas.as_schema(schema)
    body = F.col(BODY)
    mismatch = variants.first_type_mismatch(body, schema, allow_text=True)
    validated = results.reject(
        with_parsed_body(documents), F.when(body.isNull(), SOURCE).otherwise(mismatch)
    )
    typed = validated.withColumns(
        {
            BODY: F.when(F.isnull(REJECT_REASON), body.try_cast(schema)),
            RAW: F.when(F.isnotnull(REJECT_REASON), F.col(SOURCE)),
        }
    )
    return typed.select(
        *key, f"{BODY}.*", *(name for name in typed.columns if name in METADATA_COLUMNS)
    )


def read_field_as_array(
    documents: DataFrame, field_name: str, key: Sequence[str] = DUMP_KEY
) -> DataFrame:
    """Read a top-level field of each object as an array of strings, wrapping single values.

    `shape` records how the field was stored. Strings, integers and booleans are kept; all other
    values are dropped and counted in `n_dropped`.
    """
    value = F.col("_value")
    is_absent = variants.is_absent(value)
    array_value = variants.as_array(value)
    shape = (
        F.when(is_absent, "absent")
        .when(array_value.isNull(), "single")
        .otherwise("list")
    )
    items = F.when(is_absent, F.array()).otherwise(
        F.coalesce(array_value, F.array(value))
    )
    return (
        with_parsed_body(documents, wide_integers_as_text=True)
        .where(f"{BODY} IS NOT NULL")
        .select(
            *key, variants.fields(F.col(BODY), field_name)[field_name].alias("_value")
        )
        .select(
            *key,
            shape.alias("shape"),
            F.transform(
                items, lambda item: variants.as_text(item, booleans=True)
            ).alias("_texts"),
        )
        .select(
            *key,
            "shape",
            F.array_compact("_texts").alias(field_name),
            F.expr("size(_texts) - size(array_compact(_texts)) AS n_dropped"),
        )
    )


def replace_in_keys(
    documents: DataFrame, old: str, new: str, key: Sequence[str] = DUMP_KEY
) -> DataFrame:
    """Recursively replace `old` with `new` in JSON keys. Non-object bodies are rejected.

    If keys in an object collide, keep the unchanged key, or else the one whose original name sorts
    first. `n_renamed`, `n_dropped` and `all_keys` summarize the result.
    """

    def rename_keys(text: str | None) -> Iterator[tuple]:
        body = json_text.load_object(text)
        if body is None:
            yield None, None, None, text, "unreadable"
            return
        renamer = _KeyRenamer(old, new)
        body = renamer.apply(body)
        all_keys = sorted(map(json_text.storable, renamer.keys))
        yield renamer.n_renamed, renamer.n_dropped, all_keys, json_text.dump(body), None

    output_schema = f"n_renamed int, n_dropped int, all_keys array<string>, {SOURCE} string, {REJECT_REASON} string"
    return expand_rows(documents, rename_keys, [SOURCE], output_schema, keep=key)


@dataclass
class _KeyRenamer:
    old: str
    new: str
    n_renamed: int = 0
    n_dropped: int = 0
    keys: set[str] = field(default_factory=set)

    def apply(self, value: object) -> object:
        if isinstance(value, list):
            return [self.apply(item) for item in value]
        if not isinstance(value, dict):
            return value
        candidates = {}
        for key in value:
            candidates.setdefault(key.replace(self.old, self.new), []).append(key)
        new_to_old = {
            name: name if name in keys else min(keys)
            for name, keys in candidates.items()
        }
        self.n_renamed += sum(name != key for name, key in new_to_old.items())
        self.n_dropped += len(value) - len(new_to_old)
        self.keys.update(new_to_old)
        return {name: self.apply(value[key]) for name, key in new_to_old.items()}

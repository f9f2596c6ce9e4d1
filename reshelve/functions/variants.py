"""Inspect schemaless JSON in the JVM using Spark's variant type.

Spark's casts are lenient: they cast 7.9 to an integer and an object to a string. These functions
check the JSON type first, so mismatched values are reported instead of silently coerced.

The JVM parser rejects some valid JSON: duplicate keys, very deep nesting, and very long strings,
keys and numbers. Only rejected inputs fall back to the Python parser, which has no such limits.
"""

import sys
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from reshelve.functions import json_text
from reshelve.functions.nested import evaluate_once, with_computed_column
from reshelve.functions.predicates import all_of
from reshelve.functions.variant_bytes import to_variant

# Timestamp format used in documents, as a Spark datetime pattern and as a regular expression.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# String formats accepted for numbers and booleans when `allow_text` is set.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BOOLEAN_PATTERN = r"\A(true|false)\z"

# Spark traverses variants recursively, so Python returns deeper values as JSON strings.
_MAX_DEPTH = 200
_END_SENTINEL = uuid.uuid4().hex


def with_parsed_json(
    df: DataFrame, input_col: str, output_col: str, wide_integers_as_text: bool = False
) -> DataFrame:
    """Parse `input_col` into `output_col`, giving null unless it is exactly one valid JSON value.

    An array of strings produces an array of variants. Each string is parsed once however often it
    is referenced, and duplicate keys keep their last value. Variants cannot distinguish integers
    wider than 64 bits from fractional numbers; `wide_integers_as_text` converts them to strings.
    """
    is_array = isinstance(df.schema[input_col].dataType, ArrayType)
    texts = F.col(input_col) if is_array else F.array(input_col)
    df = with_computed_column(
        df, output_col, F.transform(texts, lambda t: _parse(t, wide_integers_as_text))
    )
    unparsed = F.zip_with(
        texts, output_col, lambda text, value: F.when(value.isNull(), text)
    )
    needs_fallback = F.exists(output_col, lambda value: value.isNull())
    fallback = _parse_in_python(F.when(needs_fallback, unparsed), wide_integers_as_text)
    values = F.zip_with(
        output_col, as_array(fallback), lambda a, b: F.coalesce(a, get_path(b, "$[0]"))
    )
    values = F.coalesce(values, output_col)
    return with_computed_column(df, output_col, values if is_array else values[0])


def is_unparseable_by_jvm(text: Column) -> Column:
    """Check whether JVM parsing fails. If so, the variant is unsafe to serialize back to JSON."""
    return _parse(text, refuse_wide_numbers=False).isNull()


def get_path(value: Column | str, path: Column | str) -> Column:
    """Return the value at a JSON path such as `$.hits.total`, or null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def as_array(value: Column | str, path: str = "$") -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def members(value: Column | str) -> Column:
    """Return the members of a JSON object as a map, or null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def fields(value: Column, *names: str) -> Column:
    """Return the named members of a JSON object as a struct, or null for any other type."""
    return value.try_cast(
        StructType([StructField(name, VariantType()) for name in names])
    )


def is_object(value: Column) -> Column:
    return fields(value).isNotNull()


def is_absent(value: Column) -> Column:
    """Check whether the value is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_long(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits as a long, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long"))


def as_text(value: Column, booleans: bool = False) -> Column:
    """Cast a JSON string, integer or (optionally) boolean to a string; otherwise return null."""
    allowed_types = (
        ["STRING", "BIGINT", "BOOLEAN"] if booleans else ["STRING", "BIGINT"]
    )
    return F.when(F.schema_of_variant(value).isin(allowed_types), value.cast("string"))


def as_scalar(value: Column, data_type: DataType, allow_text: bool = False) -> Column:
    """Cast to a numeric, boolean or timestamp type. Return null on a type or format mismatch."""
    return F.when(
        _matches_type_format(value, data_type, allow_text), value.try_cast(data_type)
    )


def first_type_mismatch(
    value: Column, schema: StructType, allow_text: bool = False
) -> Column:
    """Return the name of the first `schema` field with a type mismatch in a JSON object, or null.

    Missing and null values are valid, and undeclared keys are ignored. With `allow_text`, numbers
    and booleans may be encoded as strings. An object with no mismatch is safe to cast to `schema`.
    """
    return evaluate_once(
        fields(value, *schema.names),
        lambda struct: F.coalesce(
            *(
                F.when(~_matches_type(struct[f.name], f.dataType, allow_text), f.name)
                for f in schema
            )
        ),
    )


def _parse(text: Column, refuse_wide_numbers: bool) -> Column:
    """Parse JSON with a sentinel to detect trailing data, as Spark stops after the first value."""
    if refuse_wide_numbers:
        text = F.when(~text.rlike("[0-9]{19}"), text)
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return evaluate_once(
        with_sentinel,
        lambda pair: F.when(
            get_path(pair, "$[1]").try_cast("string") == _END_SENTINEL,
            get_path(pair, "$[0]"),
        ),
    )


def _parse_in_python(texts: Column, wide_integers_as_text: bool) -> Column:
    """Parse strings in Python into a variant array of `[value]` if valid, or `[]` otherwise."""

    def parse_and_wrap(text: str | None) -> list:
        try:
            return [] if text is None else [json_text.load(text)]
        except ValueError:
            return []

    @F.arrow_udf(VariantType())
    def parse_batch(batch: pa.Array) -> pa.Array:
        sys.setrecursionlimit(json_text.RECURSION_LIMIT)
        encoded = [None] * len(batch)
        for i in batch.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]:
            encoded[i] = to_variant(
                list(map(parse_and_wrap, batch[i].as_py())), wide_integers_as_text
            )
        return pa.array(encoded, to_arrow_type(VariantType()))

    return parse_batch(texts)


def _matches_type(value: Column, data_type: DataType, allow_text: bool) -> Column:
    if isinstance(data_type, ArrayType):
        matches = F.forall(
            as_array(value),
            lambda v: _matches_type(v, data_type.elementType, allow_text),
        )
    elif isinstance(data_type, StructType):
        matches = evaluate_once(
            fields(value, *data_type.names),
            lambda struct: struct.isNotNull()
            & all_of(
                _matches_type(struct[f.name], f.dataType, allow_text) for f in data_type
            ),
        )
    elif isinstance(data_type, StringType):
        matches = F.schema_of_variant(value) == "STRING"
    else:
        matches = as_scalar(value, data_type, allow_text).isNotNull()
    return matches.eqNullSafe(True) | is_absent(value)


def _matches_type_format(
    value: Column, data_type: DataType, allow_text: bool
) -> Column:
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return as_string(value).rlike(_TIME_PATTERN)
    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, IntegralType):
        is_native = variant_type == "BIGINT"
        pattern = _INTEGER_PATTERN
    elif isinstance(data_type, FractionalType):
        is_native = variant_type.rlike(r"\A(BIGINT|DOUBLE|DECIMAL)")
        pattern = _NUMBER_PATTERN
    elif isinstance(data_type, BooleanType):
        is_native = variant_type == "BOOLEAN"
        pattern = _BOOLEAN_PATTERN
    else:
        raise ValueError(
            f"JSON values cannot be checked against {data_type.simpleString()}"
        )
    return is_native | as_string(value).rlike(pattern) if allow_text else is_native

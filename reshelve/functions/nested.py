"""Transform nested fields without flattening the document.

Paths use dot notation and traverse arrays. All operations use Spark's higher-order functions,
so they need no explode or shuffle. Array order, null arrays and null elements are preserved.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from reshelve.columns import ID, document_schema, quoted
from reshelve.functions import schemas

ColumnTransform = Callable[[Column], Column]


def evaluate_once(expr: Column, func: ColumnTransform) -> Column:
    """Evaluate an expensive `expr` once, no matter how many times `func` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def with_computed_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that later filters do not recompute, unlike plain `withColumn`."""
    return df.withColumn(name, F.explode(F.array(expr)))


def build_updated_column(
    df: DataFrame, path: str, transform: ColumnTransform
) -> Column:
    """Return the top-level column of `path` with `transform` applied to every value at `path`."""
    name, *segments = path.split(".")
    return _update(F.col(quoted(name)), df.schema[name].dataType, segments, transform)


def update_field(df: DataFrame, path: str, transform: ColumnTransform) -> DataFrame:
    """Replace every value at `path` with `transform(value)`."""
    return df.withColumn(path.split(".")[0], build_updated_column(df, path, transform))


def map_elements(transform: ColumnTransform) -> ColumnTransform:
    """Return an array transform that applies `transform` to each element."""
    return lambda elements: F.transform(elements, lambda element: transform(element))


def remove_elements(predicate: ColumnTransform) -> ColumnTransform:
    """Return a transform that removes the array elements for which `predicate` is true."""
    return lambda elements: F.filter(
        elements, lambda element: ~predicate(element).eqNullSafe(True)
    )


def deduplicate_elements(*fields: str) -> ColumnTransform:
    """Return a transform that deduplicates an array by `fields`, keeping the first occurrence."""

    def build_dedup_key(element: Column) -> Column:
        values = [element[name].alias(name) for name in fields]
        return F.when(element.isNotNull(), F.struct(*values))

    def deduplicate(elements: Column) -> Column:
        return evaluate_once(
            F.transform(elements, build_dedup_key),
            lambda dedup_keys: F.filter(
                elements,
                lambda element, i: element.isNull()
                | (F.array_position(dedup_keys, dedup_keys[i]) == i + 1),
            ),
        )

    return deduplicate


def swap_fields(struct: Column, field_a: str, field_b: str) -> Column:
    """Swap the values of two struct fields."""
    return struct.withField(field_a, struct[field_b]).withField(
        field_b, struct[field_a]
    )


def select_fields(
    df: DataFrame, paths: Iterable[str], key: Sequence[str] = (ID,)
) -> DataFrame:
    """Select the key and the listed fields, preserving nesting. Unknown paths are ignored."""
    return schemas.conform_to_schema(
        df, schemas.keep_paths(document_schema(df), [*key, *paths])
    )


def drop_fields(df: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Drop the listed fields. Unknown paths are ignored."""
    return schemas.conform_to_schema(df, schemas.drop_paths(document_schema(df), paths))


def _update(
    value: Column,
    data_type: DataType,
    segments: Sequence[str],
    transform: ColumnTransform,
) -> Column:
    if not segments:
        return transform(value)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda item: _update(item, data_type.elementType, segments, transform),
        )
    name, *rest = segments
    updated_field = _update(value[name], data_type[name].dataType, rest, transform)
    return value.withField(quoted(name), updated_field)

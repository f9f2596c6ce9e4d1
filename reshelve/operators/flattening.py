"""Flatten nested documents into relational tables: one root table and one child table per array.

An array is identified by its dotted path, such as `bus.locales`, and the root by the empty path.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from reshelve.columns import ID, body_schema, quoted

LINK_COLUMNS = ("item_path", "parent_path", "null_element")


def flatten_to_table(
    documents: DataFrame, list_path: str, key: Sequence[str] = (ID,)
) -> DataFrame:
    """Explode an array to one row per element, including nulls and duplicates, without a shuffle.

    `item_path` holds the element's index at each nesting level, such as '2.0.1'. Together with the
    document key it forms the row's primary key, and `parent_path` references the parent row.
    Struct fields become columns such as `meta_rank`, and a scalar element becomes the `value`
    column. Nested array fields are excluded because they have their own tables.
    """
    data_type, depth = body_schema(documents, key), 0
    df, value = documents, F.struct(*map(quoted, data_type.names))
    for name in filter(None, list_path.split(".")):
        value, data_type = value[name], data_type[name].dataType
        while isinstance(data_type, ArrayType):
            positions = [f"_place_{level}" for level in range(depth + 1)]
            df = df.select(
                *key, *positions[:-1], F.posexplode(value).alias(positions[-1], "_item")
            )
            value, data_type, depth = F.col("_item"), data_type.elementType, depth + 1
    positions = [F.col(f"_place_{level}").cast("string") for level in range(depth)]
    link_exprs = [
        F.concat_ws(".", *positions),
        F.concat_ws(".", *positions[:-1]),
        value.isNull(),
    ]
    table = df.select(
        *key,
        *(expr.alias(name) for name, expr in zip(LINK_COLUMNS, link_exprs)),
        *(
            _get_nested_field(value, path).alias("_".join(path) or "value")
            for path in _iter_leaf_paths(data_type)
        ),
    )
    return table if depth else table.drop("parent_path")


def get_required_paths(schema: StructType, list_path: str) -> list[str]:
    """Return the field paths needed to build an array's table, so a scan can prune the rest."""
    segments, data_type = list(filter(None, list_path.split("."))), schema
    for name in segments:
        data_type = data_type[name].dataType
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
    return [".".join([*segments, *path]) for path in _iter_leaf_paths(data_type)] or [
        list_path
    ]


def _iter_leaf_paths(data_type: DataType) -> Iterator[list[str]]:
    if isinstance(data_type, StructType):
        yield from (
            [f.name, *subpath]
            for f in data_type
            for subpath in _iter_leaf_paths(f.dataType)
        )
    elif not isinstance(data_type, ArrayType):
        yield []


def _get_nested_field(value: Column, path: Sequence[str]) -> Column:
    return _get_nested_field(value[path[0]], path[1:]) if path else value

"""Partial updates of typed documents: structs merge field by field, other types are overwritten.

Null is treated as unset. These expressions grow with the schema, so they are built as SQL
strings, which take one JVM call instead of one per node. Arguments and results are SQL expressions.
"""

from collections.abc import Callable

from pyspark.sql.types import DataType, StructType

from reshelve.columns import quoted


def merged(stored: str, update: str, data_type: DataType) -> str:
    """Build SQL that merges a partial update into a stored value."""
    if not isinstance(data_type, StructType):
        return f"coalesce({update}, {stored})"
    struct_sql = _build_struct_sql(
        data_type, lambda f, dtype: merged(f"{stored}.{f}", f"{update}.{f}", dtype)
    )
    return f"if({update} IS NULL, {stored}, {struct_sql})"


def latest_non_null_sql(update: str, data_type: DataType, order: str) -> str:
    """Build a SQL aggregate of the latest non-null `value` and its `order` per field, recursively.

    The result has a fixed size regardless of the number of updates. Rows with a null `order` are
    ignored.
    """
    order_if_set = f"if({update} IS NULL, NULL, {order})"
    if isinstance(data_type, StructType):
        value = _build_struct_sql(
            data_type,
            lambda f, dtype: latest_non_null_sql(f"{update}.{f}", dtype, order),
        )
    else:
        value = f"max_by({update}, {order_if_set})"
    return f"named_struct('order', max({order_if_set}), 'value', {value})"


def applied(
    latest_values: str,
    data_type: DataType,
    stored: str | None = None,
    cutoff: str = "NULL",
) -> str:
    """Build SQL that applies the `latest_non_null_sql` values newer than `cutoff` to `stored`.

    Without a stored value, the result is a single update equivalent to applying them all.
    """
    order = f"{latest_values}.order"
    value = f"{latest_values}.value"

    def build_field_sql(name: str, dtype: DataType) -> str:
        return applied(f"{value}.{name}", dtype, stored and f"{stored}.{name}", cutoff)

    updated = (
        _build_struct_sql(data_type, build_field_sql)
        if isinstance(data_type, StructType)
        else value
    )
    return f"if(coalesce({order} > {cutoff}, {order} IS NOT NULL), {updated}, {stored or 'NULL'})"


def _build_struct_sql(
    schema: StructType, build_field_sql: Callable[[str, DataType], str]
) -> str:
    fields = (
        f"{build_field_sql(quoted(f.name), f.dataType)} AS {quoted(f.name)}"
        for f in schema
    )
    return f"struct({', '.join(fields)})"

"""Profile the contents of collections and feeds to inform migration planning."""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reshelve.columns import COLLECTION_KEY, SOURCE
from reshelve.functions import json_text, variants
from reshelve.operators import schemaless
from reshelve.operators.python_rows import expand_rows

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_JSON_TYPES = {
    dict: "object",
    list: "list",
    str: "string",
    int: "long",
    json_text.LongInteger: "long",
    float: "double",
    json_text.RawNumber: "double",
    bool: "boolean",
    type(None): "null",
}


def field_occurrences(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Count the occurrences of each `field_path` and `json_type` pair per document.

    Paths are JSON pointers without list indices, so elements are counted under their list's path.
    A non-object body produces one row with an empty path and the type 'unreadable'.
    """
    output_schema = "field_path string, json_type string, n_values long"
    return expand_rows(
        documents, _count_field_occurrences, [SOURCE], output_schema, keep
    )


def field_types(
    documents: DataFrame, group_cols: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return each group's observed schema, with value and document counts per path and type."""
    return (
        field_occurrences(documents, group_cols)
        .where("field_path != ''")
        .groupBy(*group_cols, "field_path", "json_type")
        .agg(F.sum("n_values").alias("n_values"), F.count("*").alias("n_docs"))
    )


def with_scalar_counts(documents: DataFrame) -> DataFrame:
    """Add `n_scalars`, the number of values at any depth that are neither objects nor lists."""
    return expand_rows(
        documents, _count_scalars, [SOURCE], "n_scalars int", documents.columns
    )


def text_field_cardinality(
    documents: DataFrame, group_cols: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return the count and approximate distinct count of string values per top-level field."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
    return (
        schemaless.with_parsed_body(documents)
        .select(
            *group_cols,
            F.explode(variants.members(schemaless.BODY)).alias("field_name", "value"),
        )
        .withColumn("value", variants.as_string(F.col("value")))
        .where("value IS NOT NULL")
        .groupBy(*group_cols, "field_name")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )


def size_quantiles(
    documents: DataFrame,
    group_cols: Sequence[str] = COLLECTION_KEY,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Summarize body sizes in bytes: exact totals, and quantiles estimated by mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = (
        documents.where(f"{SOURCE} IS NOT NULL")
        .select(*group_cols, F.octet_length(SOURCE).cast("long").alias("size"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            F.percentile_approx("size", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_exprs = [
        f"quantiles[{i}] AS p{percentile}_bytes"
        for i, percentile in enumerate(percentiles)
    ]
    return summary.selectExpr("*", *quantile_exprs).drop("quantiles")


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values with a relative frequency of at least `min_support`, with `count` and `total`.

    Nulls are ignored. A frequent-items sketch finds at most 2 / min_support candidates and a
    second scan counts them. The long tail of rare values is never shuffled.
    """
    values = df.select(column).dropna()
    candidates = values.freqItems([column], min_support / 2).first()[0]
    grouped = values.groupBy(
        F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    )
    return (
        grouped.count()
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
        .where(F.col(column).isNotNull() & F.expr(f"count >= total * {min_support}"))
    )


def _count_scalars(text: str | None) -> Iterator[tuple[int]]:
    values = [json_text.load_object(text) or {}]
    n_scalars = 0
    for value in values:
        if isinstance(value, (dict, list)):
            values.extend(value.values() if isinstance(value, dict) else value)
        else:
            n_scalars += 1
    yield (n_scalars,)


def _count_field_occurrences(text: str | None) -> Iterator[tuple[str, str, int]]:
    body = json_text.load_object(text)
    if body is None:
        yield "", "unreadable", 1
        return
    values = [(json_text.extend_pointer("", key), value) for key, value in body.items()]
    for path, value in values:
        if isinstance(value, dict):
            values.extend(
                (json_text.extend_pointer(path, key), item)
                for key, item in value.items()
            )
        elif isinstance(value, list):
            values.extend((path, item) for item in value)
    for (path, value_type), count in Counter(
        (path, type(value)) for path, value in values
    ).items():
        yield path, _JSON_TYPES[value_type], count

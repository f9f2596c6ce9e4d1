"""Helpers for comparing results as plain Python values."""

import io
import json
import re
import unicodedata
from collections import Counter
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_records(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_tuples(df, *columns):
    """Collect a small DataFrame as a set of tuples, asserting that there are no duplicates."""
    rows = [
        frozen(tuple(row)) for row in (df.select(*columns) if columns else df).collect()
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(sql)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def frozen(value):
    if isinstance(value, dict):
        return frozenset((key, frozen(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(frozen, value))
    return value


def assert_same_rows(actual, expected):
    """Assert multiset equality, showing a sample of unexpected and missing rows on failure."""
    original_rows = {frozen(row): row for row in [*actual, *expected]}
    actual_counts = Counter(map(frozen, actual))
    expected_counts = Counter(map(frozen, expected))
    unexpected = sorted(
        (repr(original_rows[row]) for row in actual_counts - expected_counts)
    )[:3]
    missing = sorted(
        (repr(original_rows[row]) for row in expected_counts - actual_counts)
    )[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nlacking: {missing}"


def parse_json_object(text):
    """Parse strict JSON without losing precision. Return None if the text is not a JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def typed(value):
    """Tag each JSON scalar with its type so that 1, 1.0 and true compare unequal."""
    if isinstance(value, dict):
        return {key: typed(item) for key, item in value.items()}
    if isinstance(value, list):
        return [typed(item) for item in value]
    return type(value).__name__, value


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df):
    """Return the input column names of each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def max_partition_size(df):
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.struct("*")))
        .collect()
    )
    return max(size for _, size, _ in sizes)


def with_read_counter(df, accumulator):
    """Return the same rows, incrementing `accumulator` for every row read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def escape_pointer_token(key):
    """Return `key` as an escaped JSON Pointer token with a leading slash."""
    return "/" + str(key).replace("~", "~0").replace("/", "~1")


def words(text):
    """Lowercase the text and tokenize it into runs of letters, numbers and underscores."""
    normalized_chars = (
        c if c == "_" or unicodedata.category(c)[0] in "LN" else " "
        for c in (text or "").lower()
    )
    return "".join(normalized_chars).split()

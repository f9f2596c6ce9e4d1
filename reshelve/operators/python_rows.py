"""Apply a small Python function to each row, transferring data in Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reshelve.columns import quoted
from reshelve.functions.json_text import RECURSION_LIMIT
from reshelve.functions.schemas import as_schema

# Python objects use far more memory than Arrow data, so limit the rows held in Python at once.
ROWS_PER_SLICE = 1_000
RESULTS_PER_BATCH = 10_000


def expand_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    inputs: Sequence[Column | str],
    outputs: StructType | str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call `func(*inputs)` once per row and emit an output row for each tuple it yields.

    The `keep` columns are passed through to each output row without conversion to Python objects.
    """
    outputs = as_schema(outputs)
    passthrough_fields = [df.schema[name] for name in keep]
    result_types = to_arrow_schema(outputs).types
    n_passthrough = len(keep)
    column_names = [*keep, *outputs.names]

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            column.take(pa.array(row_indices))
            for column in batch.columns[:n_passthrough]
        ]
        result_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), result_types)
        ]
        return pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *result_arrays], column_names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(RECURSION_LIMIT)
        for batch in slice_batches(batches):
            row_indices, results = [], []
            for row_index, args in enumerate(
                zip(*map(to_python, batch.columns[n_passthrough:]))
            ):
                for result in func(*args):
                    row_indices.append(row_index)
                    results.append(result)
                    if len(results) == RESULTS_PER_BATCH:
                        yield build_batch(batch, row_indices, results)
                        row_indices, results = [], []
            if results:
                yield build_batch(batch, row_indices, results)

    selected = df.select(*map(quoted, keep), *inputs)
    positional = selected.toDF(*(f"c{i}" for i in range(n_passthrough + len(inputs))))
    return positional.mapInArrow(
        process_batches, StructType([*passthrough_fields, *outputs]).toNullable()
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield batch.slice(start, ROWS_PER_SLICE)


def to_python(array: pa.Array) -> list:
    """Convert to a list column by column, several times faster than `to_pylist` on nested data."""
    if pa.types.is_struct(array.type) and array.type.num_fields:
        names = [field.name for field in array.type]
        columns = [to_python(array.field(i)) for i in range(len(names))]
        values = [dict(zip(names, row)) for row in zip(*columns)]
    elif pa.types.is_list(array.type) and len(array):
        offsets = array.offsets.to_numpy()
        items = to_python(array.values[offsets[0] : offsets[-1]])
        values = [
            items[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    elif pa.types.is_integer(array.type):
        values = array.fill_null(0).to_numpy().tolist()
    elif pa.types.is_string(array.type):
        return array.to_numpy(zero_copy_only=False).tolist()
    else:
        return array.to_pylist()
    for i in array.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist():
        values[i] = None
    return values


def from_records(
    spark: SparkSession, records: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as reports, without starting Python workers."""
    schema = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )

"""Apply vectorised functions to text columns inside Spark tasks, in size-limited batches.

Each function receives an Arrow array of UTF-8 bytes, with nulls replaced by empty values. Texts are
never split: a text that exceeds the batch size is processed in a batch of its own.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reshelve.columns import quoted
from reshelve.llm.arrays import slice_by_budget

BATCH_BYTES = 4 * 2**20
ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow transfers to about `BATCH_BYTES`, unless the session already sets a limit.

    By default Spark sends up to 64 MB at once, and the JVM and each worker hold several copies.
    Spark only closes a batch after exceeding the limit, so leave headroom for the last text.
    """
    if spark.conf.get(ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_MAX_BYTES_CONF, BATCH_BYTES * 15 // 16)


def encode_utf8(text: Column | str) -> Column:
    return F.coalesce(_to_column(text).cast("binary"), F.lit(b""))


def temp_column_name(label: str) -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def map_rows(
    values: Column, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Apply `func` to batches of `values` and return its output columns as a struct.

    `func` must return one row per input row. `values` must be a binary column, or a struct
    column whose first field is binary.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _parts(arrays):
            yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    return process_batches(values)


def map_batches(
    df: DataFrame, values: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Like `map_rows`, but `func` may return any number of rows, such as partial counts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _parts(batch.column(0) for batch in batches):
            yield _to_record_batch(func(chunk), arrow_schema)

    return df.select(values.alias("values")).mapInArrow(process_batches, schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names.

    The struct is evaluated once, regardless of how its fields are used or filtered downstream.
    """
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct)))


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _parts(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for values in arrays:
        texts = values.field(0) if pa.types.is_struct(values.type) else values
        for batch_slice in slice_by_budget(
            pc.binary_length(texts).to_numpy(), BATCH_BYTES
        ):
            yield values[batch_slice]
    # Python workers are reused across tasks and would otherwise retain their peak batch memory.
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )

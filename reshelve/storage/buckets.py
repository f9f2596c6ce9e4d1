"""Read and write folders bucketed by key, so that joins on the key do not shuffle them.

Spark tracks bucketing metadata only in its catalog, so `save` and `load` temporarily register a
uniquely named external table. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reshelve.columns import quoted


def save(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key: Sequence[str],
    count: int,
) -> None:
    """Write bucketed data. Input in `count` partitions by `key` produces one file per bucket."""
    with _temporary_table(spark) as table:
        writer.bucketBy(count, *key).sortBy(*key).option("path", path).saveAsTable(
            table
        )


def load(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str,
    options: Mapping[str, str],
    key: Sequence[str],
    count: int,
) -> DataFrame:
    """Read a folder written by `save` with the same bucket key and bucket count."""
    bucket_columns = ", ".join(map(quoted, key))
    options_sql = ", ".join(
        f"{_text(k)} {_text(v)}" for k, v in {**options, "path": path}.items()
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING {format} OPTIONS ({options_sql}) "
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {count} BUCKETS"
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"reshelve_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

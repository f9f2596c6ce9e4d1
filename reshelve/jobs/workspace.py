"""Create working collections for jobs, each in a new store in the shared scratch space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reshelve.columns import ID
from reshelve.jobs.tables import read_spread, read_table, table_bytes
from reshelve.storage.collection import Collection
from reshelve.storage.store import Store

BYTES_PER_BUCKET = 256 * 2**20
MAX_BUCKETS = 100_000
BYTES_PER_PARTITION = 4 * 2**30
MIN_PARTITIONS = 8


def stored_copy(
    spark: SparkSession, data_dir: str, name: str, key: Sequence[str] = (ID,)
) -> Collection:
    """Copy a table into a collection in a new store."""
    return Store.scratch(spark, name).save(
        name, read_spread(spark, data_dir, name), key
    )


def bucketed_copy(
    spark: SparkSession, data_dir: str, name: str, key: Sequence[str] = (ID,)
) -> Collection:
    """Copy a table like `stored_copy`, bucketed by key to avoid reshuffling in repeated joins."""
    buckets_by_size = table_bytes(spark, data_dir, name) // BYTES_PER_BUCKET
    num_buckets = min(
        max(buckets_by_size, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )
    df = read_table(spark, data_dir, name)
    return Store.scratch(spark, name).save(name, df, key, {"buckets": num_buckets})


def estimate_num_partitions(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate the `partitions` setting from a table's size."""
    return max(
        MIN_PARTITIONS, table_bytes(spark, data_dir, name) // BYTES_PER_PARTITION
    )


def create_empty_collection(
    spark: SparkSession, name: str, schema: StructType | str, key: Sequence[str] = (ID,)
) -> Collection:
    """Create an empty collection in a new store."""
    collection = Store.scratch(spark, name).collection(name)
    collection.create(schema, key)
    return collection


def save_as_collection(
    name: str, documents: DataFrame, key: Sequence[str] = (ID,)
) -> Collection:
    """Save documents as a collection in a new store, quarantining rejected rows."""
    return Store.scratch(documents.sparkSession, name).save(name, documents, key)

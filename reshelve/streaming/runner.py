"""Start streaming queries and replay stored tables as streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reshelve.session import scratch_folder
from reshelve.storage.files import Folder

NUM_REPLAY_BATCHES = 3
BATCH_BYTES_PER_CORE = 256 * 2**20

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` per batch. A batch may be replayed after a crash."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, checkpoint, interval)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so that a starting query inherits them.

    Without a watermark, state never expires, so it is kept on disk rather than on the heap. State
    partitions are never coalesced, so the default is one per core.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class TableReplay:
    """Replays all rows of a stored table, unchanged, as a file stream in several batches.

    Rows are assigned round-robin, so changes arrive out of order and duplicates span batches.
    Use this to test a streaming job against recorded traffic.
    """

    def __init__(self, table: DataFrame, deliveries: int = NUM_REPLAY_BATCHES):
        self._spark = table.sparkSession
        self._schema = table.schema
        self._folder = Folder(self._spark, scratch_folder(self._spark, "replay"))
        self._folder.make_subfolder("inbox")
        batched_df = table.withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder.path}/waiting")

    def deliver(self, batch_index: int) -> None:
        if self._folder.has(f"waiting/delivery={batch_index}"):
            self._folder.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        batch_bytes = BATCH_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(f"{self._folder.path}/inbox")


def rehearse(start_query: Callable[..., StreamingQuery], *tables: DataFrame) -> None:
    """Replay tables through a streaming query, restarting it for each batch.

    `start_query` receives one stream per table.
    """
    replays = [TableReplay(table) for table in tables]
    for batch_index in range(NUM_REPLAY_BATCHES):
        for replay in replays:
            replay.deliver(batch_index)
        start_query(*(replay.stream() for replay in replays)).awaitTermination()

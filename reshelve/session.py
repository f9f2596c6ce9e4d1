"""Spark session setup, shared scratch space and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reshelve.columns import quoted
from reshelve.errors import ReshelveError

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column makes nested expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A migration's many short queries share more generated code than the default cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for command-line use. The library works with any other session too."""
    builder = SparkSession.builder.appName("reshelve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def total_bytes(columns: Sequence[str]) -> Column:
    """Aggregate: the size of these columns as JSON, to hold against `MAX_BROADCAST_BYTES`.

    Spark's own estimates go by compressed files, and can be too low by a large factor.
    """
    struct_sql = f"struct({', '.join(map(quoted, columns))})"
    return F.expr(f"zeroifnull(sum(octet_length(to_json({struct_sql}))))")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, accessible to all executors.

    If the setting is missing, a local session uses a temporary directory. Clusters must set it.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise ReshelveError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="reshelve-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch space as Parquet and read them back.

    Unlike a checkpoint, the copy supports column pruning and has real size statistics, which
    improves planning of downstream joins.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute the given aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_exprs), label), observation.get


class MaterializedTable:
    """A materialized table whose size is known, so that it can be broadcast if it is small."""

    def __init__(
        self, rows: DataFrame, label: str, max_broadcast_bytes: int | None = None
    ):
        self.rows, metrics = materialize_measured(
            rows, label, n_bytes=total_bytes(rows.columns)
        )
        threshold = (
            MAX_BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
        )
        self.is_empty = metrics["n_bytes"] == 0
        self.is_small = metrics["n_bytes"] <= threshold

    @property
    def joinable(self) -> DataFrame:
        """The DataFrame for the right side of a join, with a broadcast hint if it is small."""
        return F.broadcast(self.rows) if self.is_small else self.rows

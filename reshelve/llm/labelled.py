"""Join documents with their labels for operators that train a model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshelve.llm.arrays import SparseRows, lengths_to_offsets, list_array
from reshelve.llm.batches import map_rows, encode_utf8, with_struct_fields
from reshelve.session import materialize, materialize_measured


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number and total byte size of the labelled texts used to fit a classifier."""

    n_texts: int = 20_000
    n_bytes: int = 64 * 2**20


def fingerprint(text_col: Column | str) -> Column:
    """Hash a text column so that duplicate texts count as one example."""
    return F.xxhash64(encode_utf8(text_col))


def filter_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return distinct (`doc_id`, `label`) rows with a non-null ID and a label of 0 or 1."""
    normalized = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return normalized.where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Sample distinct labelled texts within `limits`.

    Returns `fingerprint`, `label`, `doc_id`, `extra_cols` and `text`. Texts with the lowest
    fingerprints are selected, so the sample is uniform and independent of partitioning. Duplicates
    count once, with their majority label (1 on a tie) and minimum `doc_id`. Texts larger than a
    quarter of the byte limit are skipped.
    """
    doc_metadata = docs.select(
        "doc_id",
        fingerprint("text").alias("fingerprint"),
        F.length(encode_utf8("text")).alias("n_bytes"),
    )
    candidates, metrics = materialize_measured(
        doc_metadata.join(filter_valid_labels(labels, label_col), "doc_id")
        .groupBy("fingerprint")
        .agg(
            F.expr("int(avg(label) >= 0.5) AS label"),
            F.min("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
        ),
        "labelled",
        n_texts=F.count("*"),
    )
    # Fingerprints are uniform, so this prefilter avoids sorting most rows that the limit would drop.
    sample_fraction = (2 * limits.n_texts + 1000) / max(metrics["n_texts"], 1)
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("fingerprint")
    sampled = (
        candidates.where(F.col("fingerprint") / 2.0**64 + 0.5 <= sample_fraction)
        .where(F.col("n_bytes") <= limits.n_bytes // 4)
        .orderBy("fingerprint")
        .limit(limits.n_texts)
        .withColumn("n_bytes", F.sum("n_bytes").over(cumulative_window))
        .where(F.col("n_bytes") <= limits.n_bytes)
        .drop("n_bytes")
    )
    doc_examples = docs.select(
        "doc_id",
        fingerprint("text").alias("fingerprint"),
        F.struct(*extra_cols, encode_utf8("text").alias("text")).alias("example"),
    )
    examples = (
        doc_examples.join(F.broadcast(sampled), ["fingerprint", "doc_id"])
        .groupBy("fingerprint", "label", "doc_id")
        .agg(F.min("example").alias("example"))
        .select("fingerprint", "label", "doc_id", "example.*")
    )
    return materialize(examples, "examples")


def fetch_vectors(
    examples: DataFrame, input_col: Column, vectorize: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, dict[str, np.ndarray]]:
    """Vectorize a sample on executors and collect vectors, `fingerprint`, `label` and `doc_id`."""

    def vectorize_batch(batch: pa.Array) -> dict:
        offsets, indices, values = vectorize(batch)
        return {
            "numbers": list_array(indices, offsets),
            "values": list_array(values, offsets),
        }

    metadata_cols = "fingerprint", "label", "doc_id"
    vectors = map_rows(
        input_col, vectorize_batch, "numbers array<int>, values array<float>"
    )
    table = (
        with_struct_fields(examples, vectors)
        .select(*metadata_cols, "numbers", "values")
        .toArrow()
    )
    offsets = lengths_to_offsets(pc.list_value_length(table["numbers"]).to_numpy())
    entries = [
        pc.list_flatten(table[name]).to_numpy() for name in ("numbers", "values")
    ]
    return SparseRows(offsets, *entries), {
        name: np.array(table[name]) for name in metadata_cols
    }

"""Preprocess a raw corpus into token IDs for training.

The pipeline filters out toxic and low-quality documents, removes near-duplicates and
benchmark-contaminated documents, and tokenizes the rest. Each stage takes a Spark session, the
output of the previous stage, and the table directory described in `reshelve.llm.queries`. The
classifiers are trained on the labelled documents in that directory.
"""

from pyspark.sql import DataFrame, SparkSession

from reshelve.jobs.tables import read_table
from reshelve.llm import queries
from reshelve.llm.batches import limit_arrow_batch_size
from reshelve.llm.decontamination import decontaminate
from reshelve.llm.jaccard_join import drop_near_duplicates
from reshelve.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are kept."""
    return queries.fit_toxicity(spark, sf_dir).keep(docs, below=queries.MIN_TOXICITY)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. Null text is scored as an empty string."""
    return queries.fit_quality(spark, sf_dir).keep(docs, min_score=queries.MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each group.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Identical rows are also
    deduplicated. Texts with no words are never treated as duplicates and are all kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents sharing a word 10-gram with a benchmark item. Keep null and empty texts."""
    limit_arrow_batch_size(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `token_ids` and `n_tokens` columns. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    return queries.load_tokenizer(spark).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage.

    Extra columns pass through every stage. Empty input produces an empty DataFrame.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

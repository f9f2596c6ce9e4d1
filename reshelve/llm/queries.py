"""Run each operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshelve.jobs.tables import read_table
from reshelve.llm.batches import limit_arrow_batch_size
from reshelve.llm.bpe import BytePairTokenizer, read_ranks
from reshelve.llm.decontamination import find_contamination
from reshelve.llm.html_text import extract_text
from reshelve.llm.jaccard_join import near_duplicate_groups
from reshelve.llm.language_model import LanguageModel
from reshelve.llm.parity_sketches import JaccardSimilarity
from reshelve.llm.quality_classifier import QualityClassifier
from reshelve.llm.quality_rules import apply_quality_rules
from reshelve.llm.sharding import ShardTable
from reshelve.llm.toxicity import ToxicityClassifier
from reshelve.session import scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
N_SHARDS = 256
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# Documents are assigned to folds by id hash. Each model holds one fold out of training.
N_FOLDS = 5
CLASSIFIER_HOLDOUT = 0
LANGUAGE_MODEL_HOLDOUT = 1


def in_fold(fold: int) -> Column:
    """Return a predicate for membership in `fold`, which is false for a null `doc_id`."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    ).eqNullSafe(fold)


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the BPE tokenizer. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return BytePairTokenizer.of(spark, read_ranks(path))


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier, with the log2 length bucket as its only metadata feature."""
    length_bucket = "floor(log2(coalesce(n_chars, length(text))))"
    return QualityClassifier.fit(
        *_load_training_set(spark, data_dir), metadata=[length_bucket]
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    return ToxicityClassifier.fit(*_load_training_set(spark, data_dir))


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both the token ids and the decoded text."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)
    encoded = tokenizer.encode(_read(spark, data_dir, "documents"))
    return tokenizer.decode(encoded).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents partitioned by shard, and read their assignments back from the output."""
    docs = _read(spark, data_dir, "documents")
    written = ShardTable.fill(range(N_SHARDS)).write(
        docs, scratch_folder(spark, "shards")
    )
    return written.select(
        "doc_id", "shard", "slot", F.sha2("text", 256).alias("text_sha256")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from each web page."""
    return extract_text(_read(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def screen_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules with a false rejection rate of at most 5% per language."""
    docs, labels = (_read(spark, data_dir, name) for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels).verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        _read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "zeroifnull(longest_match.n_words) AS longest_match",
        "longest_match.item_id AS longest_match_item",
        "longest_match.doc_word AS longest_match_start",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a factorisation machine fitted on the quality labels."""
    scored = fit_quality(spark, data_dir).score(_read(spark, data_dir, "documents"))
    return scored.select(*_prediction_columns(MIN_QUALITY))


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four of the five folds."""
    docs = _read(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_HOLDOUT)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose four-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = _read(spark, data_dir, "documents")
    return near_duplicate_groups(docs, JaccardSimilarity(width=4, percent=85))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the k-NN toxicity classifier and report its nearest neighbour."""
    scored = fit_toxicity(spark, data_dir).score(_read(spark, data_dir, "documents"))
    nearest = F.get("evidence", 0)
    return scored.select(
        *_prediction_columns(MIN_TOXICITY),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, table_name)


def _load_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = _read(spark, data_dir, "labels").where(~in_fold(CLASSIFIER_HOLDOUT))
    return _read(spark, data_dir, "documents"), labels


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", in_fold(CLASSIFIER_HOLDOUT).alias("held_out"), "score", predicted]

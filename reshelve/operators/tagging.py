"""Predict missing labels from short texts with a naive Bayes classifier on word occurrence.

The model is a table with one row per observed (word, label) pair, so the vocabulary can be any
size. Prediction cost per word is proportional to its number of labels. Weights are integers, so
their sums are independent of row order and identical texts always get the same prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.functions.predicates import tokens
from reshelve.operators.lookup import Lookup

# Appended to every text to represent the class prior. Never collides with a real token.
BIAS_TOKEN = ""
# Pseudocount of documents added per word, following the overall label distribution. This
# downweights rare words and gives unseen (word, label) pairs a weight of zero.
SMOOTHING = 4
WEIGHT_SCALE = 1_000_000


def fit_word_weights(examples: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Fit the model, returning the log-evidence `weight` of each observed `word` and `label` pair."""
    labelled = examples.select(text_col, F.col(label_col).alias("label")).where(
        "label IS NOT NULL"
    )
    n_examples = max(labelled.count(), 1)
    priors = labelled.groupBy("label").agg((F.count("*") / n_examples).alias("share"))
    counts = (
        labelled.select(_explode_words(text_col), "label")
        .groupBy("word", "label")
        .count()
    )
    evidence = f"if(word = '{BIAS_TOKEN}', prior.share, 1 + count / ({SMOOTHING} * prior.share))"
    return (
        Lookup(priors, ["label"])
        .attach(counts, "prior", spread_by=["word"])
        .selectExpr(
            "word", "label", f"bigint(ln({evidence}) * {WEIGHT_SCALE}) AS weight"
        )
    )


def predict_labels(
    documents: DataFrame, text_col: str, model: DataFrame, output_col: str
) -> DataFrame:
    """Replace each document's text with its most likely label (null only if the model is empty)."""
    other_cols = [column for column in documents.columns if column != text_col]
    weights_by_word = model.groupBy("word").agg(
        F.collect_list(F.struct("label", "weight")).alias("votes")
    )
    return (
        Lookup(weights_by_word, ["word"])
        .attach(documents.select(*other_cols, _explode_words(text_col)), "known")
        .selectExpr(*other_cols, "inline_outer(known.votes)")
        .groupBy(*other_cols, "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*other_cols)
        .agg(F.max(F.struct("score", "label"))["label"].alias(output_col))
    )


def _explode_words(text_col: str) -> Column:
    words = F.array_distinct(F.coalesce(tokens(text_col), F.array()))
    return F.explode(F.array_append(words, BIAS_TOKEN)).alias("word")

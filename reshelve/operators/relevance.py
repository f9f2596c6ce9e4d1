"""Score documents against a text query with BM25, the default ranking in search engines."""

import math
import operator
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshelve.functions.nested import evaluate_once
from reshelve.functions.predicates import match, tokens

# Standard BM25 parameters: term frequency saturation (K1) and field length normalization (B).
K1 = 1.2
B = 0.75


def score_matches(
    documents: DataFrame, field: str, query: str, output_col: str = "score"
) -> DataFrame:
    """Return the documents whose `field` shares a token with `query`, with their BM25 scores.

    A first pass over that column computes a single row of corpus statistics, so scoring needs no
    index, join or shuffle.
    """
    query_terms = Counter(
        documents.sparkSession.range(0, 1, 1, 1).select(tokens(F.lit(query))).first()[0]
    )
    n_docs, mean_length, *doc_freqs = (
        documents.select(tokens(field).alias("words"))
        .agg(
            F.expr("count_if(size(words) > 0)"),
            F.expr("avg(nullif(array_size(words), 0))"),
            *(F.count_if(F.array_contains("words", term)) for term in query_terms),
        )
        .first()
    )

    def compute_score(field_tokens: Column) -> Column:
        length = F.array_size(field_tokens)
        length_norm = K1 * (1 - B + B * length / (mean_length or 1.0))
        term_scores = [F.lit(0.0)]
        for (term, query_freq), doc_freq in zip(query_terms.items(), doc_freqs):
            idf = math.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
            term_freq = length - F.array_size(F.array_remove(field_tokens, term))
            term_scores.append(
                query_freq * idf * (K1 + 1) * term_freq / (term_freq + length_norm)
            )
        return reduce(operator.add, term_scores)

    return documents.where(match(field, query)).withColumn(
        output_col, evaluate_once(tokens(field), compute_score)
    )

"""Score texts with a neural language model trained on the full corpus.

A token is either a whitespace-delimited word, with ASCII letters lowercased, or the end-of-sequence
(EOS) marker. A softmax over millions of words would be too slow, so the model is class-based: each
word maps to a unit (word class), and P(token) = P(unit | context) * P(word | unit). The first
factor comes from a log-bilinear network and the second from exact counts. The most frequent words
each get a dedicated unit. All others, including unknown words, are grouped into units by suffix.

Spark counts every word and every unit n-gram. The distinct n-grams, whose number is bounded
regardless of corpus size, are sharded by hash. Tasks train one model per shard and the parameters
are averaged after each epoch, so the result does not depend on input partitioning. Scoring
broadcasts the counts of a bounded number of frequent words and looks up the rest with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reshelve.llm.arrays import flatten_binary_array, list_array, row_sums
from reshelve.llm.batches import map_batches, map_rows, encode_utf8, with_struct_fields
from reshelve.llm.frequent import most_frequent
from reshelve.llm.log_bilinear import LogBilinear
from reshelve.llm.words import TokenizedTexts, lookup_indices
from reshelve.session import materialize, materialize_measured

# Words never contain a space, so this marker cannot collide with a real word.
EOS_TOKEN = b" "
SMOOTHING = 0.5

MAX_NGRAMS = 2**28
NGRAMS_PER_SHARD = 2**17
MAX_BROADCAST_WORD_BYTES = 64

_N_SUFFIXES = 2**16


class UnitVocabulary(NamedTuple):
    """Map words to units: `words` (`EOS_TOKEN` first) get dedicated units, the rest map by suffix."""

    words: pa.Array
    by_ending: np.ndarray
    context: int

    def size(self) -> int:
        return int(self.by_ending.max()) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        indices = lookup_indices(words, self.words)
        return np.where(indices >= 0, indices, self.by_ending[_extract_suffixes(words)])

    def ngram_keys(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode each token's n-gram as an integer, left-padding each text with `EOS_TOKEN`."""
        keys = units.astype(np.int32)
        shifted = units.astype(np.int32)
        for lag in range(1, self.context + 1):
            shifted = np.roll(shifted, 1)
            shifted[offsets[:-1]] = 0
            keys += shifted * self.size() ** lag
        return keys

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        return np.column_stack(
            np.unravel_index(keys, [self.size()] * (self.context + 1))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A class-based neural language model. Create one with `fit`.

    `vocabulary` holds the `word`, `ending` (suffix) and `count` of every distinct token.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    units: UnitVocabulary
    # Total smoothed word count per unit. Each suffix unit also includes one unknown word.
    unit_masses: np.ndarray
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        context: int = 2,
        n_word_units: int = 128,
        n_ending_units: int = 128,
        dimensions: int = 32,
        epochs: int = 3,
        seed: int = 0,
    ) -> LanguageModel:
        """Train the model on every text in `docs`.

        Null texts are treated as empty, and rows are not deduplicated. If `docs` is empty, all
        words are out of vocabulary.
        """
        if min(context, n_word_units, n_ending_units) < 1:
            raise ValueError("the context and the numbers of units must be positive")
        if (n_word_units + n_ending_units) ** (context + 1) > MAX_NGRAMS:
            raise ValueError(
                f"so many units in such a context make over {MAX_NGRAMS} n-grams"
            )
        schema = "word binary, ending int, count bigint"
        vocabulary, totals = materialize_measured(
            map_batches(docs, encode_utf8("text"), _count_words, schema)
            .groupBy("word")
            .agg(F.max("ending").alias("ending"), F.sum("count").alias("count")),
            "vocabulary",
            n_tokens=F.zeroifnull(F.sum("count")),
            n_distinct=F.count("*"),
        )
        units, masses = _build_unit_vocabulary(
            vocabulary, n_word_units, n_ending_units, context
        )
        unigram = masses / masses.sum()
        network = LogBilinear.near_unigram(unigram, context, dimensions, seed)
        if totals["n_tokens"]:
            shards = _build_ngram_shards(docs, units)
            for epoch in range(epochs):
                train_args = units, unigram, totals["n_tokens"], (seed, epoch)
                network = _train_epoch(
                    network, shards, partial(_train_shards, network, *train_args)
                )
        return cls(
            vocabulary, totals["n_tokens"], totals["n_distinct"], units, masses, network
        )

    def score(self, docs: DataFrame, max_broadcast_words: int = 2**19) -> DataFrame:
        """Return one row per input row, including duplicates, with `doc_id` and:

        - `n_tokens`: the token count including EOS, so 1 for a null or empty text;
        - `n_known`: the number of tokens found in the training vocabulary;
        - `base_score`: the log10 probability under the smoothed unigram model;
        - `score`: the log10 probability under the neural model.

        Texts are not truncated, null IDs are preserved, and other columns are ignored. Empty input
        gives empty output. `max_broadcast_words` affects only the query plan, not the results.
        """
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            _collect_frequent_words(self.vocabulary, max_broadcast_words)
        )
        score_batch = partial(
            _score_batch, self.units, self.unit_masses, self.network, broadcast_counts
        )
        schema = """n_tokens bigint, n_known bigint, log_counts double, log_rest double,
            rare_words array<binary>"""
        score_struct = map_rows(encode_utf8("text"), score_batch, schema)
        scored = with_struct_fields(docs.select("doc_id", "text"), score_struct)
        scored = materialize(
            scored.drop("text").withColumn("row", F.monotonically_increasing_id()),
            "scores",
        )
        # Words missing from the broadcast were scored as unknown. Correct for their actual counts.
        corrections = (
            scored.select("row", F.explode("rare_words").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("log_rare"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("log_rare")
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        return scored.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_rare")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )


def _build_unit_vocabulary(
    vocabulary: DataFrame, n_words: int, n_suffixes: int, context: int
) -> tuple[UnitVocabulary, np.ndarray]:
    """Return the units and their smoothed counts. Infrequent suffixes share the last unit."""
    is_eos = F.col("word") == F.lit(EOS_TOKEN)
    short_words = vocabulary.where(F.length("word") <= MAX_BROADCAST_WORD_BYTES)
    top_words = (
        short_words.orderBy(~is_eos, F.desc("count"), "word").limit(n_words).collect()
    )
    word_counts = {EOS_TOKEN: 0} | {
        bytes(row["word"]): row["count"] for row in top_words
    }
    suffix_masses = np.zeros(_N_SUFFIXES)
    suffix_totals = vocabulary.groupBy("ending").agg(
        F.sum("count") + SMOOTHING * F.count("*")
    )
    for suffix, mass in suffix_totals.collect():
        suffix_masses[suffix] = mass
    for row in top_words:
        suffix_masses[row["ending"]] -= row["count"] + SMOOTHING
    ranks = np.argsort(np.argsort(-suffix_masses, kind="stable"))
    ranks = np.minimum(ranks, min(n_suffixes - 1, np.count_nonzero(suffix_masses)))
    units = UnitVocabulary(
        pa.array(word_counts, pa.large_binary()),
        (len(word_counts) + ranks).astype(np.int16),
        context,
    )
    return (
        units,
        np.r_[list(word_counts.values()), np.bincount(ranks, suffix_masses)]
        + SMOOTHING,
    )


def _build_ngram_shards(docs: DataFrame, units: UnitVocabulary) -> DataFrame:
    """Return one row per `shard`, with about `NGRAMS_PER_SHARD` n-gram `keys` and `counts`."""
    schema = "key int, count bigint"
    ngrams, metrics = materialize_measured(
        map_batches(docs, encode_utf8("text"), partial(_count_ngrams, units), schema)
        .groupBy("key")
        .agg(F.sum("count").alias("count")),
        "ngrams",
        n_ngrams=F.count("*"),
    )
    n_shards = math.ceil(metrics["n_ngrams"] / NGRAMS_PER_SHARD)
    shards = (
        ngrams.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_shards)).alias("shard"))
        .agg(F.collect_list(F.struct("key", "count")).alias("ngrams"))
        .selectExpr("shard", "ngrams.key AS keys", "ngrams.count AS counts")
    )
    return materialize(shards, "shards")


def _train_epoch(
    network: LogBilinear, shards: DataFrame, train_fn: partial
) -> LogBilinear:
    """Train on each shard and average the models. Decimals keep the sums order-independent."""
    means = (
        shards.mapInArrow(train_fn, "parameter int, value float")
        .groupBy("parameter")
        .agg(F.avg(F.col("value").cast("decimal(12, 7)")).cast("float").alias("value"))
    )
    values = means.toArrow().sort_by("parameter")["value"].to_numpy()
    params = np.split(values, np.cumsum([param.size for param in network])[:-1])
    return LogBilinear(*(new.reshape(old.shape) for new, old in zip(params, network)))


def _collect_frequent_words(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray]:
    short_words = vocabulary.where(F.length("word") <= MAX_BROADCAST_WORD_BYTES)
    table = most_frequent(short_words.select("word", "count"), max_words)
    return (
        table["word"].combine_chunks().cast(pa.large_binary()),
        table["count"].to_numpy(),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts, lower=True)
    return TokenizedTexts(
        np.insert(words.ids, words.bounds[1:], len(words.spellings)),
        words.bounds + np.arange(len(words.bounds)),
        pa.concat_arrays([words.spellings, pa.array([EOS_TOKEN], pa.large_binary())]),
    )


def _extract_suffixes(words: pa.Array) -> np.ndarray:
    """Return each word's last two bytes, a good signal of language, inflection and punctuation."""
    buffer, offsets = flatten_binary_array(words)
    data = np.frombuffer(buffer, np.uint8)
    second_last = np.where(np.diff(offsets) > 1, data[offsets[1:] - 2], 0)
    return second_last.astype(np.int32) << 8 | data[offsets[1:] - 1]


def _count_words(texts: pa.Array) -> dict:
    tokens = _tokenize(texts)
    counts = np.bincount(tokens.ids)
    return {
        "word": tokens.spellings,
        "ending": _extract_suffixes(tokens.spellings),
        "count": counts,
    }


def _count_ngrams(units: UnitVocabulary, texts: pa.Array) -> dict:
    tokens = _tokenize(texts)
    keys = units.ngram_keys(units.of(tokens.spellings)[tokens.ids], tokens.bounds)
    return dict(zip(("key", "count"), np.unique(keys, return_counts=True)))


def _train_shards(
    network: LogBilinear,
    units: UnitVocabulary,
    unigram: np.ndarray,
    n_tokens: int,
    seed: tuple[int, ...],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, keys, counts in zip(*batch.columns):
            order = np.argsort(keys.values.to_numpy())
            ngrams = units.ngrams(keys.values.to_numpy()[order])
            rng = np.random.default_rng([*seed, shard.as_py()])
            weights = counts.values.to_numpy()[order]
            model = network.trained(ngrams, weights, unigram, n_tokens, rng)
            values = np.concatenate([param.ravel() for param in model])
            param_indices = np.arange(len(values), dtype=np.int32)
            yield pa.record_batch({"parameter": param_indices, "value": values})


def _score_batch(
    units: UnitVocabulary,
    masses: np.ndarray,
    network: LogBilinear,
    frequent: Broadcast,
    texts: pa.Array,
) -> dict:
    """Compute partial scores for a batch of texts using the broadcast word counts.

    `log_counts` sums log10 of the smoothed token counts, and `log_rest` sums the other log terms.
    """
    tokens, (words, counts) = _tokenize(texts), frequent.value
    counts = np.append(counts, 0)[lookup_indices(tokens.spellings, words)]
    keys = units.ngram_keys(units.of(tokens.spellings)[tokens.ids], tokens.bounds)
    keys, inverse = np.unique(keys, return_inverse=True)
    ngrams = units.ngrams(keys)
    log_rest = network.score(ngrams) / math.log(10) - np.log10(masses)[ngrams[:, -1]]
    rare_indices = np.flatnonzero((counts == 0)[tokens.ids])
    return {
        "n_tokens": tokens.lengths(),
        "n_known": tokens.total(counts > 0),
        "log_counts": tokens.total(np.log10(counts + SMOOTHING)),
        "log_rest": row_sums(log_rest[inverse], tokens.bounds),
        "rare_words": list_array(
            tokens.spellings.take(tokens.ids[rare_indices]),
            np.searchsorted(rare_indices, tokens.bounds),
        ),
    }

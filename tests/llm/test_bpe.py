import os
import random
import string
import unicodedata

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from reshelve.llm.batches import BATCH_BYTES
from reshelve.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, read_ranks
from reshelve.llm.queries import RANK_FILE, tokenize_documents
from tests.helpers import get_query_plan, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_docs_df,
    prose,
    sha256,
    with_conflicting_columns,
)

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def expected_ids(texts, ranks=RANKS):
    encoding = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def assert_matches_tiktoken(spark, tokenizer, texts, ranks=RANKS):
    rows = sorted(
        tokenizer.decode(tokenizer.encode(make_docs_df(spark, texts))).collect()
    )
    assert [row.token_ids for row in rows] == expected_ids(texts, ranks)
    assert [row.n_tokens * 4 for row in rows] == [len(row.token_ids) for row in rows]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return BytePairTokenizer.of(spark, RANKS)


def test_edge_case_texts_match_tiktoken(spark, tokenizer):
    rng = random.Random(1)
    fragments = [
        *"'s 't 'LL a é 1 ² ! 語 😀 <|endoftext|>".split(),
        *" \n\t\x1c\x85\xa0 \u3000",
        "  ",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    assigned_chars = [
        c for c in map(chr, range(0x3100)) if unicodedata.ucd_3_2_0.category(c) != "Cn"
    ]
    assert_matches_tiktoken(
        spark, tokenizer, [*EDGE_CASE_TEXTS, *random_texts, " a".join(assigned_chars)]
    )


def test_very_long_texts_and_words_match_tiktoken(spark, tokenizer):
    rng = random.Random(2)
    words = [
        "".join(rng.choices(letters, k=5000))
        for letters in (string.ascii_letters, "ACGT")
    ]
    runs = [
        "x" + "a" * 50_001,
        "=" * 9999,
        " " * 3000 + "b",
        "ab" * 700 + "b" * 99,
        "0" * 777,
    ]
    assert_matches_tiktoken(spark, tokenizer, [prose(0, 200_000), *words, *runs])


def test_phrases_cached_across_batches_match_tiktoken(spark, tokenizer):
    # Each text is a separate batch: many cache misses, then some hits, then only hits.
    first, second = (prose(seed, 60_000, n_distinct=10**9) for seed in range(2))
    texts = [
        text * (BATCH_BYTES // 2 // len(text) + 1) for text in (first, second, first)
    ]
    encoded = (
        tokenizer.encode(make_docs_df(spark, texts).coalesce(1))
        .select("token_ids")
        .collect()
    )
    assert [sha256(row.token_ids) for row in encoded] == list(
        map(sha256, expected_ids(texts))
    )


def test_merges_leftmost_pair_on_rank_tie(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aaaa": 258,
    }
    texts = ["aaa", "aaab", "aaaaab", "baaaaaaa"]
    assert_matches_tiktoken(spark, BytePairTokenizer.of(spark, ranks), texts, ranks)


def test_invalid_utf8_round_trips(spark, tokenizer):
    # Intentionally invalid UTF-8.
    invalid_df = make_df(spark, [(b"ok \xff\xfe\xc3 end\xe2\x82",)], "text binary")
    assert (
        tokenizer.decode(tokenizer.encode(invalid_df)).where("decoded = text").count()
        == 1
    )


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, tokenizer):
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, "hi"), (None, "hi")]), "n_tokens", "word"
    )
    encoded_df = tokenizer.encode(docs_df)
    assert encoded_df.select("doc_id", "word", "`a.b`", "n_tokens").collect() == 2 * [
        (None, "mine", "mine", 1)
    ]
    assert "Exchange" not in get_query_plan(encoded_df)


def test_handles_empty_input_and_null_token_ids(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(make_df(spark, []))).collect() == []
    assert (
        tokenizer.decode(make_df(spark, [(None,)], "token_ids binary")).first().decoded
        == b""
    )


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(spark, tokenizer):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        tokenizer.decode(
            spark.range(1), F.lit(np.array([60_000], "<u4").tobytes())
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer.of(spark, {b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir):
    docs = table(sample_dir, "documents")
    expected = [
        (doc["doc_id"], len(ids) // 4, sha256(ids), sha256(doc["text"]))
        for doc, ids in zip(docs, expected_ids(doc["text"] for doc in docs))
    ]
    assert sorted(tokenize_documents(spark, sample_dir).collect()) == sorted(expected)

"""Small synthetic corpora and helpers for testing the corpus operators."""

import hashlib
import random
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from reshelve.operators.python_rows import from_records
from tests.helpers import assert_same_rows, collect_records, run_sql, table

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "Two WORDS",
    "É é no break\u0085here \x1c\x00 😀😀 İi",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a b c d e f g h " * 5,
    "x " * 9,
]


def make_df(spark, rows, schema=DOCS_SCHEMA):
    """Build a DataFrame from tuples, converting them to records to avoid Python workers."""
    names = [column.split()[0] for column in schema.split(", ")]
    return from_records(spark, [dict(zip(names, row)) for row in rows], schema)


def make_docs_df(spark, texts):
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with an operator's output or temporary columns."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "a.b", "values")})


def to_arrow_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def prose(seed, n_words, n_distinct=5000):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(n_distinct ** rng.random())}" for _ in range(n_words))


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the leading columns of the result match the output of the SQL query."""
    columns, expected = run_sql(sql, data_dir)
    assert result_df.columns[: len(columns)] == columns
    assert_same_rows(collect_records(result_df.select(columns)), expected)


def get_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def check_and_count_predictions(result_df, data_dir, label_col, min_score):
    """Validate a classifier's output and count the held-out rows by (label, prediction)."""
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(table(data_dir, "documents"))
    for row in rows_by_id.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= min_score)
        assert row.held_out == (get_fold(row.doc_id) == 0)
    held_out = [
        label
        for label in table(data_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    return Counter(
        (label[label_col], rows_by_id[label["doc_id"]].predicted) for label in held_out
    )

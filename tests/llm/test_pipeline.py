import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import table
from tests.llm.corpus import apply_random_edits, make_df, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, sample_dir, tmp_path):
    docs = {doc["doc_id"]: doc for doc in table(sample_dir, "documents")}
    clean_ids = [
        row["doc_id"]
        for row in table(sample_dir, "labels")
        if row["quality"] > row["toxic"]
    ]
    word_lists = [docs[doc_id]["text"].split() for doc_id in clean_ids]
    new_texts = [
        " ".join(reversed(words)) for words in word_lists if 200 < len(words) < 400
    ]
    # Synthetic documents: one for each stage to drop, followed by two to keep.
    injected_texts = {
        -1: f"{new_texts[0]} idiot moron worthless scum",
        -2: new_texts[1].replace(" ", "$$$ "),
        -3: apply_random_edits(new_texts[2], 2, 0),
        -4: f"{new_texts[3]} {table(sample_dir, 'benchmark')[0]['text']}",
        -5: new_texts[2],
        -6: " ".join(new_texts[4:]),
    }
    rows = [
        *docs.values(),
        *({"doc_id": i, "text": text} for i, text in injected_texts.items()),
    ]
    rows = [{**row, "score": "mine", "n_tokens": "mine"} for row in [*rows, rows[-2]]]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    output_ids = [row.doc_id for row in result]
    assert sorted(doc_id for doc_id in output_ids if doc_id < 0) == [-6, -5]
    assert len(set(output_ids) & set(clean_ids)) > 0.85 * len(clean_ids)
    assert all(
        row.score == "mine" and len(row.token_ids) == 4 * row.n_tokens for row in result
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_nulls_conflicting_columns_and_empty_input(
    spark, sample_dir, name, stage
):
    rows = [
        (None, None, None, None, None),
        (1, "", None, None, 0),
        (1, "", None, None, 0),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "score", "label", "node", "n_words"
    )
    result_df = stage(spark, docs_df, sample_dir)
    added_dtypes = (
        [("token_ids", "binary"), ("n_tokens", "bigint")]
        if name == "tokenization"
        else []
    )
    assert result_df.dtypes == docs_df.dtypes + added_dtypes
    assert result_df.count() == 3
    assert stage(spark, docs_df.limit(0), sample_dir).collect() == []

"""Prepare text corpora for language model training.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless an operator documents
otherwise, null text is treated as empty, text is never truncated, duplicate rows each get their
own result, and empty input produces empty output. Output columns overwrite input columns with the
same name; all other columns pass through unchanged, including nulls.

`queries` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""

"""Apply a user-defined Python function to every document.

A callback receives the document body as a dictionary and the document id. It returns `None`, `{}`
or `[]` to drop the document, a dictionary for a single result, or a list of dictionaries to split
the document. Task retries invoke it again, so it must not rely on exactly-once execution.

With a `schema`, bodies are read from the typed columns and results are converted to that schema.
Without one, bodies are parsed from `_source`; text that is not a JSON object is rejected.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from reshelve.columns import (
    IS_EMPTY,
    IS_FIRST,
    ID,
    ORIGIN,
    POSITION,
    REJECT_REASON,
    SOURCE,
    body_schema,
    quoted,
)
from reshelve.functions import json_text, schemas
from reshelve.operators.python_rows import expand_rows
from reshelve.operators.results import UNSPLIT_POSITION

Callback = Callable[[dict, str], dict | list | None]

_BODY = "_body"


def map_documents(
    documents: DataFrame,
    callback: Callback,
    schema: StructType | str | None = None,
    key: Sequence[str] = (ID,),
) -> DataFrame:
    """Transform or drop each document. Results keep the source id, ignoring any id in the body."""
    results = _apply_callback(documents, callback, schema, key, may_split=False)
    return results.drop(ORIGIN, POSITION, IS_FIRST)


def flat_map_documents(
    documents: DataFrame,
    callback: Callback,
    schema: StructType | str | None = None,
    key: Sequence[str] = (ID,),
) -> DataFrame:
    """Transform, drop or split each document.

    A child's id comes from its `_id` field, falling back to `id`; a child with neither is
    rejected. `None` in a list produces no child but still occupies a position.
    """
    return _apply_callback(documents, callback, schema, key, may_split=True)


def _apply_callback(
    documents: DataFrame,
    callback: Callback,
    schema: StructType | str | None,
    key: Sequence[str],
    may_split: bool,
) -> DataFrame:
    if not callable(callback):
        raise TypeError(f"the callback must be callable, but is {callback!r}")
    if {IS_EMPTY, REJECT_REASON, ORIGIN} & set(documents.columns):
        raise ValueError(
            "a callback must come before any step that drops, rejects or re-keys"
        )
    if schema is None:
        body = SOURCE
        body_type = StringType()
        body_columns = F.col(_BODY).alias(SOURCE)
    else:
        body = F.struct(*map(quoted, body_schema(documents, key).names))
        body_type = schemas.drop_paths(schemas.as_schema(schema), key).toNullable()
        body_columns = F.col(f"{_BODY}.*")
    metadata_fields = [
        StructField(ORIGIN, StringType()),
        StructField(POSITION, IntegerType()),
        StructField(IS_FIRST, BooleanType()),
        StructField(IS_EMPTY, BooleanType()),
        StructField(REJECT_REASON, StringType()),
    ]
    results = expand_rows(
        documents,
        lambda raw_body, doc_id: _results(
            callback, raw_body, doc_id, schema is None, may_split
        ),
        inputs=[body, ID],
        outputs=StructType(
            [
                StructField(ID, StringType()),
                StructField(_BODY, body_type),
                *metadata_fields,
            ]
        ),
        keep=[name for name in key if name != ID],
    )
    return results.select(
        *key, body_columns, *(field.name for field in metadata_fields)
    )


def _results(
    callback: Callback,
    raw_body: dict | str | None,
    doc_id: str,
    is_json: bool,
    may_split: bool,
) -> Iterator[tuple]:
    """Yield (id, body, origin, position, is_first, is_empty, reason) for each callback result."""
    body = json_text.load_object(raw_body) if is_json else raw_body
    if body is None:
        yield doc_id, raw_body, doc_id, UNSPLIT_POSITION, True, False, "unreadable"
        return
    results = list(_assign_result_ids(callback(body, doc_id), doc_id, may_split))
    if not results:
        yield doc_id, None, doc_id, UNSPLIT_POSITION, True, True, None
    for i, (position, new_id, result) in enumerate(results):
        result = json_text.dump(result) if is_json else result
        reason = "missing_id" if new_id is None else None
        yield new_id, result, doc_id, position, i == 0, False, reason


def _assign_result_ids(result: object, doc_id: str, may_split: bool) -> Iterator[tuple]:
    """Yield (position, id, body) for each document in a callback's return value."""
    if result is None or result == {} or result == []:
        return
    if isinstance(result, dict):
        yield UNSPLIT_POSITION, doc_id, result
        return
    if not (may_split and isinstance(result, list)):
        raise TypeError(
            f"the callback returned a {type(result).__name__} for {doc_id!r}"
        )
    for position, child in enumerate(result):
        if isinstance(child, dict):
            ids = (json_text.as_id(child.get(name)) for name in (ID, "id"))
            yield position, next(
                (child_id for child_id in ids if child_id is not None), None
            ), child
        elif child is not None:
            raise TypeError(
                f"the callback split {doc_id!r} into a {type(child).__name__}"
            )

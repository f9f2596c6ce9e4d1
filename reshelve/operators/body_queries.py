"""Evaluate JSON search requests on schemaless document bodies, ignoring any declared mapping.

Paths use dot notation, and arrays are flattened at any depth. Spark's JSON functions cannot
traverse arrays of unknown depth, so bodies are evaluated in Python, in Arrow batches.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType, StructType

from reshelve.columns import IS_EMPTY, ID, REJECT_REASON, SOURCE
from reshelve.functions import json_text, search_queries
from reshelve.functions.search_queries import RANGE_OPERATORS, SearchRequest, as_list
from reshelve.operators.python_rows import expand_rows, to_python

_TOKEN = re.compile(r"\w+")


def to_request(query: str | Mapping) -> SearchRequest:
    """Build a request like `search_queries.to_request`, for bodies stored as JSON in `_source`.

    A clause matches if any value at its path matches, and never matches a missing field. A body
    that is not an object has no fields, and `_id` is the document's key. Numbers sort before
    strings, and a multi-valued field sorts by its minimum if ascending or maximum if descending.
    """
    clause, fields, sort = search_queries.parse_request(query)
    search_queries.to_condition({"query": clause}, StructType())
    clause_json = json_text.dump(clause)

    def evaluate_clause(bodies: Iterator[dict]) -> list[bool]:
        parsed_clause = json_text.load(clause_json)
        return [_matches_clause(parsed_clause, {"": body}) for body in bodies]

    condition = (
        _apply_body_udf(evaluate_clause, BooleanType()) if clause else F.lit(True)
    )
    return SearchRequest(condition, fields, [_sort_key(*entry) for entry in sort])


def select_fields(
    documents: DataFrame, paths: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Project each body onto `paths`, preserving the selected fields' full values and nesting.

    Keys and array elements with no selected field are dropped. A body left with no fields is
    flagged as empty, and one that is not a JSON object is rejected.
    """
    split_paths = [path.split(".") for path in paths]

    def project_body(source: str | None) -> Iterator[tuple]:
        body = json_text.load_object(source)
        if body is None:
            yield source, False, "unreadable"
        else:
            projected = _project_paths(body, split_paths)
            yield json_text.dump(projected), not projected, None

    output_schema = f"{SOURCE} string, {IS_EMPTY} boolean, {REJECT_REASON} string"
    return expand_rows(documents, project_body, [SOURCE], output_schema, keep=key)


def _apply_body_udf(
    batch_fn: Callable[[Iterator[dict]], list], return_type: DataType
) -> Column:
    @F.arrow_udf(return_type)
    def evaluate_batch(ids: pa.Array, sources: pa.Array) -> pa.Array:
        bodies = (
            (json_text.load_object(source) or {}) | {ID: doc_id}
            for doc_id, source in zip(to_python(ids), to_python(sources))
        )
        return pa.array(batch_fn(bodies), to_arrow_type(return_type))

    return evaluate_batch(ID, SOURCE)


def _matches_clause(clause: dict, scope: dict) -> bool:
    """Evaluate a clause. `scope` maps '' to the body, and each `nested` path to its current element."""
    clause_type, params = next(iter(clause.items()), ("match_all", None))
    if clause_type == "match_all":
        return True
    if clause_type == "nested":
        path = f"{params['path']}."
        outer_scope = {
            prefix: value
            for prefix, value in scope.items()
            if not prefix.startswith(path)
        }
        elements = (
            value
            for value in _values(params["path"], outer_scope)
            if isinstance(value, dict)
        )
        return any(
            _matches_clause(params["query"], outer_scope | {path: element})
            for element in elements
        )
    if clause_type == "bool":
        must, must_not, should = (
            [
                _matches_clause(subclause, scope)
                for subclause in as_list(params.get(occurrence, []))
            ]
            for occurrence in ("must", "must_not", "should")
        )
        return not any(must_not) and (all(must) if must or not should else any(should))
    ((path, operand),) = params.items()
    return any(
        _matches_value(clause_type, value, operand) for value in _values(path, scope)
    )


def _matches_value(clause_type: str, value: object, operand: object) -> bool:
    if clause_type == "match":
        return isinstance(value, str) and bool(_tokenize(value) & _tokenize(operand))
    if clause_type == "term" and not _is_number(operand):
        return type(value) is type(operand) and value == operand
    bounds = (
        {RANGE_OPERATORS[k]: v for k, v in operand.items()}
        if clause_type == "range"
        else {operator.eq: operand}
    )
    return _is_number(value) and all(
        compare(Decimal(str(value)), Decimal(str(bound)))
        for compare, bound in bounds.items()
    )


def _values(path: str, scope: dict) -> list:
    prefix = max(filter(path.startswith, scope), key=len)
    values = [scope[prefix]]
    for name in path.removeprefix(prefix).split("."):
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        for value in values:
            if isinstance(value, list):
                values.extend(value)
    return values


def _project_paths(value: object, paths: list[list[str]]) -> dict | list:
    """Recursively project `value` onto `paths`. The result is empty if no path matches."""
    if isinstance(value, list):
        return [
            projected for item in value if (projected := _project_paths(item, paths))
        ]
    projected = {}
    for key, item in value.items() if isinstance(value, dict) else ():
        subpaths = [subpath for name, *subpath in paths if name == key]
        if [] in subpaths:
            projected[key] = item
        elif subpaths and (child := _project_paths(item, subpaths)):
            projected[key] = child
    return projected


def _sort_key(path: str, is_ascending: bool) -> Column:
    def get_sort_value(body: dict) -> tuple | None:
        values = _values(path, {"": body})
        keys = [
            (True, 0.0, json_text.storable(v)) for v in values if isinstance(v, str)
        ]
        keys += [(False, float(str(v)), "") for v in values if _is_number(v)]
        return (min if is_ascending else max)(keys, default=None)

    key_schema = StructType.fromDDL("is_text boolean, number double, text string")
    key = _apply_body_udf(lambda bodies: list(map(get_sort_value, bodies)), key_schema)
    return key.asc_nulls_last() if is_ascending else key.desc_nulls_last()


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float, Decimal)) and not isinstance(value, bool)


def _tokenize(text: str) -> set[str]:
    return set(_TOKEN.findall(text.lower()))

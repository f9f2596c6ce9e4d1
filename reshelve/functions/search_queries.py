"""Translate the JSON search queries used by existing migrations into Spark filter conditions.

Supports the `match_all`, `term`, `range`, `match`, `bool` and `nested` clauses. Anything else is
rejected, because guessing at its meaning could migrate the wrong documents.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from reshelve.columns import quoted
from reshelve.errors import UnsupportedQueryError
from reshelve.functions import json_text, predicates

_REQUEST_KEYS = {"query", "_source", "sort", "from", "size"}
RANGE_OPERATORS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}
_OCCURRENCES = ("must", "must_not", "should")
_FIELD_TYPES = {
    bool: BooleanType,
    int: NumericType,
    float: NumericType,
    str: StringType,
}


@dataclass(frozen=True, eq=False)
class SearchRequest:
    """The filter, field projection and sort order of a search request."""

    where: Column
    fields: Sequence[str] | None = None
    sort: Sequence[Column] = ()


def to_request(query: str | Mapping, schema: StructType) -> SearchRequest:
    """Translate a bare clause or a full request, resolving fields against `schema`."""
    clause, fields, sort = parse_request(query)
    scope = _Scope(schema)
    return SearchRequest(
        _translate_clause(clause, scope),
        fields,
        [_build_sort_key(*entry, scope) for entry in sort],
    )


def to_condition(query: str | Mapping, schema: StructType) -> Column:
    """Translate a clause, optionally wrapped in a request's `query` key, into a condition."""
    parsed = _parsed(query)
    is_wrapped = "query" in parsed and set(parsed) <= _REQUEST_KEYS
    return _translate_clause(parsed["query"] if is_wrapped else parsed, _Scope(schema))


def parse_request(
    query: str | Mapping,
) -> tuple[object, list[str] | None, list[tuple[str, bool]]]:
    """Parse a clause or request into its clause, `_source` paths and (path, ascending) sort keys.

    `from` and `size` are ignored, since a migration handles its own pagination.
    """
    request = _parsed(query)
    if not set(request) <= _REQUEST_KEYS:
        request = {"query": request}
    fields = as_list(request["_source"]) if "_source" in request else None
    _require_supported(
        all(isinstance(path, str) and "*" not in path for path in fields or ()), fields
    )
    sort = [_parse_sort_entry(entry) for entry in as_list(request.get("sort", []))]
    return request.get("query", {}), fields, sort


def as_list(value: object) -> list:
    return value if isinstance(value, list) else [value]


def _parsed(query: str | Mapping) -> dict:
    parsed = json_text.load_object(query) if isinstance(query, str) else dict(query)
    if parsed is None:
        raise UnsupportedQueryError("the query is not a JSON object")
    return parsed


@dataclass(frozen=True)
class _Scope:
    """A document schema and the elements bound by enclosing `nested` clauses, by array path."""

    schema: StructType
    entered: Mapping[str, Column] = field(default_factory=dict)

    def enter(self, path: str, element: Column) -> _Scope:
        return _Scope(self.schema, {**self.entered, path: element})

    def leave(self, path: str) -> _Scope:
        """Return a scope without the bindings for the array at `path` and its nested arrays."""
        bindings = {
            p: e for p, e in self.entered.items() if not f"{p}.".startswith(f"{path}.")
        }
        return _Scope(self.schema, bindings)

    def resolve(self, path: str) -> tuple[Column | None, DataType]:
        """Resolve a dotted path to its column and type, or `(None, NullType())` if unresolvable."""
        value, data_type = None, self.schema
        segments = path.split(".")
        for depth, name in enumerate(segments, start=1):
            if not isinstance(data_type, StructType) or name not in data_type.names:
                return None, NullType()
            data_type = data_type[name].dataType
            prefix = ".".join(segments[:depth])
            if prefix in self.entered:
                value = self.entered[prefix]
                data_type = data_type.elementType
            else:
                value = F.col(quoted(name)) if value is None else value[name]
        return value, data_type


def _translate_clause(clause: object, scope: _Scope) -> Column:
    if clause == {}:
        return F.lit(True)
    clause_type, body = _get_single_entry(clause)
    _require_supported(
        clause_type in _CLAUSE_TRANSLATORS and isinstance(body, dict), clause
    )
    return _CLAUSE_TRANSLATORS[clause_type](body, scope)


def _translate_match_all(body: dict, scope: _Scope) -> Column:
    return F.lit(True)


def _translate_term(body: dict, scope: _Scope) -> Column:
    path, literal = _get_single_entry(body)
    return _compare(scope, path, predicates.term, literal)


def _translate_range(body: dict, scope: _Scope) -> Column:
    path, bounds = _get_single_entry(body)
    _require_supported(
        isinstance(bounds, dict) and set(bounds) <= set(RANGE_OPERATORS), body
    )
    _require_supported(
        not any(isinstance(bound, (str, bool)) for bound in bounds.values()), body
    )
    value, data_type = scope.resolve(path)
    conditions = [
        _compare(scope, path, RANGE_OPERATORS[op], bound)
        for op, bound in bounds.items()
    ]
    if not isinstance(data_type, NumericType):
        return F.lit(False)
    return predicates.all_of([value.isNotNull(), *conditions])


def _translate_match(body: dict, scope: _Scope) -> Column:
    path, text = _get_single_entry(body)
    _require_supported(isinstance(text, str), body)
    value, data_type = scope.resolve(path)
    if not isinstance(data_type, tuple(_FIELD_TYPES.values())):
        return F.lit(False)
    return predicates.match(value.cast("string"), text)


def _translate_bool(body: dict, scope: _Scope) -> Column:
    _require_supported(set(body) <= set(_OCCURRENCES), body)
    must, must_not, should = (
        [
            _translate_clause(clause, scope)
            for clause in as_list(body.get(occurrence, []))
        ]
        for occurrence in _OCCURRENCES
    )
    required = must or ([predicates.any_of(should)] if should else [])
    return predicates.all_of([*required, predicates.must_not(*must_not)])


def _translate_nested(body: dict, scope: _Scope) -> Column:
    _require_supported(isinstance(body.get("path"), str) and "query" in body, body)
    path, query = body["path"], body["query"]
    scope = scope.leave(path)
    elements, data_type = scope.resolve(path)
    if not isinstance(data_type, ArrayType):
        # Translate the inner query anyway so that a malformed one is still rejected.
        return _translate_clause(query, scope) & F.lit(False)
    return predicates.nested(
        elements, lambda element: _translate_clause(query, scope.enter(path, element))
    )


_CLAUSE_TRANSLATORS = {
    "match_all": _translate_match_all,
    "term": _translate_term,
    "range": _translate_range,
    "match": _translate_match,
    "bool": _translate_bool,
    "nested": _translate_nested,
}


def _compare(scope: _Scope, path: str, comparator, literal: object) -> Column:
    """Compare a field with a literal. Incompatible types, such as string and int, never match."""
    if isinstance(literal, json_text.RawNumber):
        literal = float(literal)
    _require_supported(type(literal) in _FIELD_TYPES, literal)
    value, data_type = scope.resolve(path)
    if not isinstance(data_type, _FIELD_TYPES[type(literal)]):
        return F.lit(False)
    if type(literal) is int and not -(2**63) <= literal < 2**63:
        literal = F.expr(str(literal)) if abs(literal) < 10**38 else float(str(literal))
    return comparator(value, literal)


def _parse_sort_entry(entry: object) -> tuple[str, bool]:
    """Parse "path", {"path": "desc"} or {"path": {"order": "desc"}} into (path, ascending)."""
    path, order = (entry, "asc") if isinstance(entry, str) else _get_single_entry(entry)
    if isinstance(order, dict) and set(order) == {"order"}:
        order = order["order"]
    _require_supported(order in ("asc", "desc") and path != "_score", entry)
    return path, order == "asc"


def _build_sort_key(path: str, is_ascending: bool, scope: _Scope) -> Column:
    """Build a sort expression for `path` with nulls last."""
    value, data_type = scope.resolve(path)
    _require_supported(isinstance(data_type, AtomicType), path)
    return value.asc_nulls_last() if is_ascending else value.desc_nulls_last()


def _get_single_entry(clause: object) -> tuple[str, object]:
    _require_supported(isinstance(clause, dict) and len(clause) == 1, clause)
    return next(iter(clause.items()))


def _require_supported(is_supported: bool, fragment: object) -> None:
    if not is_supported:
        raise UnsupportedQueryError(f"cannot translate {fragment!r}")

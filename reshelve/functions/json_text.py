"""Lossless JSON parsing and serialization in Python.

Used on executors for callbacks and the few operations that recurse to arbitrary depth.
Fixed-depth operations run in the JVM; see `variants`.
"""

import json
import sys
from decimal import Decimal, InvalidOperation
from json.scanner import py_make_scanner

# Options for Spark's JSON functions and files, which otherwise truncate timestamps to milliseconds.
TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
# Options for Spark's JSON readers, which otherwise reject strings over 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

# High enough for tasks to traverse anything the C parser reads. `load` raises it for deeper input.
RECURSION_LIMIT = 50_000


class RawNumber(Decimal):
    """A JSON number that exceeds the precision or range of a float.

    It is serialized as its original literal, even if it is also out of range for a Decimal.
    """

    def __new__(cls, literal: str):
        try:
            number = Decimal.__new__(cls, literal)
        except InvalidOperation:
            number = Decimal.__new__(cls, float(literal))
        number.spelling = literal
        return number


class LongInteger(RawNumber):
    """An integer that exceeds Python's digit limit for string-to-int conversion."""


def load(text: str) -> object:
    """Parse a JSON string of any depth and length. Duplicate keys keep their last value."""
    decoder = json.JSONDecoder(
        parse_float=_parse_float, parse_int=_parse_int, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(text)
    except RecursionError:
        # The C scanner is bounded by the native stack, the Python one only by the recursion limit.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * len(text) + 1_000))
        decoder.scan_once = py_make_scanner(decoder)
        return decoder.decode(text)


def load_object(text: str | None) -> dict | None:
    """Parse `text` as a JSON object. Return None if it is null, malformed or not an object."""
    if text is None:
        return None
    try:
        value = load(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def dump(value: object) -> str:
    """Serialize `value` to a compact JSON string."""
    try:
        text = _dump_plain(value)
    except (TypeError, RecursionError):
        chunks = []
        _serialize_value(value, chunks)
        text = "".join(chunks)
    return storable(text)


def merge(base: object, patch: object, lists_by_position: bool = False) -> object:
    """Deep-merge `patch` into `base`: objects by key, lists optionally by index, else overwrite."""
    if isinstance(base, dict) and isinstance(patch, dict):
        return base | {
            k: merge(base.get(k), new, lists_by_position) for k, new in patch.items()
        }
    if lists_by_position and isinstance(base, list) and isinstance(patch, list):
        merged = [merge(old, new, lists_by_position) for old, new in zip(base, patch)]
        return merged + base[len(merged) :] + patch[len(merged) :]
    return patch


def storable(text: str) -> str:
    """Escape lone surrogates, which JSON can represent but UTF-8 cannot encode."""
    return (
        text
        if text.isascii()
        else text.encode("utf-8", "backslashreplace").decode("utf-8")
    )


def extend_pointer(pointer: str, key: str) -> str:
    """Append a key to a JSON pointer (RFC 6901)."""
    return f"{pointer}/{storable(key).replace('~', '~0').replace('/', '~1')}"


def as_id(value: object) -> str | None:
    """Convert a string or integer to a document ID. Return None for any other type."""
    return storable(str(value)) if type(value) in (str, int, LongInteger) else None


def _parse_float(text: str) -> float | RawNumber:
    value = float(text)
    if repr(value) == text:
        return value
    try:
        return value if Decimal(repr(value)) == Decimal(text) else RawNumber(text)
    except InvalidOperation:
        return RawNumber(text)


def _parse_int(text: str) -> int | LongInteger:
    try:
        return int(text)
    except ValueError:
        return LongInteger(text)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _dump_plain(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, allow_nan=False, separators=(",", ":"))


def _serialize_value(value: object, chunks: list[str]) -> None:
    if isinstance(value, RawNumber):
        chunks.append(value.spelling)
    elif isinstance(value, Decimal) and value.is_finite():
        chunks.append(str(value))
    elif isinstance(value, dict) and value:
        for index, (key, item) in enumerate(value.items()):
            chunks += ["," if index else "{", _dump_plain(str(key)), ":"]
            _serialize_value(item, chunks)
        chunks.append("}")
    elif isinstance(value, (list, tuple)) and value:
        for index, item in enumerate(value):
            chunks.append("," if index else "[")
            _serialize_value(item, chunks)
        chunks.append("]")
    else:
        chunks.append(_dump_plain(value))

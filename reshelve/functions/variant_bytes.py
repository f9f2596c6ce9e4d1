"""Encode Python values in the Variant binary format defined by the Parquet specification.

PySpark's built-in builder is limited to 16 MiB, one eighth of the size the JVM can read.
"""

import struct
from collections.abc import Sequence
from itertools import accumulate

from reshelve.functions import json_text

# Spark traverses variants recursively, so values nested deeper are encoded as JSON strings.
MAX_DEPTH = 200

# Variant header bytes, using four-byte sizes and offsets throughout.
_METADATA = b"\xc1"
_OBJECT = b"\x7e"
_ARRAY = b"\x1f"
_NULL = b"\x00"
_TRUE = b"\x04"
_FALSE = b"\x08"
_LONG = b"\x18"
_DOUBLE = b"\x1c"
_STRING = b"\x40"


def to_variant(root: object, wide_integers_as_text: bool = False) -> dict[str, bytes]:
    """Encode a JSON value as variant `value` and `metadata` bytes.

    Integers outside the int64 range become doubles, or strings if `wide_integers_as_text` is set.
    """
    key_to_id: dict[str, int] = {}

    def encode(value: object, depth: int) -> bytes:
        if value is None or isinstance(value, bool):
            return {None: _NULL, True: _TRUE, False: _FALSE}[value]
        if isinstance(value, int) and -(2**63) <= value < 2**63:
            return _LONG + struct.pack("<q", value)
        if isinstance(value, (int, json_text.LongInteger)) and wide_integers_as_text:
            return _encode_string(str(value))
        if isinstance(value, str):
            return _encode_string(value)
        if not isinstance(value, (dict, list)):
            return _DOUBLE + struct.pack("<d", float(str(value)))
        if depth >= MAX_DEPTH:
            return _encode_string(json_text.dump(value))
        if isinstance(value, list):
            return _ARRAY + _encode_container(
                [encode(item, depth + 1) for item in value]
            )
        # The JVM looks up keys by binary search, so sort them in its UTF-16 string order.
        keys = sorted(value, key=lambda key: key.encode("utf-16-be", "replace"))
        field_ids = [key_to_id.setdefault(key, len(key_to_id)) for key in keys]
        return _OBJECT + _encode_container(
            [encode(value[key], depth + 1) for key in keys], field_ids
        )

    value = encode(root, 0)
    return {
        "value": value,
        "metadata": _METADATA + _encode_container(list(map(_encode_utf8, key_to_id))),
    }


def _encode_container(items: Sequence[bytes], field_ids: Sequence[int] = ()) -> bytes:
    header = [len(items), *field_ids, *accumulate(map(len, items), initial=0)]
    return struct.pack(f"<{len(header)}I", *header) + b"".join(items)


def _encode_string(text: str) -> bytes:
    encoded = _encode_utf8(text)
    return _STRING + struct.pack("<I", len(encoded)) + encoded


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="replace")

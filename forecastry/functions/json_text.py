"""What Spark's JSON functions can't tell about a text: where its values end, and which fields and types it has.

Both are small functions of one text for use in Arrow batches inside Spark's
tasks. They are strict: NaN and Infinity are no JSON.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with each task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What surrounds a line's text.
WHITE_SPACE = " \t\n\x0b\f\r"
_BLANKS = re.compile(r"[ \t\n\r]*")


class JsonObject(list):
    """The keys and values of an object as written, repeated keys included."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def leading_values(text: str) -> list[str]:
    """The complete JSON values at the start of ``text`` that follow one another, as written."""
    decode = json.JSONDecoder(parse_constant=_refuse).raw_decode
    found, at = [], _BLANKS.match(text).end()
    while at < len(text):
        try:
            _, end = decode(text, at)
        except (ValueError, RecursionError):
            break
        found.append(text[at:end])
        at = _BLANKS.match(text, end).end()
    return found


def split_values(text: Column) -> Column:
    """Column form of :func:`leading_values`: an array of texts, empty for null."""
    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([leading_values(t or "") for t in texts.to_pylist()], pa.list_(pa.string()))

    return split(text)


def _walk(value: object, name: str) -> Iterator[tuple[str, str]]:
    """The type of a value and of all below it; numbers stand as the type's name in bytes."""
    if isinstance(value, JsonObject):
        yield name, "object"
        for key, inner in value:
            yield from _walk(inner, f"{name}.{key}" if name else key)
    elif isinstance(value, list):
        yield name, "array"
        for inner in value:
            yield from _walk(inner, f"{name}[]")
    elif isinstance(value, bytes):
        yield name, value.decode()
    else:
        yield name, {str: "string", bool: "boolean", type(None): "null"}[type(value)]


def field_types(text: str) -> set[tuple[str, str]]:
    """Every field and type below a JSON object; empty if ``text`` is anything but one.

    Fields are named by their keys joined with dots, the items of an array by
    the array's name and ``[]``. Numbers are ``decimal`` if written with a point
    or an exponent, else ``integer``.
    """
    try:
        value = json.loads(text, object_pairs_hook=JsonObject, parse_constant=_refuse,
                           parse_int=lambda _: b"integer", parse_float=lambda _: b"decimal")
        return set(_walk(value, "")) - {("", "object")} if isinstance(value, JsonObject) else set()
    except (ValueError, RecursionError):
        return set()

"""Whole-text JSON validity.

Spark's ``try_parse_json`` stops after the first JSON value, so ``{"a":1} x``
passes, and it refuses duplicate object keys, which JSON allows. Neither
matches "the whole text is one JSON value", so validity is decided by a pattern
that follows the JSON grammar down to a few levels of nesting. Only texts it
doesn't match - broken or deeply nested ones - go through Python's strict parser.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


# Levels of arrays and objects that the pattern follows; forecast bodies have four.
_PATTERN_DEPTH = 5


def _json_pattern(depth: int) -> str:
    """A pattern for one whole JSON text; possessive repeats keep matching linear and free of recursion."""
    gap = r"[ \t\n\r]*+"
    string = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
    scalar = string + r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
    value = f"(?:{scalar})"
    for _ in range(depth):
        items = rf"\[{gap}(?:{value}{gap}(?:,{gap}(?!\])|(?=\])))*+\]"
        members = rf"\{{{gap}(?:{string}{gap}:{gap}{value}{gap}(?:,{gap}(?!\}})|(?=\}})))*+\}}"
        value = f"(?:{scalar}|{items}|{members})"
    return rf"\A{gap}{value}{gap}\z"


def _refuse_constant(name: str) -> None:
    raise ValueError(name)


_TOKEN = re.compile(r'''[ \t\r\n]*(?:([][{}:,])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))''')


def _is_deep_json(text: str) -> bool:
    """Validity of a text nested too deeply for the parser: one pass with a stack of open brackets."""
    at, open_, due = 0, [], "value"
    text = text.rstrip(" \t\r\n")
    while at < len(text):
        token = _TOKEN.match(text, at)
        if not token or due == "end":
            return False
        at, (mark, string, _) = token.end(), token.groups()
        if due in ("value", "first value") and mark in ("[", "{"):
            open_.append(mark)
            due = "first value" if mark == "[" else "first key"
            continue
        if due in ("key", "first key") and string:
            due = "colon"
            continue
        if due == "colon" and mark == ":":
            due = "value"
            continue
        if due == "more" and mark == ",":
            due = "value" if open_[-1] == "[" else "key"
            continue
        closes = mark in ("]", "}") and open_ and open_[-1] + mark in ("[]", "{}") and due in ("more", "first value" if mark == "]" else "first key")
        if closes:
            open_.pop()
        elif mark or due not in ("value", "first value"):
            return False
        due = "more" if open_ else "end"
    return due == "end"


def is_json_document(data: bytes | str | None) -> bool:
    """True when ``data`` is UTF-8 text holding exactly one JSON value."""
    if data is None:
        return False
    try:
        text = data.decode("utf-8") if isinstance(data, (bytes, bytearray, memoryview)) else data
        if isinstance(text, memoryview):
            text = bytes(text).decode("utf-8")
        json.loads(text, parse_constant=_refuse_constant)
        return True
    except RecursionError:
        return _is_deep_json(text)
    except ValueError:
        return False


def _check_batch(values: pd.Series) -> pd.Series:
    """Validity of the texts left to check; a null stands for one that needs no check."""
    return values.map(lambda v: v is None or is_json_document(v)).astype(bool)


_UDF = []


def json_ok(col: Column | str) -> Column:
    """Column: the bytes or text form one valid UTF-8 JSON document (null gives false)."""
    if not _UDF:
        _UDF.append(F.pandas_udf(_check_batch, "boolean"))
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    plain = F.is_valid_utf8(text) & text.rlike(_json_pattern(_PATTERN_DEPTH))
    return c.isNotNull() & _UDF[0](F.when(~plain, c))

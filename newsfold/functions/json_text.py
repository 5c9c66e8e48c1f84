"""JSON kept as text: one strict test for all readers, and edits that leave everything else as it was."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = re.compile(r"[ \t\n\r]*,?[ \t\n\r]*")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _reader() -> json.JSONDecoder:
    """Numbers are only told apart from text here, so their digits do not matter."""
    return json.JSONDecoder(parse_int=float, parse_float=float)


def opens_with(text: Column, bracket: str) -> Column:
    return text.rlike(rf"\A[ \t\n\r]*\{bracket}")


def is_json(text: Column) -> Column:
    """Whether a text is one valid JSON value with nothing after it; false for null.

    It is read as the only element of an array and as the only member of an
    object. Text after the value can end or lengthen one of them, but not both.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)) == 1
    member = F.size(F.map_keys(F.from_json(F.concat(F.lit('{"":'), text, F.lit("}")), "map<string,string>", _STRICT))) == 1
    return F.coalesce(alone & member, F.lit(False))


def elements(text: str) -> Iterator[tuple[str, object]]:
    """Text and value of every element of a valid JSON array."""
    reader, at = _reader(), _GAP.match(text, text.index("[") + 1).end()
    while text[at] != "]":
        value, end = reader.raw_decode(text, at)
        yield text[at:end], value
        at = _GAP.match(text, end).end()


def with_member(text: str, key: str, value: str) -> str:
    """A valid JSON object with ``key`` set to the JSON text ``value``: in its place, or last if it is new."""
    reader, start = _reader(), text.index("{") + 1
    kept, copied, found = [], 0, False
    at = _GAP.match(text, start).end()
    while text[at] != "}":
        name, end = reader.raw_decode(text, at)
        begin = _GAP.match(text, text.index(":", end) + 1).end()
        _, end = reader.raw_decode(text, begin)
        if name == key:
            kept += [text[copied:begin], value]
            copied, found = end, True
        start, at = end, _GAP.match(text, end).end()
    if not found:
        comma = ", " if start > text.index("{") + 1 else ""
        kept += [text[copied:start], comma, json.dumps(key), ": ", value]
        copied = start
    return "".join(kept) + text[copied:]


def set_member(text: Column, key: str, value: Column) -> Column:
    """``with_member`` for columns; the text stays as it is where ``value`` is null."""

    @F.pandas_udf("string")
    def edited(texts: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([t if v is None or t is None else with_member(t, key, v) for t, v in zip(texts, values)], dtype=object)

    return edited(text, value)

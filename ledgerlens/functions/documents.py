"""Reading the fields of JSON documents as they are written."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)
_BLANKS = re.compile(r"[ \t\n\r]*")


def top_level_fields(text: str | None) -> dict[str, str | None] | None:
    """Top-level fields of a JSON object, each with its value as text.

    Strings are unquoted, a JSON null is None, and everything else is cut out of the
    document unchanged, so a number keeps its spelling.  Text that is not one valid
    JSON object, such as a cut-off document or one followed by other text, gives None.
    """
    try:
        if not isinstance(_DECODER.decode(text), dict):
            return None
    except (TypeError, ValueError, RecursionError):
        return None
    fields, at = {}, text.index("{") + 1
    while text[at := _BLANKS.match(text, at).end()] != "}":
        if text[at] == ",":
            at = _BLANKS.match(text, at + 1).end()
        name, at = _DECODER.raw_decode(text, at)
        at = _BLANKS.match(text, text.index(":", at) + 1).end()
        value, end = _DECODER.raw_decode(text, at)
        fields[_encodable(name)] = None if value is None else _encodable(value if text[at] == '"' else text[at:end])
        at = end
    return fields


def _encodable(text: str) -> str:
    """``text`` with half surrogate pairs, which JSON can spell and UTF-8 can't hold, replaced."""
    return text.encode("utf-8", "replace").decode()


@F.pandas_udf(MapType(StringType(), StringType()))
def json_fields(documents: pd.Series) -> pd.Series:
    """The top-level fields of each document, or null where it is not a valid JSON object."""
    return documents.map(top_level_fields)

"""Strict parsing of hand-edited JSON documents.

This works around two limitations of Spark's parser. First, reading a value as a string makes objects
indistinguishable from strings and loses the formatting of numbers, so every scalar is rewritten as a string with a
marker prefix before parsing. Second, content after the first value is ignored, so the document is parsed as the
first element of an array whose second element is a sentinel that the parser must reach.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyatlas.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
# Matches the contents of a string (group 1), or a number or boolean in value position (group 2).
_SCALAR_TOKEN = rf"{_STRING}|(?<!\\)({_NUMBER}|true|false)(?=\s*[,}}\]])"
_MARKER = "_"
# Object keys are strings and also get the marker prefix, so no input key can collide with the sentinel.
_SENTINEL = "seal"


def parse_object(document: Column, keys: Iterable[str]) -> Column:
    """Parse the top-level ``keys`` into a struct whose fields can be read with ``member_text``.

    Returns null unless the document is exactly one valid JSON object.
    """
    marked = F.regexp_replace(document, _SCALAR_TOKEN, f'"{_MARKER}$1$2"')
    wrapped = F.concat(
        F.lit('{"elements":['), marked, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    element_schema = build_schema(
        **dict.fromkeys([_SENTINEL, *(_MARKER + key for key in keys)], STRING)
    )
    parsed = F.from_json(
        wrapped,
        build_schema(elements=ArrayType(element_schema), broken=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        is_valid = (
            wrapper["broken"].isNull()
            & F.get(wrapper["elements"], 1)[_SENTINEL].isNotNull()
        )
        return F.when(is_valid, F.get(wrapper["elements"], 0))

    # Bind the result to a lambda variable so the JSON is parsed only once, however often it is referenced.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def member_text(parsed: Column, key: str) -> Column:
    """Return a ``parse_object`` field as a string, or null if it is missing, JSON null, an object or an array."""
    text = parsed[_MARKER + key]
    return F.when(text.startswith(_MARKER), F.substr(text, F.lit(len(_MARKER) + 1)))


def json_scalar(document: Column, key: str) -> Column:
    """Return the top-level scalar at ``key`` as a string, or null if there is none or the document is invalid."""
    return member_text(parse_object(document, [key]), key)

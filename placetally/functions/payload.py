"""Turning record bytes into text and JSON objects into typed structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placetally.settings import CORRUPT_COLUMN

# JSON's white-space characters: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Strict JSON: no single quotes, no NaN or Infinity, no stray escapes.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def bytes_to_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text; NULL when the bytes are not valid UTF-8.

    ``cast`` keeps the bytes as they are, so invalid sequences are caught with
    ``is_valid_utf8`` instead of failing or being replaced.
    """
    text = F.col(col).cast("string") if isinstance(col, str) else col.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def _object_shaped(text: Column) -> Column:
    """One object and nothing after it: in brackets it must be the only element, or not be JSON at all.

    The parser stops at the end of the first object, so ``{...}{...}`` and
    ``{...} text}`` would pass as their first object. Such text has no array
    length once it is put in brackets, and neither has a single broken object.
    """
    trimmed = _trimmed(text)
    alone = F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == 1
    return trimmed.startswith("{") & trimmed.endswith("}") & alone


def decode_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse text that is one JSON object into ``schema``.

    The schema must carry the corrupt-record column. Text that is not shaped
    like a single object (arrays, bare strings, trailing text) never reaches
    the parser, so its struct is NULL; malformed objects get a struct whose
    corrupt-record field holds the text. Members typed as strings keep their
    unescaped text; an object member becomes its compact JSON text.
    """
    return F.when(_object_shaped(text), F.from_json(text, schema, JSON_OPTIONS))


def parse_once(parsed: Column) -> Column:
    """``parsed`` wrapped so that a DataFrame evaluates it once per row.

    Catalyst inlines a projected expression into every filter and projection
    that uses it, and conditional branches keep common-subexpression
    elimination from merging the copies, so a filter on three parsed fields
    would parse the text several times. A generator is a barrier to that
    inlining: exploding a one-element array yields the same row once, with the
    parse evaluated a single time and kept in whole-stage code generation.
    """
    return F.explode(F.array(parsed))


def is_json_object(parsed: Column) -> Column:
    """True where ``decode_json_object`` found exactly one well-formed object."""
    return parsed.isNotNull() & parsed[CORRUPT_COLUMN].isNull()

"""Column expressions: every function takes and returns a ``Column``."""

from placetally.functions.payload import bytes_to_text, decode_json_object, is_json_object
from placetally.functions.eventtime import (
    parse_creation_time,
    parse_iso_instant,
    seconds_between,
)

__all__ = [
    "bytes_to_text",
    "decode_json_object",
    "is_json_object",
    "parse_creation_time",
    "parse_iso_instant",
    "seconds_between",
]

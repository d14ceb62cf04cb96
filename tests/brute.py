"""Plain-Python statements of the decoding and watermark rules, row by row.

They are deliberately naive (whole tables in memory, loops over rows) and
serve only as independent checks of the Spark jobs on small tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pandas as pd

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
SHAPE = re.compile(rf"({MONTHS}) \d\d \d\d:\d\d:\d\d [+-]\d{{4}} \d{{4}}", re.ASCII)
ISO = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:\d\d)", re.ASCII)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def json_object(text):
    """The dict that ``text`` holds as its only JSON value, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def utf8(data):
    if data is None:
        return None
    try:
        return bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None


def member_text(obj, name):
    if obj is None or name not in obj or obj[name] is None:
        return None
    value = obj[name]
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def decode(text):
    obj = json_object(text)
    return {
        "user": member_text(obj, "user"),
        "place": member_text(obj, "place"),
        "msg": member_text(obj, "msg"),
        "creation_time_text": member_text(obj, "creationTime"),
        "decodable": obj is not None,
    }


def parse_creation_time(text):
    if text is None:
        return None
    rest = text[4:]
    if not SHAPE.fullmatch(rest):
        return None
    try:
        return datetime.strptime(rest, "%b %d %H:%M:%S %z %Y").astimezone(timezone.utc)
    except ValueError:
        return None


def window_start(t: datetime, seconds: int = 300) -> datetime:
    micros = (t - EPOCH) // timedelta(microseconds=1)
    return EPOCH + timedelta(microseconds=micros - micros % (seconds * 1_000_000))


def typed_records(records: pd.DataFrame) -> pd.DataFrame:
    out = []
    for rec in records.itertuples(index=False):
        d = decode(utf8(rec.value))
        d["event_time"] = parse_creation_time(d["creation_time_text"])
        d.update(partition=rec.partition, offset=rec.offset, timestamp=rec.timestamp.to_pydatetime(), value=rec.value)
        out.append(d)
    return pd.DataFrame(out)


def is_valid(row) -> bool:
    return row["place"] is not None and row["place"] != "" and not pd.isna(row["event_time"])


def micros(t) -> int:
    if t is None or t is pd.NaT:
        return None
    t = pd.Timestamp(t)
    t = t if t.tzinfo else t.tz_localize("UTC")
    return int(t.value // 1000)

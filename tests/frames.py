"""Comparing result tables as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd


def _cell(value):
    if isinstance(value, np.generic):
        value = value.item()
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        stamp = value if value.tzinfo else value.tz_localize("UTC")
        return int(stamp.tz_convert("UTC").value // 1000)
    if type(value) is date:
        value = pd.Timestamp(value)
    if hasattr(value, "timestamp") and hasattr(value, "tzinfo"):
        stamp = pd.Timestamp(value)
        stamp = stamp if stamp.tzinfo else stamp.tz_localize("UTC")
        return int(stamp.value // 1000)
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_cell(v) for v in value.tolist())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows(df: pd.DataFrame, columns: list[str]) -> Counter:
    """The multiset of rows of ``df`` restricted to ``columns``, with cells normalized."""
    out = Counter()
    for record in df[columns].itertuples(index=False, name=None):
        out[tuple(_cell(v) for v in record)] += 1
    return out


def spark_rows(sdf, columns: list[str]) -> Counter:
    """Rows of a Spark DataFrame, timestamps as UTC microseconds."""
    session = sdf.sparkSession
    previous = session.conf.get("spark.sql.session.timeZone")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        pdf = sdf.select(*columns).toPandas()
    finally:
        session.conf.set("spark.sql.session.timeZone", previous)
    return rows(pdf, columns)


def assert_same(got: Counter, want: Counter, limit: int = 5) -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows, e.g. {list(missing)[:limit]}; "
        f"extra {sum(extra.values())} rows, e.g. {list(extra)[:limit]}"
    )

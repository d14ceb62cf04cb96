"""Result records: encode counts, decode the result topic, look up, reconcile.

A result record has the constant key ``country_count`` and a JSON value
``{"country": C, "count": N, "time_period": {"start": S, "end": E}}``. The
topic is at-least-once: the same result can be delivered again, and a group
can be published again with a higher running total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetally.functions.eventtime import parse_iso_instant
from placetally.functions.payload import bytes_to_text, decode_json_object, is_json_object, parse_once
from placetally.functions.results import encode_result_value
from placetally.settings import RESULT_KEY, RESULT_SCHEMA

# Reasons a result record can never serve a lookup, in the order they are tested.
OTHER_KEY = "other_key"
NOT_JSON = "not_json"
INCOMPLETE = "incomplete"


def encode_result_records(counts: DataFrame, tz: str = "UTC") -> DataFrame:
    """key, value, country, count, window_start, window_end for each count row."""
    value = encode_result_value(
        F.col("country"), F.col("count"), F.col("window_start"), F.col("window_end"), tz
    )
    return counts.select(
        F.lit(RESULT_KEY).alias("key"),
        value.alias("value"),
        "country",
        "count",
        "window_start",
        "window_end",
    )


def _member(value: Column, json_type: str, sql_type: str) -> Column:
    """A JSON member as ``sql_type``, NULL unless the JSON holds exactly ``json_type``."""
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", sql_type))


def _bound(period: Column, name: str) -> Column:
    return parse_iso_instant(F.try_variant_get(period, f"$.{name}", "string"))


def _decoded(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    parsed = decode_json_object(bytes_to_text(F.col("value")), RESULT_SCHEMA)
    staged = records.select(
        *keep,
        bytes_to_text(F.col("key")).alias("key_text"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_shown"),
        parse_once(parsed).alias("_r"),
    )
    ok = is_json_object(F.col("_r"))
    return staged.select(
        *keep,
        "key_text",
        "key_shown",
        ok.alias("is_object"),
        F.when(ok, _member(F.col("_r.country"), "STRING", "string")).alias("country"),
        F.when(ok, _member(F.col("_r.count"), "BIGINT", "bigint")).alias("count"),
        F.when(ok, _bound(F.col("_r.time_period"), "start")).alias("window_start"),
        F.when(ok, _bound(F.col("_r.time_period"), "end")).alias("window_end"),
    )


def decode_result_records(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Records keyed ``country_count``: keep columns, country, count, window_start, window_end.

    Spacing in the JSON does not matter. A member that is missing, null or
    unreadable is NULL; a value that is not one JSON object is NULL in all
    four. Records are never merged, so re-deliveries stay separate rows.
    """
    decoded = _decoded(records, keep)
    return decoded.where(F.col("key_text") == F.lit(RESULT_KEY)).select(
        *keep, "country", "count", "window_start", "window_end"
    )


def for_country(results: DataFrame, country: str) -> DataFrame:
    """Results whose country equals ``country`` after lower-casing both.

    Lower-casing is Unicode's default mapping; there is no trimming or
    normalization, so 'VELORIA' matches 'veloria' and 'veloria ' does not.
    """
    return results.where(F.lower(F.col("country")) == F.lower(F.lit(country)))


def complete_results(results: DataFrame) -> DataFrame:
    """Decoded results that have a country, a count and both window bounds."""
    return results.dropna(subset=["country", "count", "window_start", "window_end"])


def collapse_results(results: DataFrame) -> DataFrame:
    """One row per exact (country, window): the largest count and the records seen.

    Re-deliveries repeat a count and later running totals raise it, so the
    largest count is the latest total. Only complete results take part.
    """
    complete = results.where(
        F.col("country").isNotNull()
        & F.col("count").isNotNull()
        & F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
    )
    return complete.groupBy("country", "window_start", "window_end").agg(
        F.max("count").alias("count"), F.count(F.lit(1)).alias("records")
    )


def result_rejects(records: DataFrame) -> DataFrame:
    """partition, offset, key_text, reason for records a lookup can never use."""
    decoded = _decoded(records, ("partition", "offset"))
    complete = (
        F.col("country").isNotNull()
        & F.col("count").isNotNull()
        & F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
    )
    reason = (
        F.when(F.col("key_text").isNull() | (F.col("key_text") != F.lit(RESULT_KEY)), F.lit(OTHER_KEY))
        .when(~F.col("is_object"), F.lit(NOT_JSON))
        .when(~complete, F.lit(INCOMPLETE))
    )
    return decoded.select(
        "partition",
        "offset",
        F.col("key_shown").alias("key_text"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def reconcile(published: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare published and recomputed counts per exact (country, window).

    One row per key on either side, with status ``match``, ``differs``,
    ``only_published`` or ``only_recomputed``. A full outer join on the key
    shuffles both sides once; neither side is assumed small.
    """
    keys = ["country", "window_start", "window_end"]
    left = published.select(*keys, F.col("count").alias("published"))
    right = recomputed.select(*keys, F.col("count").alias("recomputed"))
    joined = left.join(right, on=keys, how="full_outer")
    status = (
        F.when(F.col("published").isNull(), F.lit("only_recomputed"))
        .when(F.col("recomputed").isNull(), F.lit("only_published"))
        .when(F.col("published") == F.col("recomputed"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(*keys, "published", "recomputed", status.alias("status"))


def missing_results(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Expected counts that readers lack or see too low, with the ``previous`` published count.

    Both sides have one row per exact (country, window).
    """
    keys = ["country", "window_start", "window_end"]
    seen = published.select(*keys, F.col("count").alias("previous"))
    joined = expected.select(*keys, "count").join(seen, keys, "left")
    return joined.where(F.col("previous").isNull() | (F.col("previous") < F.col("count")))


def publish_latency(records: DataFrame) -> DataFrame:
    """partition, offset, country, window_end, published_at, latency_seconds per complete result.

    In append mode a count is final once the watermark passes its window's
    end, so its latency behind the window end is the allowed lateness plus
    the time the feed and the trigger take; a negative value means the
    result was published before its window ended (a running total).
    """
    decoded = decode_result_records(records, keep=("partition", "offset", "timestamp"))
    complete = decoded.where(
        F.col("country").isNotNull()
        & F.col("count").isNotNull()
        & F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
    )
    latency = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("window_end"))) / F.lit(1_000_000.0)
    return complete.select(
        "partition",
        "offset",
        "country",
        "window_end",
        F.col("timestamp").alias("published_at"),
        latency.alias("latency_seconds"),
    )

"""Event-time parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December, as tweets
# write them in creationTime.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# creationTime after its weekday and space, for example 'Jul 12 19:46:10 +0000 2020':
# month, two-digit day, 24-hour clock, signed hhmm offset, four-digit year.
CREATION_TIME_SHAPE = (
    "^(" + "|".join(MONTHS) + ") [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)
CREATION_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Window bounds in published results, for example '2020-07-13T03:45:00.000+08:00'.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def parse_creation_time(text: Column) -> Column:
    """Tweet creation text like 'Sun Jul 12 19:46:10 +0000 2020' as a UTC instant.

    The first four characters (weekday and space) are skipped unchecked. The
    rest must have exactly the shape above; Spark's parser then rejects dates
    and times that do not exist (30 February, hour 24). The offset is parsed,
    so the result does not depend on the session zone. Anything else is NULL
    and never fails the job.
    """
    rest = F.substring(text, 5, 1 << 30)
    return F.when(
        rest.rlike(CREATION_TIME_SHAPE),
        F.try_to_timestamp(rest, F.lit(CREATION_TIME_PATTERN)),
    )


def parse_common_time(text: Column) -> Column:
    """A tweet's time in one of the forms that producers use by mistake, else NULL.

    In order: the creation-time form, its day with one digit or two;
    ``yyyy-MM-ddTHH:mm:ssZ``; milliseconds since 1970 in 13 digits, rounded
    down to the second. Spaces around the text don't matter.
    """
    text = F.trim(text)
    rest = F.substring(text, 5, 1 << 30)
    one_digit = CREATION_TIME_SHAPE.replace("[0-9]{2} ", "[0-9]{1,2} ", 1)
    return (
        F.when(rest.rlike(one_digit), F.try_to_timestamp(rest, F.lit("MMM d HH:mm:ss Z yyyy")))
        .when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        .when(text.rlike("^[0-9]{13}$"), F.timestamp_seconds(F.floor(text.try_cast("bigint") / 1000)))
    )


def utc_date(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text with milliseconds and a zone ('Z' or '+08:00') as an instant."""
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)

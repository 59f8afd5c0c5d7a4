"""Time expressions computed from epoch microseconds.

Working on ``unix_micros`` keeps weekday, hour and date in UTC whatever the
session time zone is, and keeps the arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Three-letter English day names for day_of_week 0 (Monday) to 6 (Sunday).
DAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Full English day names for day_of_week 0 (Monday) to 6 (Sunday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_of_week(ts: Column | str) -> Column:
    """0 = Monday ... 6 = Sunday, in UTC. 1970-01-01 was a Thursday (3)."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY)
    return F.pmod(days + 3, F.lit(7)).cast("int")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR)
    return F.timestamp_micros(hours * MICROS_PER_HOUR)


def utc_week_start(ts: Column | str) -> Column:
    """The Monday 00:00 UTC on or before the instant, as a date."""
    days = F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY)
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


def bucket_label(day_of_week: Column | str, hour_of_day: Column | str) -> Column:
    """Hour-of-week label such as ``Tue-17``."""
    names = F.array(*[F.lit(d) for d in DAY_ABBREVIATIONS])
    return F.concat(F.element_at(names, _col(day_of_week) + 1), F.lit("-"),
                    F.lpad(_col(hour_of_day).cast("string"), 2, "0"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end: subtract, then truncate toward zero."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    whole = F.when(micros >= 0, F.floor(micros / MICROS_PER_SECOND)).otherwise(
        F.ceil(micros / MICROS_PER_SECOND))
    return whole.cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from start to end as a double, microseconds kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


# ISO-8601 extended form with seconds and a required offset:
# YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 6 digits, then Z or +-HH:MM with hours to 23 and minutes to 59.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with an offset to a UTC timestamp, else NULL.

    Anything that does not match the pattern exactly (bare years, times
    without an offset, junk, impossible dates) gives NULL. Once it matches,
    every part is known by its place.
    """
    offset_size = F.when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
    fraction = F.rpad(F.substring(text, F.lit(21), F.length(text) - 20 - offset_size), 6, "0")
    # The wall clock read as UTC (the trailing Z pins the zone), then the offset undone.
    wall_utc = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("."), fraction, F.lit("Z")),
                                  F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"))
    minutes = F.substring(text, -5, 2).cast("int") * 60 + F.substring(text, -2, 2).cast("int")
    offset = (F.when(text.endswith("Z"), F.lit(0))
              .when(F.substring(text, -6, 1) == "-", -minutes).otherwise(minutes))
    utc_micros = F.unix_micros(wall_utc) - offset.cast("long") * 60 * MICROS_PER_SECOND
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.timestamp_micros(utc_micros))

"""Time expressions: lenient log-time parsing, durations and export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted log time text after '/' is read as '-': date, hours and minutes,
# optional seconds and an optional fraction. Anything else (surrounding
# spaces, 'ERR', '--:--:--', '') is unreadable.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_time_text(text: Column) -> Column:
    """Zone-less timestamp from log time text; null when unreadable.

    Impossible dates and times (day 32, hour 25) give null through
    ``try_cast``; the pattern guard rejects the forms a cast would accept but
    the logs never use (date only, 'T' separator, padding spaces).
    """
    t = F.translate(text, "/", "-")
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def duration_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end, truncated toward zero."""
    return F.timestamp_diff("MILLISECOND", start, end)


def format_ts_ms(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' text (digits past milliseconds dropped)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")


def instant_to_local(ts: Column, zone: str) -> Column:
    """Wall-clock time (timestamp_ntz) of an instant in ``zone``.

    Built from epoch microseconds so the result does not depend on the
    session zone.
    """
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def format_instant_offset(ts: Column, zone: str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS +HHMM' for an instant shown in ``zone``."""
    local = instant_to_local(ts, zone)
    offset_min = F.floor(
        (F.timestamp_diff("MICROSECOND", _epoch_ntz(), local) - F.unix_micros(ts)) / 60_000_000)
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset_min)
    hhmm = F.concat(F.lpad((mag / 60).cast("int").cast("string"), 2, "0"),
                    F.lpad((mag % 60).cast("int").cast("string"), 2, "0"))
    return F.when(ts.isNotNull(), F.concat(format_ts_ms(local), F.lit(" "), sign, hhmm))


def format_wall_offset(ts: Column) -> Column:
    """Zone-less value: millisecond text, one trailing space, no offset."""
    return F.when(ts.isNotNull(), F.concat(format_ts_ms(ts), F.lit(" ")))

"""Event-time handling.

Log clocks write local wall time at UTC+05:30 as ``ddMMyy`` and ``HHmmss``.
The expressions here turn those strings into UTC instants without a Python
UDF and without depending on the session time zone: the wall time is
parsed together with an explicit ``+0530`` offset.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_OFFSET = "+0530"
_SIX_DIGITS = r"^[0-9]{6}\z"
# A whole date, with a time of day or without one; the time may name its zone.
_INSTANT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\s*\z"


def _century(yy: Column) -> Column:
    """Two-digit years 69-99 are 19xx, 00-68 are 20xx."""
    return F.when(yy.cast("int") >= 69, F.lit("19")).otherwise(F.lit("20"))


def log_event_ts(date: Column, time: Column, date_order: str = "dmy",
                 offset: str = SOURCE_OFFSET) -> Column:
    """UTC instant of a six-digit date and six-digit time, NULL when invalid.

    ``date_order`` is ``"dmy"`` (ddMMyy) or ``"ymd"`` (yyMMdd, legacy files).
    Impossible calendar dates, hour 24 and second 60 give NULL.
    """
    if date_order == "dmy":
        yy, mm, dd = F.substring(date, 5, 2), F.substring(date, 3, 2), F.substring(date, 1, 2)
    elif date_order == "ymd":
        yy, mm, dd = F.substring(date, 1, 2), F.substring(date, 3, 2), F.substring(date, 5, 2)
    else:
        raise ValueError(f"unknown date order {date_order!r}")
    text = F.concat(_century(yy), yy, mm, dd, time, F.lit(offset))
    parsed = F.try_to_timestamp(text, F.lit("yyyyMMddHHmmssZ"))
    valid = date.rlike(_SIX_DIGITS) & time.rlike(_SIX_DIGITS)
    return F.when(valid, parsed)


def zone_instant(wall: Column, zone: str) -> Column:
    """UTC instant of a wall time in a named zone, given as if it were UTC.

    Where clocks show a time twice in autumn, or skip it in spring, it is read with
    the standard-time offset.
    """
    first = F.to_utc_timestamp(wall, zone)
    # Of a repeated hour (or half hour) the conversion takes the earlier, summer-time reading.
    for minutes in (30, 60):
        again = F.timestamp_micros(F.unix_micros(first) + minutes * 60_000_000)
        first = F.when(F.from_utc_timestamp(again, zone) == wall, again).otherwise(first)
    return first


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the UTC minute, hour or day, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch."""
    return F.unix_millis(ts)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC, whatever the session time zone.

    The date comes from the UTC day number and the clock from the seconds
    into that day, so no session-zone rendering is involved.
    """
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))

    def two(v: Column) -> Column:
        return F.lpad(v.cast("int").cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                        two(F.pmod(secs, F.lit(60))))
    text = F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), clock, F.lit("+00:00"))
    return F.when(ts.isNotNull(), text)


def parse_instant(text: Column) -> Column:
    """ISO 8601 text (``Z``, an offset or none, optional fraction) to an instant."""
    return F.when(text.rlike(_INSTANT), text.try_cast("timestamp"))


def literal_instant(text: str) -> Column:
    """An ISO 8601 text constant as an instant; anything else is a ValueError."""
    if not re.match(_INSTANT.replace(r"\z", r"\Z"), text):
        raise ValueError(f"{text!r} is no ISO 8601 instant")
    dt.datetime.fromisoformat(re.sub(r"\s+(?=Z|[+-])", "", text.strip()))  # a date or time that no calendar has is an error, too
    return F.lit(text).cast("timestamp")

"""Time helpers: local reporting day, ISO text, payload times, date ranges."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A date, or a date and time of day with an optional offset; a space may stand for the T.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
#: Those of them that a cast to timestamp takes as they are.
_PLAIN_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}([.]\d+)?(Z|[+-]\d{2}:?\d{2})?)?\z"
ISO_MS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds (event times are JS dates)."""
    return F.timestamp_millis(F.unix_millis(ts))


def local_day(ts: Column, tz: str) -> Column:
    """Calendar date of a UTC instant in the reporting time zone."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def local_hour(ts: Column, tz: str) -> Column:
    """Hour of day (0-23) of a UTC instant in the reporting time zone."""
    return F.hour(F.from_utc_timestamp(ts, tz))


def iso_ms(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and ``Z``; the session zone must be UTC."""
    return F.date_format(ts, ISO_MS_UTC)


def iso_timestamp(text: Column) -> Column:
    """The instant of an ISO-8601 date or datetime: UTC when it has no offset, NULL for any other text.

    A cast alone would also take times without a date, as of the current day,
    as well as short fields, padding and region names. It would refuse a
    decimal comma, and an offset after a time without seconds or without its
    own minutes, so these are written out first.
    """
    written_out = F.regexp_replace(text, ",", ".")
    written_out = F.regexp_replace(written_out, r"([T ]\d{2}:\d{2})(Z|[+-].*)?$", "$1:00$2")
    written_out = F.regexp_replace(written_out, r"(:\d{2}(?:[.]\d+)?[+-]\d{2})$", "$1:00")
    return F.when(text.rlike(_PLAIN_INSTANT), text).when(text.rlike(_ISO_INSTANT), written_out).try_cast("timestamp")


def parse_instant(text: Column) -> Column:
    """:func:`iso_timestamp` in whole milliseconds."""
    return to_millis(iso_timestamp(text))


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (0.9 s to 1.1 s is 0)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    quotient = F.call_function("div", micros, F.lit(1_000_000))
    negative_rest = (micros < 0) & (F.pmod(micros, F.lit(1_000_000)) != 0)
    return F.when(negative_rest, quotient - 1).otherwise(quotient).cast("long")


# ---------------------------------------------------------------------------
# Report date ranges (driver-side parameters)
# ---------------------------------------------------------------------------

_YEAR_MONTH = re.compile(r"^(\d{4})-(\d{2})$")
_YEAR = re.compile(r"^(\d{4})$")


def _parse_iso(text: str) -> dt.datetime:
    s = text.strip() if isinstance(text, str) else text
    if not isinstance(s, str) or not s or s != text:
        raise ValueError(f"invalid date: {text!r}")
    m = _YEAR_MONTH.match(s)
    if m:
        return dt.datetime(int(m.group(1)), int(m.group(2)), 1, tzinfo=dt.timezone.utc)
    m = _YEAR.match(s)
    if m:
        return dt.datetime(int(m.group(1)), 1, 1, tzinfo=dt.timezone.utc)
    if "T" not in s and " " not in s:
        d = dt.date.fromisoformat(s)
        return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    if " " in s:
        raise ValueError(f"invalid datetime: {text!r}")
    value = dt.datetime.fromisoformat(s)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_instant_param(value) -> dt.datetime:
    """An as-of parameter: a datetime, or ISO text (UTC when no offset)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return _parse_iso(value)


def parse_date_range(desde, hasta) -> tuple[dt.date, dt.date]:
    """Resolve an inclusive report range to two UTC dates.

    Each bound is an ISO date or datetime; a datetime counts as its UTC date.
    An unparseable bound, or an end before the start (compared as instants),
    raises ``ValueError``.
    """
    try:
        start = desde if isinstance(desde, dt.datetime) else (
            dt.datetime(desde.year, desde.month, desde.day, tzinfo=dt.timezone.utc)
            if isinstance(desde, dt.date) else _parse_iso(desde))
        end = hasta if isinstance(hasta, dt.datetime) else (
            dt.datetime(hasta.year, hasta.month, hasta.day, tzinfo=dt.timezone.utc)
            if isinstance(hasta, dt.date) else _parse_iso(hasta))
    except (TypeError, ValueError) as exc:
        raise ValueError(f"invalid date range: {desde!r} .. {hasta!r}") from exc
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    if end.tzinfo is None:
        end = end.replace(tzinfo=dt.timezone.utc)
    if end < start:
        raise ValueError(f"invalid date range: {desde!r} .. {hasta!r}")
    return start.astimezone(dt.timezone.utc).date(), end.astimezone(dt.timezone.utc).date()


def local_date_of(instant: dt.datetime, tz: str) -> dt.date:
    """Local calendar date of an instant in the reporting zone (driver side)."""
    return instant.astimezone(ZoneInfo(tz)).date()


def recent_range(hours: int, as_of, tz: str) -> tuple[dt.date, dt.date]:
    """'Last N hours' before ``as_of`` widened to whole local days."""
    if hours not in (24, 48, 168):
        raise ValueError(f"hours must be 24, 48 or 168, not {hours!r}")
    instant = parse_instant_param(as_of)
    return local_date_of(instant - dt.timedelta(hours=hours), tz), local_date_of(instant, tz)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)

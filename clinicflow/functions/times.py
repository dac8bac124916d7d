"""Time parsing and zone-independent calendar columns.

Calendar columns of a TIMESTAMP (UTC day, hour, minute, epoch milliseconds)
are computed from epoch microseconds, so they do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000

# A booking time as the form may send it: date, T or one space, HH:mm,
# optional seconds with a fraction, optional zone.
_BOOKING_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
)
# An RFC 3339 time with a zone, as container runtimes write it.
_RFC3339 = r"\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})"


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(1000)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(_DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd`` text of a timestamp."""
    return utc_date(ts).cast("string")


def ntz_as_utc(time: Column) -> Column:
    """The instant of a wall time in UTC, whatever the session's zone."""
    return F.concat(time.cast("string"), F.lit("Z")).cast("timestamp")


def _floor_to(ts: Column, unit_us: int) -> Column:
    us = F.unix_micros(ts.cast("timestamp"))
    return F.timestamp_micros(F.floor(us / F.lit(unit_us)).cast("bigint") * F.lit(unit_us))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    return _floor_to(ts, _HOUR_US)


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute containing a timestamp."""
    return _floor_to(ts, _MINUTE_US)


def strip_space(s: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def booking_time(s: Column) -> Column:
    """Parse a booking form time to TIMESTAMP_NTZ, ignoring any zone.

    After trimming white space the text must be ``yyyy-MM-dd``, ``T`` or one
    space, ``HH:mm``, optionally ``:ss`` with a fraction, optionally ``Z`` or
    ``+HH:mm``/``-HH:mm``, with a real date and time.  NULL otherwise.
    """
    t = strip_space(s)
    date = F.regexp_extract(t, _BOOKING_TIME, 1)
    hm = F.regexp_extract(t, _BOOKING_TIME, 2)
    sec = F.regexp_extract(t, _BOOKING_TIME, 3)
    text = F.concat(date, F.lit(" "), hm, F.when(sec == "", F.lit(":00")).otherwise(sec))
    return F.when(t.rlike(_BOOKING_TIME), text.try_cast("timestamp_ntz"))


def booking_time_ok(s: Column) -> Column:
    """True when a non-null booking time parses (see ``booking_time``)."""
    return booking_time(s).isNotNull()


def rfc3339_prefix_pattern() -> str:
    return _RFC3339


def rfc3339_to_timestamp(s: Column) -> Column:
    """Parse an RFC 3339 time with zone, truncated to microseconds."""
    return F.upper(s).try_cast("timestamp")

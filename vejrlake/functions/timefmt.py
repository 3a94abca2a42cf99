"""Time parsing, bucketing and zone conversion.

Stored times are UTC wall-clock ``TIMESTAMP_NTZ`` values. Every expression here
works on NTZ values, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vejrlake.schemas import LOCAL_TZ

# day/month-year-hour:minute with 1-2 digit fields and a 4-digit year, as a whole string.
_WIRE_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})-([0-9]{4})-([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wire_time(text: Column | str) -> Column:
    """Parse ``d/M-yyyy-H:m`` (zero padding optional) into a timestamp; null if invalid.

    The layout is checked by a regular expression over the whole string and the
    calendar by ``try_make_timestamp_ntz``, so 31/02, 24:00, trailing seconds
    and other layouts all give null.
    """
    s = _col(text)
    ok = s.rlike(_WIRE_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _WIRE_TIME_PATTERN, i).cast("int")

    made = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0))
    return F.when(ok, made)


def resolve_time(text: Column | str, fallback: Column | str) -> tuple[Column, Column]:
    """(recorded_at, time_imputed): the parsed wire time, else the fallback time."""
    parsed = parse_wire_time(text)
    return F.coalesce(parsed, _col(fallback)), parsed.isNull()


def to_local_time(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """UTC wall time to local wall time in ``tz``, with daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def local_to_utc(ts: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Local wall time in ``tz`` to UTC wall time."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _col(ts))


def local_day_bounds(day: dt.date | str, tz: str = LOCAL_TZ) -> tuple[Column, Column]:
    """UTC start (inclusive) and end (exclusive) of one local calendar day.

    Both are constant expressions, so Catalyst folds them and a range filter on
    ``recorded_at`` reaches the Parquet scan.
    """
    d = dt.date.fromisoformat(str(day))
    start = F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")
    nxt = d + dt.timedelta(days=1)
    end = F.lit(dt.datetime(nxt.year, nxt.month, nxt.day)).cast("timestamp_ntz")
    return local_to_utc(start, tz), local_to_utc(end, tz)


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a calendar month and of the next one; month must be 1-12."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1 to 12, got {month}")
    start = dt.datetime(int(year), int(month), 1)
    nxt = dt.datetime(int(year) + (month == 12), 1 if month == 12 else int(month) + 1, 1)
    return start, nxt


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a UTC date and of the next one."""
    d = dt.date.fromisoformat(str(day))
    start = dt.datetime(d.year, d.month, d.day)
    return start, start + dt.timedelta(days=1)


def hour_text(ts: Column | str) -> Column:
    """The hour of a timestamp as ``HH:00:00``."""
    return F.date_format(_col(ts), "HH:00:00")


def time_buckets(ts: Column | str) -> dict[str, Column]:
    """Date, hour of day, year, month and first of month of a UTC timestamp."""
    t = _col(ts)
    return {
        "recorded_date": F.to_date(t),
        "hour": F.hour(t),
        "year": F.year(t),
        "month": F.month(t),
        "month_start": F.trunc(F.to_date(t), "month"),
    }


def midnight(day: Column | str) -> Column:
    """Midnight starting a date, as a timestamp without zone."""
    return _col(day).cast("timestamp_ntz")

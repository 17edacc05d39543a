"""Column expressions shared by every job.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
Timestamps are zoneless wall-clock values (``timestamp_ntz``) throughout.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width buckets are counted from this Monday, so 7-day buckets start on
# Mondays and any width that divides a day starts at midnight.
BUCKET_ORIGIN = "2000-01-03 00:00:00"

# Export tags name a point as this prefix followed by its id.
SENSOR_PREFIX = "SEN_"

# The two networks that are exported: water and sewage.
NETWORKS = ("AGUA", "ESGOTO")

# Values of two deliveries are the same when their relative difference is at most this.
VALUE_TOLERANCE = 1e-9

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}
_WIDTH = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")


def width_micros(width: str | int | _dt.timedelta) -> int:
    """Length of a fixed duration in microseconds.

    Accepts ``"2 minutes"``, ``"1 day"``, ``"7 days"``, a ``timedelta`` or a
    number of microseconds. Months and years have no fixed length and are
    refused.
    """
    if isinstance(width, _dt.timedelta):
        micros = (width.days * 86_400 + width.seconds) * 1_000_000 + width.microseconds
    elif isinstance(width, int):
        micros = width
    else:
        match = _WIDTH.match(width.lower())
        if not match or match.group(2) not in _UNITS:
            raise ValueError(f"not a fixed duration: {width!r}")
        micros = int(match.group(1)) * _UNITS[match.group(2)]
    if micros <= 0:
        raise ValueError(f"duration must be positive: {width!r}")
    return micros


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A zoneless timestamp literal; strings are read as ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def micros_since(ts: Column, origin: str = BUCKET_ORIGIN) -> Column:
    """Signed microseconds from ``origin`` to ``ts``."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(origin), ts)


def add_micros(ts: Column, micros: Column | int) -> Column:
    if isinstance(micros, int):
        micros = F.lit(micros)
    return F.timestamp_add("MICROSECOND", micros, ts)


def bucket_offset(width: str | int | _dt.timedelta, origin: str = BUCKET_ORIGIN) -> int:
    """Offset in microseconds of the bucket grid from 1970-01-01, for Spark's ``window``."""
    since_epoch = _dt.datetime.fromisoformat(origin) - _dt.datetime(1970, 1, 1)
    origin_micros = int(since_epoch.total_seconds()) * 1_000_000
    return origin_micros % width_micros(width)


def grid_floor(ts: Column | str, width: str | int | _dt.timedelta,
               origin: str = BUCKET_ORIGIN) -> Column:
    """The latest instant of the grid ``origin + k * width`` at or before ``ts``.

    Same value as :func:`time_bucket`, in plain arithmetic, for expressions that
    need several grid points at once (Spark allows one ``window`` per operator).
    """
    if isinstance(ts, str):
        ts = F.col(ts)
    w = width_micros(width)
    offset = micros_since(ts, origin)
    return add_micros(ntz_literal(origin), offset - F.pmod(offset, F.lit(w)))


def time_bucket(ts: Column | str, width: str | int | _dt.timedelta = "2 minutes",
                origin: str = BUCKET_ORIGIN) -> Column:
    """Start of the fixed-width bucket ``[start, start + width)`` holding ``ts``.

    ``start = origin + floor((ts - origin) / width) * width``; times before the
    origin floor downwards. Built on Spark's tumbling ``window`` with its start
    shifted onto the origin's grid, which compiles to plain long arithmetic;
    use it once per projection or grouping (see :func:`grid_floor`).
    """
    if isinstance(ts, str):
        ts = F.col(ts)
    w = f"{width_micros(width)} microseconds"
    return F.window(ts, w, w, f"{bucket_offset(width, origin)} microseconds").start


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def clamp_negative(value: Column | str) -> Column:
    """Negative readings count as 0; NULL stays NULL and zero keeps its sign."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def mean_of(total: Column, n: Column) -> Column:
    """Mean from a total and a count; NULL when nothing was counted."""
    return F.try_divide(total, n.cast("double"))


def values_differ(one: Column, other: Column, tolerance: float = VALUE_TOLERANCE) -> Column:
    """Whether two delivered values disagree: NULL from any number, numbers by a relative difference above ``tolerance``.

    NaN agrees with NaN and an infinity with itself only.
    """
    finite = (F.abs(one) < float("inf")) & (F.abs(other) < float("inf"))
    close = finite & (F.abs(one - other) <= tolerance * F.greatest(F.abs(one), F.abs(other)))
    return ~(one.eqNullSafe(other) | F.coalesce(close, F.lit(False)))


def point_id_from_tag(tag: Column | str) -> Column:
    """Point id named by a registry tag: every ``SEN_`` removed, read as a base-10 long.

    Leading zeros, a sign and surrounding spaces are accepted; anything else
    (lower-case prefix, junk, trailing remarks, NULL) gives NULL.
    """
    tag = F.col(tag) if isinstance(tag, str) else tag
    return F.replace(tag, F.lit(SENSOR_PREFIX), F.lit("")).try_cast("long")


def sensor_label(point_id: Column | str) -> Column:
    """Export name of a point: ``SEN_`` followed by its id in decimal."""
    point_id = F.col(point_id) if isinstance(point_id, str) else point_id
    return F.concat(F.lit(SENSOR_PREFIX), point_id.cast("string"))


# Accepted spellings of a requested consumption period.
_ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
_ISO_DATETIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})\z"
_DAY_MONTH_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_MONTH_YEAR = r"^(\d{1,2})/(\d{4})\z"


def _date_of(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.when(year.cast("int") > 0, F.try_to_date(text, "yyyy-MM-dd"))


def parse_period(text: Column | str) -> Column:
    """Date named by a period string, NULL when it reads in no accepted format.

    Formats: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (time dropped),
    ``d/M/yyyy`` (day kept) and ``M/yyyy`` (day 1); day and month may lack
    leading zeros. Surrounding spaces and impossible dates are rejected.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx)

    valid_time = (part(_ISO_DATETIME, 4).cast("int") < 24) & (
        part(_ISO_DATETIME, 5).cast("int") < 60) & (part(_ISO_DATETIME, 6).cast("int") < 60)
    return (
        F.when(t.rlike(_ISO_DATE), _date_of(part(_ISO_DATE, 1), part(_ISO_DATE, 2), part(_ISO_DATE, 3)))
        .when(t.rlike(_ISO_DATETIME) & valid_time,
              _date_of(part(_ISO_DATETIME, 1), part(_ISO_DATETIME, 2), part(_ISO_DATETIME, 3)))
        .when(t.rlike(_DAY_MONTH_YEAR),
              _date_of(part(_DAY_MONTH_YEAR, 3), part(_DAY_MONTH_YEAR, 2), part(_DAY_MONTH_YEAR, 1)))
        .when(t.rlike(_MONTH_YEAR), _date_of(part(_MONTH_YEAR, 2), part(_MONTH_YEAR, 1), F.lit(1)))
    )


def period_missing(text: Column | str) -> Column:
    """True when no period was given (NULL or empty text)."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | (t == F.lit(""))


def previous_month(ts: Column | str) -> Column:
    """First day of the month before the month of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.add_months(F.trunc(ts.cast("date"), "month"), -1)


def snapshot_key(day: Column | str) -> Column:
    """The ``yyyyMMdd`` snapshot key of a date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.date_format(day, "yyyyMMdd")

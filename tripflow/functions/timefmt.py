"""Date and time functions.

Trip times are wall-clock times without a zone (``TIMESTAMP_NTZ``). The
conversions here never consult the session time zone: epoch values are
computed against the NTZ epoch, so a job gives the same answer whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of trip times on the wire and in files.
WALL_SECONDS = "yyyy-MM-dd HH:mm:ss"
# Month labels used in monthly file names.
MONTH_LABEL = "yyyy-MM"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_WALL_SECONDS_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_literal(value) -> Column:
    """A literal for comparing with wall-time or date columns. Datetimes
    become ``TIMESTAMP_NTZ`` through their text, so no time zone (of the
    Python process or the session) is involved; other values pass through."""
    from datetime import datetime

    if isinstance(value, datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a wall time."""
    return F.to_date(_col(ts))


def truncate_time(ts: Column | str, unit: str = "hour") -> Column:
    """Start of the ``unit`` (second, minute, hour, day, month or year)
    holding ``ts``, as a wall time."""
    t = _col(ts)
    day = F.to_date(t)
    if unit in ("day", "month", "year"):
        return (day if unit == "day" else F.trunc(day, unit)).cast("timestamp_ntz")
    zero = F.lit(0)
    minutes = zero if unit == "hour" else F.minute(t)
    seconds = F.second(t) if unit == "second" else zero
    return day.cast("timestamp_ntz") + F.make_dt_interval(zero, F.hour(t), minutes, seconds)


def month_start(ts: Column | str) -> Column:
    """First day of the month of ``ts``, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall time."""
    return _micros_between(F.expr(_EPOCH_NTZ), _col(ts))


def _micros_between(start: Column, end: Column) -> Column:
    # the difference of two wall times is an interval, which has no zone
    apart = end - start
    part = lambda unit: F.extract(F.lit(unit), apart)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def _whole(micros: Column, size: int) -> Column:
    """Whole units of ``size`` microseconds, truncated toward zero."""
    return (micros - micros % size) / size


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end``, truncated toward zero
    (00:00:50 to 00:01:10 gives 0)."""
    return _whole(_micros_between(_col(start), _col(end)), 60_000_000).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return _whole(_micros_between(_col(start), _col(end)), 1_000_000).cast("long")


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed between two times: the difference of the two
    times truncated to the minute (00:00:50 to 00:01:10 gives 1)."""
    return elapsed_minutes(truncate_time(start, "minute"), truncate_time(end, "minute"))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours between whole epoch seconds (fractions of a second are
    dropped before subtracting)."""
    micros = _micros_between(truncate_time(start, "second"), truncate_time(end, "second"))
    return _whole(micros, 1_000_000) / F.lit(3600.0)


def parse_wall_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a wall time; anything else,
    including impossible dates, gives NULL."""
    t = _col(text)
    return F.when(t.rlike(_WALL_SECONDS_REGEX), t.try_cast("timestamp_ntz"))


def parse_wall_time_strict(text: Column | str, what: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text; NULL stays NULL, and a value that
    does not parse fails the job (whatever the ANSI setting)."""
    t = _col(text)
    parsed = parse_wall_time(t)
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), t)),
    ).otherwise(parsed)


def parse_int_strict(text: Column | str, what: str) -> Column:
    """Parse integer text; NULL stays NULL and anything else fails the job."""
    t = _col(text)
    parsed = t.try_cast("int")
    return F.when(
        t.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), t)),
    ).otherwise(parsed).cast("int")


def format_timestamp(ts: Column | str, pattern: str = WALL_SECONDS) -> Column:
    """Text of a wall time down to the seconds or to the month."""
    return F.substring(_col(ts).cast("string"), 1, len(pattern))


def from_epoch_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall time (1730429702000 gives
    2024-11-01 02:55:02)."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("long"), F.expr(_EPOCH_NTZ))


def to_epoch_millis(ts: Column | str) -> Column:
    """A wall time, read as UTC, to epoch milliseconds."""
    return F.floor(epoch_micros(ts) / 1000)


def wall_to_instant(ts: Column | str) -> Column:
    """Read a wall time as a UTC instant (``TIMESTAMP``), as event-time
    watermarks need."""
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_wall(ts: Column | str) -> Column:
    """The UTC wall time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))

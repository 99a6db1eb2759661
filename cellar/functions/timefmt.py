"""Time text, instants and durations, independent of the session time zone.

Event times are ``yyyy-MM-dd HH:mm:ss`` text meant as UTC.  Rendering is done
with epoch arithmetic so results do not move with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"
_ROLLING_SHAPE = (
    "^[ \\t]*([0-9]{4})-[ \\t]*([0-9]{1,2})-[ \\t]*([0-9]{1,2})"
    " [ \\t]*([0-9]{1,2}):[ \\t]*([0-9]{1,2}):[ \\t]*([0-9]{1,2})(?![0-9])"
)
_LENIENT_SHAPE = "^[0-9]{1,9}-[0-9]{1,9}-[0-9]{1,9} [0-9]{1,9}:[0-9]{1,9}:[0-9]{1,9}"

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

# Unit suffixes of duration text, largest first: days, hours, minutes,
# seconds, milliseconds.
DURATION_UNITS = ("天", "小时", "分", "秒", "毫秒")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_datetime_strict(text: Column | str, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read in time zone ``zone``, or null.

    Only exactly that shape with two-digit fields and a real calendar date
    and clock time is accepted: date-only text, a ``T`` separator,
    fractions, unpadded fields, 30 February, hour 24 or second 60 give null.
    """
    text = _c(text)
    parts = F.split(text, "[- :]")
    fields = [parts[i].cast("int") for i in range(6)]
    parsed = F.try_make_timestamp(*fields, F.lit(zone))
    return F.when(text.rlike(_STRICT_SHAPE), parsed)


def parse_utc_strict(text: Column | str) -> Column:
    """:func:`parse_datetime_strict` in UTC, in a fifth of its time: a UTC instant is plain arithmetic."""
    text = _c(text)
    number = lambda start: F.substring(text, start, 2).try_cast("int")
    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    seconds = days * 86400 + number(12) * 3600 + number(15) * 60 + number(18)
    return F.when(text.rlike(_STRICT_SHAPE), F.timestamp_seconds(seconds))


def parse_datetime_lenient(text: Column | str, zone: str = "UTC") -> Column:
    """Date-time text read the forgiving way of legacy formatters, or null.

    Six numbers ``y-M-d H:m:s`` are taken from the start of the text (fields
    may be unpadded, anything after the seconds is ignored) and out-of-range
    fields roll over: 30 February is 2 March, hour 24 is the next day.
    """
    text = _c(text)
    found = F.regexp_extract(text, _LENIENT_SHAPE, 0)
    parts = F.split(found, "[- :]")
    year, month, day, hour, minute, second = (parts[i].cast("int") for i in range(6))
    start_of_year = F.try_make_timestamp(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit(zone))
    offset = F.make_interval(F.lit(0), month - 1, F.lit(0), day - 1, hour, minute, second)
    return F.when(found != "", start_of_year + offset)


def parse_utc_rolling(text: Column | str) -> Column:
    """Date-time text with a four-digit year and other fields of one or two digits, read as UTC, or null.

    Spaces and tabs before a number are skipped, text after the seconds is
    ignored unless it goes on with a digit, and values out of range carry
    over: 30 February is 1 or 2 March, month 13 the next January, day 0 the
    last day of the month before.
    """
    text = _c(text)
    year, month, day, hour, minute, second = (F.regexp_extract(text, _ROLLING_SHAPE, i).try_cast("int") for i in range(1, 7))
    first_of_month = F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1)
    days = F.unix_date(first_of_month).cast("long") + day - 1
    return F.when(text.rlike(_ROLLING_SHAPE), F.timestamp_seconds(days * 86400 + hour * 3600 + minute * 60 + second))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant."""
    return F.unix_millis(_c(ts))


def utc_date_text(ts: Column | str) -> Column:
    """The UTC calendar date of an instant as ``yyyy-MM-dd``."""
    days = F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_datetime_text(ts: Column | str) -> Column:
    """An instant as UTC ``yyyy-MM-dd HH:mm:ss``; fractions are dropped."""
    secs = F.unix_seconds(_c(ts))
    of_day = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        utc_date_text(ts),
        (of_day / 3600).cast("int"),
        ((of_day / 60) % 60).cast("int"),
        (of_day % 60).cast("int"),
    )


def second_floor_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant truncated to its second."""
    return F.floor(F.unix_millis(_c(ts)) / F.lit(MS_PER_SECOND)) * MS_PER_SECOND


def interval_millis(pre: Column | str, end: Column | str, zone: str = "UTC") -> Column:
    """Signed ``end - pre`` in milliseconds, from two ``yyyy-MM-dd HH:mm:ss`` texts."""
    return epoch_millis(parse_datetime_strict(end, zone)) - epoch_millis(parse_datetime_strict(pre, zone))


def format_duration(ms: Column | str) -> Column:
    """Milliseconds as day/hour/minute/second/millisecond text.

    Each part above zero is written followed by its unit, largest first and
    without separators; zero parts are left out, so a value at or below zero
    gives the empty string.  Null stays null.
    """
    ms = _c(ms)
    parts = [
        F.floor(ms / MS_PER_DAY),
        F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)),
        F.pmod(F.floor(ms / MS_PER_MINUTE), F.lit(60)),
        F.pmod(F.floor(ms / MS_PER_SECOND), F.lit(60)),
        F.pmod(ms, F.lit(MS_PER_SECOND)),
    ]
    pieces = [
        F.when(part > 0, F.concat(part.cast("string"), F.lit(unit)))
        for part, unit in zip(parts, DURATION_UNITS)
    ]
    return F.when(ms.isNull(), F.lit(None).cast("string")).when(
        ms <= 0, F.lit("")
    ).otherwise(F.concat_ws("", *pieces))

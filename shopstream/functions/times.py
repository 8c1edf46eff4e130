"""Time columns: epoch parsing, hour and day buckets, the month-ahead shift,
purchase-date parsing and month distances.

Epoch arithmetic is done on integers so results do not depend on the session
time zone; calendar dates derived from epoch values are UTC dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# First and last day of the supported date range.
FIRST_DATE = "0001-01-01"
LAST_DATE = "9999-12-31"

# A signed 64-bit integer written as an optional sign and ASCII digits only.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# year-month-day with a 4-digit year from 0001 and 1-2 digit month and day, optionally
# followed by a space or T and hh:mm[:ss]; white space around it is ignored.
_PURCHASE_TIME = r"^\s*((?!0000)[0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{2}):([0-5][0-9])(?::([0-5][0-9]))?)?\s*\z"


def is_epoch_text(text: Column) -> Column:
    """True when the text is an optional sign and digits fitting a signed long."""
    return text.rlike(_INTEGER_TEXT) & text.try_cast("long").isNotNull()


def require_epoch_text(text: Column, what: str = "activity time") -> Column:
    """Boolean column that is True for a valid epoch text and fails the job otherwise.

    Used inside a filter so the check runs even when no later step reads the time.
    """
    return F.when(is_epoch_text(text), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer {what}: '"), F.coalesce(text, F.lit("NULL")), F.lit("'")))
    )


def to_epoch_ms(text: Column, on_error: str = "fail") -> Column:
    """Epoch milliseconds from text. `on_error="fail"` raises on a bad value, `"null"` yields NULL."""
    if on_error == "fail":
        return F.when(require_epoch_text(text), text.cast("long"))
    if on_error == "null":
        return F.when(is_epoch_text(text), text.try_cast("long"))
    raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")


def hour_bucket(ms: Column) -> Column:
    """Cut epoch milliseconds to the hour, rounding toward zero (-1 ms lands in hour 0)."""
    return ms - (ms % F.lit(MS_PER_HOUR))


def in_date_range(date: Column) -> Column:
    """The date when it lies in 0001-01-01..9999-12-31, the range dates are kept in, else NULL."""
    return F.when(date.between(F.lit(FIRST_DATE).cast("date"), F.lit(LAST_DATE).cast("date")), date)


def epoch_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds (NULL outside the supported date range)."""
    rest = ms % F.lit(MS_PER_DAY)  # has the sign of ms, so that taking it off cannot overflow
    days = ((ms - rest) / F.lit(MS_PER_DAY)).cast("long") - F.when(rest < 0, 1).otherwise(0)
    return in_date_range(F.date_from_unix_date(days.try_cast("int")))


def shift_months(date: Column, months: int = 1) -> Column:
    """Move a date `months` ahead; a month's last day maps to the target month's last day,
    any other day keeps its number, clipped to the target month's length. A result
    past 9999-12-31 is NULL."""
    moved = F.add_months(date, months)
    return in_date_range(F.when(date == F.last_day(date), F.last_day(moved)).otherwise(moved))


def format_epoch(ms: Column) -> Column:
    """Epoch milliseconds as a `yyyy-MM-dd HH:mm:ss` string in the session time zone."""
    return F.from_unixtime(F.floor(ms / 1000))


def as_of_time(as_of: str | _dt.datetime | None = None) -> Column:
    """The instant recency is measured against: the query start, to the second, unless given.

    A string is read as `yyyy-MM-dd HH:mm:ss` in the session time zone.
    """
    if as_of is None:
        return F.date_trunc("second", F.current_timestamp())
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(as_of), "yyyy-MM-dd HH:mm:ss")


def parse_purchase_time(text: Column) -> Column:
    """Timestamp of a purchase date string, or NULL when it is not a valid
    year-month-day with an optional hh:mm[:ss] time of day."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _PURCHASE_TIME, i)

    matched = text.rlike(_PURCHASE_TIME)

    def num(i: int) -> Column:
        p = part(i)
        return F.when(p == "", F.lit(0)).otherwise(p.cast("int"))

    ts = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), num(4), num(5), num(6).cast("decimal(16,6)"))
    return F.when(matched, ts)


def months_since(ts: Column, as_of: Column) -> Column:
    """Fractional months from `ts` to `as_of`, rounded to 8 decimals; negative for
    future times. Whole months when both share the day of month or both are month ends."""
    return F.months_between(as_of, ts)

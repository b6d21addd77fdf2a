"""Date and period expressions.

Event times are zoned instants (Spark ``TIMESTAMP``).  Their calendar date is
always taken in UTC, computed from the epoch microseconds so the result does not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

GRAINS = ("day", "week", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; null stays null."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(d), "week")


def month_start(d: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(d), "month")


def period_start(d: Column | str, grain: str) -> Column:
    """Start of the day, Monday week or month holding a date."""
    if grain == "day":
        return _col(d)
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def month_index(d: Column | str) -> Column:
    """Months since year 0, so month gaps are a plain subtraction."""
    c = _col(d)
    return F.year(c).cast("long") * 12 + F.month(c).cast("long")


def periods_between(later: Column | str, earlier: Column | str, grain: str) -> Column:
    """Whole periods from ``earlier`` to ``later``, both period starts, as a long."""
    a, b = _col(later), _col(earlier)
    if grain == "day":
        return F.datediff(a, b).cast("long")
    if grain == "week":
        return (F.datediff(a, b) / 7).cast("long")
    if grain == "month":
        return month_index(a) - month_index(b)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def sunday_week_number(d: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    c = _col(d)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("long")


def monday_week_label(d: Column | str) -> Column:
    """``yyyy-WW`` with weeks starting on Monday; days before the first Monday are week 00."""
    c = _col(d)
    week = F.floor((F.dayofyear(c) + 6 - F.weekday(c)) / 7).cast("int")
    return F.format_string("%d-%02d", F.year(c), week)

"""Staging: the event fact, the user table and the calendar.

``stage_events`` is the single place that interprets raw rows: every metric
starts from its ``event_date`` and ``event_flag`` columns.  It is a projection
only, so it adds no shuffle and Catalyst prunes whatever a metric does not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import monday_week_label, sunday_week_number, utc_date
from cohortlens.functions.events import event_flag, is_primary

# Columns of the event fact, in order.
FACT_COLUMNS = (
    "user_id",
    "event_time",
    "event_date",
    "event_type",
    "event_flag",
    "transaction_category",
    "miles_amount",
    "platform",
    "utm_source",
    "country",
)

# Default calendar: 4,000 days from 2022-01-01 (through 2032-12-13).
CALENDAR_FIRST_DAY = dt.date(2022, 1, 1)
CALENDAR_DAYS = 4000
# Default first day of the day-level metric spines.
DEFAULT_START = dt.date(2025, 2, 27)
# Default cutoff of the retention and engagement metrics.
DEFAULT_CUTOFF = dt.date(2025, 6, 1)


def stage_events(raw: DataFrame) -> DataFrame:
    """The event fact: one row per raw row with ``event_date`` and ``event_flag`` added.

    No row is dropped and repeated rows stay repeated.  ``event_date`` is the UTC
    date of ``event_time``; ``event_flag`` classifies ``event_type`` exactly
    (case and blanks matter).  Load columns are not carried.
    """
    return raw.select(
        "user_id",
        "event_time",
        utc_date("event_time").alias("event_date"),
        "event_type",
        event_flag("event_type").alias("event_flag"),
        "transaction_category",
        "miles_amount",
        "platform",
        "utm_source",
        "country",
    )


def stage_users(raw: DataFrame) -> DataFrame:
    """Distinct ``(user_id, country)`` pairs; a member in two countries has two rows."""
    return raw.select("user_id", "country").distinct()


def calendar(spark: SparkSession, first: dt.date = CALENDAR_FIRST_DAY, days: int = CALENDAR_DAYS) -> DataFrame:
    """Date dimension of ``days`` consecutive dates from ``first``.

    ``week`` counts Sunday-started weeks of the year and ``year_week`` labels
    Monday-started weeks; both start at week 0 before the year's first such day.
    """
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    base = spark.range(0, days, numPartitions=1).select(d.alias("calendar_date"))
    c = F.col("calendar_date")
    return base.select(
        c,
        F.year(c).cast("long").alias("year"),
        F.month(c).cast("long").alias("month"),
        F.date_format(c, "yyyy-MM").alias("year_month"),
        sunday_week_number(c).alias("week"),
        monday_week_label(c).alias("year_week"),
        F.dayofweek(c).cast("long").alias("day_of_week"),
        F.dayofweek(c).isin(1, 7).alias("is_weekend"),
    )


def date_spine(spark: SparkSession, first: dt.date | Column, last: dt.date | Column, name: str = "calendar_date") -> DataFrame:
    """One row per date from ``first`` through ``last``, both included (empty when last < first)."""
    lo = first if isinstance(first, Column) else F.lit(first)
    hi = last if isinstance(last, Column) else F.lit(last)
    one = spark.range(1).select(lo.alias("lo"), hi.alias("hi"))
    return one.where(F.col("lo") <= F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias(name))


def calendar_end(first: dt.date = CALENDAR_FIRST_DAY, days: int = CALENDAR_DAYS) -> dt.date:
    """Last date of the default calendar."""
    return first + dt.timedelta(days=days - 1)


def valid_activity(fact: DataFrame) -> DataFrame:
    """Rows that can count as a member's activity: non-null member and time."""
    return fact.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())


def user_days(fact: DataFrame, primary_only: bool = False) -> DataFrame:
    """Distinct ``(user_id, event_date)`` with ``has_primary``, over rows with a member and a time.

    This is the reduction nearly every metric starts from.  The distinct runs as
    a partial aggregation before its shuffle, so a member holding a large share
    of all rows is collapsed to at most one row per day and task before any
    exchange.
    """
    rows = valid_activity(fact)
    if primary_only:
        rows = rows.where(is_primary("event_type"))
    return rows.groupBy("user_id", "event_date").agg(F.max(is_primary("event_type")).alias("has_primary"))

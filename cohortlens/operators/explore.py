"""Member-level exploration: summaries, profiles, active dates, gaps and as-of lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.operators.staging import DEFAULT_START, calendar_end
from cohortlens.tuning import partitions_for

# Event rows whose members one task looks up for every day; each member makes a row per day.
LOOKUP_ROWS_PER_TASK = 250_000


def user_event_summary(fact: DataFrame) -> DataFrame:
    """Per member and event type: rows, miles, distinct categories, first and last event time."""
    return fact.groupBy("user_id", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("miles_amount").cast("double").alias("total_miles"),
        F.count_distinct("transaction_category").alias("dist_tran_category_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def user_profile(fact: DataFrame) -> DataFrame:
    """Per member: cohort date and the smallest non-null source, platform and country.

    These are representative values, not first-touch ones; they may come from
    different rows.  Rows are first reduced by a hash aggregation to distinct
    value combinations per member, so the string minimum (a sort aggregation
    in Spark) runs on those few combinations, not on raw rows.
    """
    combos = fact.groupBy("user_id", "utm_source", "platform", "country").agg(F.min("event_time").alias("t"))
    return combos.groupBy("user_id").agg(
        utc_date(F.min("t")).alias("cohort_date"),
        F.min("utm_source").alias("utm_source"),
        F.min("platform").alias("platform"),
        F.min("country").alias("country"),
    )


def user_active_dates(fact: DataFrame, user_id: str) -> DataFrame:
    """One member's distinct active dates in ascending order (a null time gives a null date first)."""
    rows = fact.where(F.col("user_id") == F.lit(user_id)).select("user_id", "event_date").distinct()
    return rows.orderBy(F.col("event_date").asc_nulls_first())


def _distinct_days(fact: DataFrame) -> DataFrame:
    """Distinct ``(user_id, event_date)`` with a time; a null member is a member of its own."""
    return fact.where(F.col("event_time").isNotNull()).select("user_id", "event_date").distinct()


def inactivity_gaps(fact: DataFrame, min_days: int = 7) -> DataFrame:
    """Returns of a member after ``min_days`` or more days since their previous active date."""
    days = _distinct_days(fact)
    prev = F.lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    gaps = days.select("user_id", "event_date", prev.alias("prev_event_date"))
    gaps = gaps.withColumn("diff", F.datediff("event_date", "prev_event_date").cast("long"))
    return gaps.where(F.col("diff") >= min_days)


def event_timeline(fact: DataFrame) -> DataFrame:
    """Every event as ``user_id, event_date, event_type`` in member and date order (nulls first).

    Each task sorts one range of members and dates, and ranges follow each other in order.
    """
    order = [F.col("user_id").asc_nulls_first(), F.col("event_date").asc_nulls_first()]
    rows = fact.select("user_id", "event_date", "event_type")
    return rows.repartitionByRange(partitions_for(fact), *order).sortWithinPartitions(*order)


def last_active_asof(
    fact: DataFrame, spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date | None = None
) -> DataFrame:
    """For each spine date ``d`` and member, the latest active date strictly before ``d - 1``.

    An as-of lookup without an inequality join: a member's active date ``a``
    with next active date ``n`` is the answer for every ``d`` in
    ``[a + 2, n + 1]`` (or up to the spine's end when there is no ``n``).  Each
    active date expands to its clipped range with ``sequence``, so the work is
    linear in the output, which holds one row per member and spine day.  Members are dealt
    to tasks by the size of ``fact``: their few active days would fit a handful of tasks,
    which would then make all rows of the output.
    """
    end = end or calendar_end()
    days = _distinct_days(fact).repartition(partitions_for(fact, LOOKUP_ROWS_PER_TASK), "user_id")
    nxt = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    lo = F.greatest(F.date_add("event_date", 2), F.lit(start))
    hi = F.least(F.coalesce(F.date_add(nxt, 1), F.lit(end)), F.lit(end))
    ranges = days.select("user_id", F.col("event_date").alias("last_active_date"), lo.alias("lo"), hi.alias("hi"))
    ranges = ranges.where(F.col("lo") <= F.col("hi"))
    return ranges.select(
        F.explode(F.sequence("lo", "hi")).alias("calendar_date"), "user_id", "last_active_date"
    )

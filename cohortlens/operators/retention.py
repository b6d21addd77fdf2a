"""Cohorts, first touch and retention curves.

A member's cohort date is the UTC date of their first event of any type.  A
member is retained at day N when active on exactly ``cohort_date + N``.  Curves
count distinct member-days per offset: the member-day reduction runs before the
shuffle, and the per-member tables are joined on ``user_id`` only after every
side is down to one row per member or member-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import periods_between, utc_date
from cohortlens.operators.activity import user_periods
from cohortlens.operators.members import TOUCH_COLUMNS, member_days, size_from_day_zero
from cohortlens.operators.staging import DEFAULT_CUTOFF, valid_activity

SEGMENTS = tuple(src for src, _ in TOUCH_COLUMNS)


def user_cohorts(fact: DataFrame) -> DataFrame:
    """``user_id, cohort_date``: each member's earliest event date, any event type."""
    return valid_activity(fact).groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))


def _earliest(value: str) -> Column:
    """Smallest non-null ``value`` among a member's rows at their earliest event time."""
    ordered = F.struct(F.col("event_time"), F.col(value).isNull(), F.col(value))
    return F.min(ordered)[value]


def first_touch(fact: DataFrame) -> DataFrame:
    """Cohort date and the country, platform and source of each member's first event.

    Among rows sharing the earliest ``event_time``, each attribute is its
    smallest non-null value (null when all are null), so the three values may
    come from different rows.  Rows are first reduced with a hash aggregation
    to each member's distinct attribute combinations and their earliest time;
    the string minimum (a sort aggregation in Spark) then runs only on those
    few combinations per member, never on raw rows.
    """
    combos = valid_activity(fact).groupBy("user_id", *SEGMENTS).agg(F.min("event_time").alias("event_time"))
    return combos.groupBy("user_id").agg(
        utc_date(F.min("event_time")).alias("cohort_date"),
        *[_earliest(src).alias(dst) for src, dst in TOUCH_COLUMNS],
    )


def _rates(df: DataFrame, churn: bool = True) -> DataFrame:
    rate = F.col("retained_users") / F.col("cohort_size")
    df = df.withColumn("retention_rate", rate.cast("double"))
    if churn:
        df = df.withColumn("churn_rate", (F.lit(1.0) - F.col("retention_rate")))
    return df


def retention_overall(fact: DataFrame) -> DataFrame:
    """Day-N retention and churn over all members; no cutoff.

    ``cohort_size`` is every member, including those too recent to reach day N,
    so late offsets understate retention; only offsets with a retained member
    have rows.  One scan: member-days counted per offset, the size read off
    offset 0 of the same small result.
    """
    return overall_rates(member_days(fact).groupBy("days_since_cohort").agg(F.count(F.lit(1)).alias("retained_users")))


def overall_rates(counts: DataFrame) -> DataFrame:
    """Finish ``retained_users`` per ``days_since_cohort`` as :func:`retention_overall` returns them."""
    counts = counts.withColumn("_z", F.when(F.col("days_since_cohort") == 0, F.col("retained_users")).otherwise(0))
    out = size_from_day_zero(counts, [], "_z")
    return _rates(out).select(
        "days_since_cohort", "retained_users", "cohort_size", "retention_rate", "churn_rate"
    )


def retention_by_segment(
    fact: DataFrame,
    segment: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    eligible_only: bool = False,
) -> DataFrame:
    """Day-N retention by first-touch ``segment`` (``country``, ``platform`` or ``utm_source``).

    Members whose first-touch value is null are left out.  Only members with a
    cohort date before ``cutoff`` count as retained (their later activity
    counts too).  By default ``cohort_size`` counts every member of the segment,
    late joiners included, so day 0 can be below 1; ``eligible_only=True``
    counts only members who joined before the cutoff.  One scan of the events.
    """
    touch = dict(TOUCH_COLUMNS)[segment]
    days = member_days(fact, touch=True).where(F.col(touch).isNotNull())
    early = F.col("cohort_date") < F.lit(cutoff)
    day_zero = F.col("days_since_cohort") == 0
    counts = days.groupBy("days_since_cohort", F.col(touch).alias(segment)).agg(
        F.count_if(early).alias("retained_users"),
        F.count_if(day_zero & early if eligible_only else day_zero).alias("_z"),
    )
    return segment_rates(counts, segment)


def segment_rates(counts: DataFrame, segment: str) -> DataFrame:
    """Finish ``retained_users`` and members at day 0 (``_z``) as :func:`retention_by_segment` returns them."""
    out = size_from_day_zero(counts, [segment], "_z").where(F.col("retained_users") > 0)
    return _rates(out).select(
        "days_since_cohort", segment, "retained_users", "cohort_size", "retention_rate", "churn_rate"
    )


def retention_eligible(fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """First-touch curves for country, platform and source, counting only pre-cutoff members.

    Each member-day of a pre-cutoff member is fanned out to its three
    ``(segment_column, segment_value)`` pairs before one count.
    """
    days = member_days(fact, touch=True).where(F.col("cohort_date") < F.lit(cutoff))
    pairs = F.explode(
        F.array(*[F.struct(F.lit(src).alias("segment_column"), F.col(dst).alias("segment_value")) for src, dst in TOUCH_COLUMNS])
    )
    fanned = days.select("days_since_cohort", pairs.alias("s")).select("days_since_cohort", "s.*")
    keys = ["segment_column", "segment_value"]
    counts = fanned.where(F.col("segment_value").isNotNull()).groupBy(*keys, "days_since_cohort").agg(
        F.count(F.lit(1)).alias("retained_users"), F.count_if(F.col("days_since_cohort") == 0).alias("_z")
    )
    out = size_from_day_zero(counts, keys, "_z")
    return _rates(out).select(*keys, "days_since_cohort", "retained_users", "cohort_size", "retention_rate", "churn_rate")


def retention_segment_cube(fact: DataFrame) -> DataFrame:
    """Day-N retention for every subset of first-touch country, platform and source.

    Member-days are first counted per full ``(country, platform, utm_source,
    offset)`` combination; the eight grouping sets then roll those counts up,
    so the ``Expand`` multiplies only the pre-aggregated rows.  ``by_*`` flags
    tell a subtotal apart from a real null value; each group's size is its
    offset-0 count.
    """
    dims = list(SEGMENTS)
    days = member_days(fact, touch=True).select(
        *[F.col(dst).alias(src) for src, dst in TOUCH_COLUMNS], "days_since_cohort"
    )
    fine = days.groupBy(*dims, "days_since_cohort").agg(F.count(F.lit(1)).alias("n"))
    sets = [[d for d, keep in zip(dims, mask) if keep] + ["days_since_cohort"] for mask in _masks(len(dims))]
    flags = [(F.grouping(d) == 0).alias(f"by_{d}") for d in dims]
    rolled = fine.groupingSets(sets, *dims, "days_since_cohort").agg(F.sum("n").cast("long").alias("retained_users"), *flags)
    rolled = rolled.withColumn("_z", F.when(F.col("days_since_cohort") == 0, F.col("retained_users")).otherwise(0))
    out = size_from_day_zero(rolled, [f"by_{d}" for d in dims] + dims, "_z")
    return _rates(out, churn=False).select(
        *[f"by_{d}" for d in dims], *dims, "days_since_cohort", "retained_users", "cohort_size", "retention_rate"
    )


def _masks(n: int) -> list[tuple[bool, ...]]:
    return [tuple(bool(i >> (n - 1 - j) & 1) for j in range(n)) for i in range(2**n)]


def cohort_retention(fact: DataFrame, grain: str) -> DataFrame:
    """Cohort triangle by Monday week or month: share of each cohort active in each later period.

    Every member is active in their own cohort period, so the cohort size is
    the offset-0 count of the same small result.
    """
    names = {"week": ("cohort_week", "weeks_since_cohort"), "month": ("cohort_month", "months_since_cohort")}
    cohort_col, since_col = names[grain]
    periods = user_periods(fact, grain).select("user_id", "period")
    first = F.min("period").over(Window.partitionBy("user_id"))
    offsets = periods.select(
        first.alias(cohort_col), periods_between(F.col("period"), first, grain).alias(since_col)
    )
    counts = offsets.groupBy(cohort_col, since_col).agg(F.count(F.lit(1)).alias("retained_users"))
    counts = counts.withColumn("_z", F.when(F.col(since_col) == 0, F.col("retained_users")).otherwise(0))
    out = size_from_day_zero(counts, [cohort_col], "_z")
    return _rates(out, churn=False).select(cohort_col, since_col, "retained_users", "cohort_size", "retention_rate")

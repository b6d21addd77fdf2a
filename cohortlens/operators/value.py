"""First-week value: earnings in a member's first days, value bands and band retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start
from cohortlens.functions.events import PRIMARY_EVENT_TYPES, earnings_bucket
from cohortlens.operators.members import member_days, size_from_day_zero, with_first_week_earnings
from cohortlens.operators.staging import DEFAULT_CUTOFF, valid_activity


def first_week_earnings(fact: DataFrame, days: int = 7) -> DataFrame:
    """Miles earned on ``first <= event_date < first + days``, ``first`` being the cohort date.

    Built from member-days (earn sums per member and day, reduced before the
    shuffle) and a window per member, so no event row is joined back to its
    member.  Null amounts are skipped; the sum is null when all are null.
    Members without an earn row in the window have no row.
    """
    md = with_first_week_earnings(member_days(fact, earnings=True), days)
    return md.where("has_first_week_earn").groupBy("user_id").agg(
        F.max("first_week_earnings").alias("first_week_earnings")
    )


def earnings_buckets(earnings: DataFrame) -> DataFrame:
    """Add ``earnings_bucket``: the value band of ``first_week_earnings`` (null sums go to ``4000+``)."""
    return earnings.select("user_id", "first_week_earnings", earnings_bucket("first_week_earnings").alias("earnings_bucket"))


def triangle_retention(fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, days: int = 7) -> DataFrame:
    """Day-N retention per first-week earnings band, counting activity dated before ``cutoff``.

    ``cohort_size`` counts every member of the band with no cutoff (the
    offset-0 count), so members who joined after the cutoff count only there.
    One scan: member-days carry their member's band through a window.
    """
    md = with_first_week_earnings(member_days(fact, earnings=True), days).where("has_first_week_earn")
    md = md.withColumn("earnings_bucket", earnings_bucket("first_week_earnings"))
    counts = md.groupBy("earnings_bucket", F.col("days_since_cohort").alias("days_since_first_event")).agg(
        F.count_if(F.col("event_date") < F.lit(cutoff)).alias("retained_users"),
        F.count_if(F.col("days_since_cohort") == 0).alias("_z"),
    )
    return band_rates(counts)


def band_rates(counts: DataFrame) -> DataFrame:
    """Finish ``retained_users`` and members at day 0 (``_z``) as :func:`triangle_retention` returns them."""
    out = size_from_day_zero(counts, ["earnings_bucket"], "_z").where(F.col("retained_users") > 0)
    return out.select(
        "earnings_bucket",
        "days_since_first_event",
        "retained_users",
        "cohort_size",
        (F.col("retained_users") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def cohort_ltv_curve(fact: DataFrame) -> DataFrame:
    """Cumulative miles earned per member of each cohort month, by days since cohort date.

    For each cohort month (the month of members' cohort dates) and each day
    offset on which any of its members was active: ``earned_miles`` on that
    offset (``miles_earned`` amounts, nulls skipped, 0 when none),
    ``cumulative_miles`` up to it, the cohort's size and
    ``miles_per_member = cumulative_miles / cohort_size``.  Offsets where no
    member was active add nothing, so the curve is exact at every listed
    offset.  One scan: member-days, then small windows over the per-offset
    rows.
    """
    md = member_days(fact, earnings=True)
    counts = md.groupBy(
        month_start("cohort_date").alias("cohort_month"), "days_since_cohort"
    ).agg(
        F.coalesce(F.sum("earned_miles"), F.lit(0.0)).cast("double").alias("earned_miles"),
        F.count_if(F.col("days_since_cohort") == 0).alias("_z"),
    )
    counts = size_from_day_zero(counts, ["cohort_month"], "_z")
    running = Window.partitionBy("cohort_month").orderBy("days_since_cohort").rowsBetween(Window.unboundedPreceding, 0)
    out = counts.withColumn("cumulative_miles", F.sum("earned_miles").over(running))
    return out.select(
        "cohort_month",
        "days_since_cohort",
        "earned_miles",
        "cumulative_miles",
        "cohort_size",
        (F.col("cumulative_miles") / F.col("cohort_size")).alias("miles_per_member"),
    )


def outstanding_miles(fact: DataFrame) -> DataFrame:
    """Miles of each earning month that members still hold when the oldest are spent first.

    Only earns and redeems with a positive amount count.  A member's redeemed total is
    taken from their earning months in order until it is used up; redeeming more than was
    earned leaves nothing.  Rows are reduced to one per member and month before the
    running sum.
    """
    rows = valid_activity(fact).where(F.col("event_type").isin(*PRIMARY_EVENT_TYPES) & (F.col("miles_amount") > 0))
    amount = lambda kind: F.sum(F.when(F.col("event_type") == kind, F.col("miles_amount")))
    months = rows.groupBy("user_id", month_start("event_date").alias("earned_month")).agg(
        amount("miles_earned").alias("earned"), amount("miles_redeemed").alias("redeemed")
    )
    member = Window.partitionBy("user_id")
    upto = F.sum("earned").over(member.orderBy("earned_month").rowsBetween(Window.unboundedPreceding, 0))
    left = upto - F.coalesce(F.sum("redeemed").over(member), F.lit(0.0))
    held = months.withColumn("held", F.greatest(F.lit(0.0), F.least("earned", left))).where("earned IS NOT NULL")
    return held.groupBy("earned_month").agg(
        F.count("*").alias("members"), F.sum("earned").alias("earned_miles"), F.sum("held").alias("outstanding_miles")
    )

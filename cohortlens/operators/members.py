"""Member-day tables: the one reduction retention, value and growth metrics share.

Raw rows are aggregated once to one row per member and active day (a partial,
map-side aggregation, so a member holding a large share of all rows shrinks to
at most one row per day and task before the shuffle).  Per-member facts (cohort
date, first-touch values, first-week earnings) are then added with windows
partitioned by member over those member-days, whose size per member is bounded
by the number of days, so no metric joins raw events back to members or scans
the raw table twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.events import is_primary
from cohortlens.operators.staging import valid_activity

# First-touch attributes, as (source column, first-touch column).
TOUCH_COLUMNS = (("country", "first_country"), ("platform", "first_platform"), ("utm_source", "first_utm_source"))



def by_member() -> Window:
    """Window over one member's rows (built per call: window specs need a running session)."""
    return Window.partitionBy("user_id")


def _earliest(value: str) -> Column:
    """Ordering struct: earliest time first, then non-null values, then the smallest value."""
    return F.struct(F.col("event_time").alias("t"), F.col(value).isNull().alias("n"), F.col(value).alias("v"))


def member_days(fact: DataFrame, touch: bool = False, earnings: bool = False) -> DataFrame:
    """One row per member and active day with ``cohort_date`` and ``days_since_cohort``.

    Rows without a member or a time are left out.  With ``touch``, each row also
    carries the member's first-touch ``first_country``, ``first_platform`` and
    ``first_utm_source`` (among rows at the earliest event time, the smallest
    non-null value).  With ``earnings``, each row carries the day's
    ``earned_miles`` and ``earn_rows`` (``miles_earned`` rows; the sum is null
    when all their amounts are null).
    """
    rows = valid_activity(fact)
    aggs = [F.max(is_primary("event_type")).alias("has_primary")]
    if touch:
        # Hash-reduce to distinct attribute combinations per member-day first, so
        # the struct minimum (a sort aggregation) never runs on raw rows.
        touch_cols = [src for src, _ in TOUCH_COLUMNS]
        rows = rows.groupBy("user_id", "event_date", *touch_cols).agg(
            F.min("event_time").alias("event_time"), F.max(is_primary("event_type")).alias("has_primary")
        )
        aggs = [F.max("has_primary").alias("has_primary")]
        aggs += [F.min(_earliest(src)).alias(f"_{src}") for src in touch_cols]
    if earnings:
        if touch:
            raise ValueError("member_days takes touch or earnings, not both")
        earned = F.col("event_type") == "miles_earned"
        aggs += [
            F.sum(F.when(earned, F.col("miles_amount"))).alias("earned_miles"),
            F.count_if(earned).alias("earn_rows"),
        ]
    days = rows.groupBy("user_id", "event_date").agg(*aggs)
    cohort = F.min("event_date").over(by_member())
    cols = [F.col("*"), cohort.alias("cohort_date")]
    if touch:
        cols += [F.min(f"_{src}").over(by_member())["v"].alias(dst) for src, dst in TOUCH_COLUMNS]
    out = days.select(*cols).withColumn("days_since_cohort", F.datediff("event_date", "cohort_date").cast("long"))
    if touch:
        out = out.drop(*[f"_{src}" for src, _ in TOUCH_COLUMNS])
    return out


def with_first_week_earnings(days: DataFrame, first_days: int = 7) -> DataFrame:
    """Add ``first_week_earnings`` and ``has_first_week_earn`` to ``member_days(..., earnings=True)`` rows.

    The sum runs over the member's days ``cohort_date <= day < cohort_date +
    first_days`` that hold ``miles_earned`` rows; it is null when all their
    amounts are null.  ``has_first_week_earn`` is false for members without
    such a row (they have no first-week earnings at all).
    """
    in_week = (F.col("days_since_cohort") < first_days) & (F.col("earn_rows") > 0)
    return days.withColumn(
        "first_week_earnings", F.sum(F.when(in_week, F.col("earned_miles"))).over(by_member()).cast("double")
    ).withColumn("has_first_week_earn", F.max(in_week).over(by_member()))


def size_from_day_zero(counts: DataFrame, group: list[str], at_zero: str, name: str = "cohort_size") -> DataFrame:
    """Add ``name``: the sum of ``at_zero`` over each group's rows of a small per-offset table.

    Every member is active on their cohort date, so members counted at offset
    0 are the whole cohort; the window runs over the already-aggregated
    per-offset rows, never over events.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return counts.withColumn(name, F.sum(at_zero).over(w).cast("long"))

"""Growth accounting: new, retained, resurrected and churned members.

Only primary actions (earns and redeems) count.  Each member-period row gets a
status from the member's previous active period (a ``lag`` over distinct
member-periods, so at most one row per member and period reaches the window);
the per-period counts are then small, one row per period, and the churn
``lag`` over them runs in a single ordered partition bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start, periods_between
from cohortlens.operators.activity import user_periods
from cohortlens.operators.members import member_days
from cohortlens.operators.staging import DEFAULT_START, calendar_end, date_spine, user_days

# Output column names per grain: (period, active members).
GROWTH_COLUMNS = {
    "day": ("calendar_date", "current_dau"),
    "week": ("current_week", "weekly_active_users"),
    "month": ("current_month", "monthly_active_users"),
}
_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}


def user_status(fact: DataFrame, grain: str) -> DataFrame:
    """Label each member's active periods ``new``, ``retained`` or ``resurrected``.

    A period is active when the member has a primary action in it.  ``new`` has
    no earlier active period, ``retained`` follows one directly, and
    ``resurrected`` follows a gap of two or more periods.
    """
    period = GROWTH_COLUMNS[grain][0]
    periods = user_periods(fact, grain, primary_only=True).select("user_id", "period")
    prev = F.lag("period").over(Window.partitionBy("user_id").orderBy("period"))
    gap = periods_between(F.col("period"), prev, grain)
    status = (
        F.when(prev.isNull(), F.lit("new")).when(gap == 1, F.lit("retained")).otherwise(F.lit("resurrected"))
    )
    return periods.select(F.col("period").alias(period), "user_id", status.alias("user_status"))


def status_counts(statuses: DataFrame, period: str) -> DataFrame:
    """Per period: ``new_users, retained_users, resurrected_users`` and their sum ``active``."""
    return statuses.groupBy(period).agg(
        F.count_if(F.col("user_status") == "new").alias("new_users"),
        F.count_if(F.col("user_status") == "retained").alias("retained_users"),
        F.count_if(F.col("user_status") == "resurrected").alias("resurrected_users"),
        F.count(F.lit(1)).alias("active"),
    )


def growth_accounting(fact: DataFrame, grain: str, dense: bool = False) -> DataFrame:
    """Status counts per period with churn and the quick ratio.

    ``churned_users`` is the previous row's active count minus this row's
    retained count (null on the first row); ``quick_ratio`` is
    ``(new + resurrected) / churned``, null when churned is 0 or null.  By
    default only periods with activity have rows, so churn after an empty
    period is booked on the next active one.  ``dense=True`` fills every period
    between the first and last active one with zeros, booking churn right after
    activity stops.
    """
    period = GROWTH_COLUMNS[grain][0]
    counts = status_counts(user_status(fact, grain), period)
    return churn_and_ratio(counts, grain, dense)


def churn_and_ratio(counts: DataFrame, grain: str, dense: bool = False) -> DataFrame:
    """Finish per-period status counts (from :func:`status_counts`) with churn and quick ratio."""
    period, active = GROWTH_COLUMNS[grain]
    if dense:
        counts = _fill_gaps(counts, period, grain)
    prev_active = F.lag("active").over(Window.orderBy(period))
    churned = prev_active - F.col("retained_users")
    ratio = F.when(
        churned != 0, (F.col("new_users") + F.col("resurrected_users")).cast("double") / churned
    )
    return counts.select(
        period,
        F.col("new_users").cast("long").alias("new_users"),
        F.col("retained_users").cast("long").alias("retained_users"),
        F.col("resurrected_users").cast("long").alias("resurrected_users"),
        F.col("active").cast("long").alias(active),
        churned.cast("long").alias("churned_users"),
        ratio.alias("quick_ratio"),
    )


def _fill_gaps(counts: DataFrame, period: str, grain: str) -> DataFrame:
    """Add zero rows for every period between consecutive active ones.

    Each active period emits itself plus the empty periods up to the next
    active one (a ``lead`` over the per-period counts, one row per period), so
    the fill reads the counts once instead of joining them to a spine.
    """
    cols = ["new_users", "retained_users", "resurrected_users", "active"]
    nxt = F.lead(period).over(Window.orderBy(period))
    step = F.expr(_STEP[grain])
    first_gap = F.col(period) + step
    last_gap = F.col("_next") - step
    gaps = F.when(F.col("_next").isNotNull() & (first_gap <= last_gap), F.sequence(first_gap, last_gap, step)).otherwise(
        F.array().cast("array<date>")
    )
    zero = F.lit(0).cast("long")
    rows = F.concat(
        F.array(F.struct(F.col(period).alias(period), *[F.col(c).cast("long").alias(c) for c in cols])),
        F.transform(gaps, lambda d: F.struct(d.alias(period), *[zero.alias(c) for c in cols])),
    )
    return counts.withColumn("_next", nxt).select(F.explode(rows).alias("r")).select("r.*")


def calendar_growth(
    fact: DataFrame, spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date | None = None
) -> DataFrame:
    """Zero-filled daily counts with the overlapping ad-hoc status definitions.

    Any event type counts.  For a member active on ``d`` whose first active date
    is ``f``: ``new`` when ``f >= d - 1`` (so a member is new on their first two
    days), ``resurrected`` when ``f < d - 1``, and ``retained`` when also active
    on ``d - 1`` (a subset of resurrected).  ``churned_users`` is always 0.
    These are not a partition of the active members; :func:`growth_accounting`
    is the disjoint version.
    """
    days = user_days(fact).select("user_id", "event_date")
    by_user = Window.partitionBy("user_id")
    first = F.min("event_date").over(by_user)
    prev = F.lag("event_date").over(by_user.orderBy("event_date"))
    yesterday = F.date_sub(F.col("event_date"), 1)
    labelled = days.select(
        "event_date",
        (first >= yesterday).alias("is_new"),
        (first < yesterday).alias("is_old"),
        ((first < yesterday) & (prev == yesterday)).alias("was_active"),
    )
    counts = labelled.groupBy("event_date").agg(
        F.count_if("is_new").alias("new_users"),
        F.count_if("was_active").alias("retained_users"),
        F.count_if("is_old").alias("resurrected_users"),
    )
    spine = date_spine(spark, start, end or calendar_end())
    joined = spine.join(counts, spine["calendar_date"] == counts["event_date"], "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "calendar_date",
        F.coalesce(F.col("new_users").cast("long"), zero).alias("new_users"),
        F.coalesce(F.col("retained_users").cast("long"), zero).alias("retained_users"),
        F.coalesce(F.col("resurrected_users").cast("long"), zero).alias("resurrected_users"),
        zero.alias("churned_users"),
    )


def reactivation_sources(fact: DataFrame) -> DataFrame:
    """Resurrected members per month by the source and platform of their first event.

    Resurrected as in :func:`user_status` by month.  First-touch values look at events of
    every type.  Both come from the same member-days, so the log is read once.
    """
    touch = ["first_utm_source", "first_platform"]
    months = (
        member_days(fact, touch=True).where("has_primary")
        .groupBy("user_id", month_start("event_date").alias("current_month"), *touch).agg(F.lit(1).alias("_one"))
    )
    prev = F.lag("current_month").over(Window.partitionBy("user_id").orderBy("current_month"))
    gaps = months.withColumn("gap", periods_between(F.col("current_month"), prev, "month"))
    return gaps.where("gap > 1").groupBy("current_month", *touch).agg(F.count("*").alias("resurrected_users"))

"""Active members: DAU/WAU/MAU, trailing-window actives and DAU anomalies.

Counts are exact distinct members.  Each metric first reduces the events to one
row per member and period (a partial aggregation before the shuffle), then
counts rows per period, so no distinct-count ``Expand`` multiplies the input
and a heavy member costs no more than a light one after the first stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import period_start
from cohortlens.functions.events import PRIMARY_EVENT_TYPES, is_primary
from cohortlens.operators.staging import DEFAULT_START, calendar_end, date_spine, user_days

# Output column names per grain: (period, all members, core members).
ACTIVE_COLUMNS = {
    "day": ("calendar_date", "DAU", "core_DAU"),
    "week": ("week_start", "WAU", "core_WAU"),
    "month": ("month_start", "MAU", "core_MAU"),
}


def user_periods(fact: DataFrame, grain: str, primary_only: bool = False, keep_null_users: bool = False) -> DataFrame:
    """Distinct ``(user_id, period)`` with ``has_primary``, over rows with a time.

    Rows without a member are dropped unless ``keep_null_users`` is set, in which
    case they form one ``null`` member per period (so a period holding only such
    rows still exists; counts use ``count(user_id)`` and skip it).
    """
    rows = fact.where(F.col("event_time").isNotNull())
    if not keep_null_users:
        rows = rows.where(F.col("user_id").isNotNull())
    if primary_only:
        rows = rows.where(F.col("event_type").isin(*PRIMARY_EVENT_TYPES))
    return rows.groupBy("user_id", period_start("event_date", grain).alias("period")).agg(
        F.max(is_primary("event_type")).alias("has_primary")
    )


def active_counts(fact: DataFrame, grain: str) -> DataFrame:
    """Per period with events: ``period, active, core`` (distinct non-null members, exact)."""
    return user_periods(fact, grain, keep_null_users=True).groupBy("period").agg(
        F.count("user_id").alias("active"),
        F.count_if(F.col("has_primary") & F.col("user_id").isNotNull()).alias("core"),
    )


def active_users(
    fact: DataFrame,
    grain: str,
    spine: DataFrame | None = None,
) -> DataFrame:
    """Active and core-active members per day, Monday week or month.

    ``core`` members have a primary action (an earn or a redeem) in the period.
    Without ``spine`` there is one row per period that has events.  With a
    ``spine`` (one date column), there is one row per spine date, zero-filled,
    and periods outside it are dropped.
    """
    return named_counts(active_counts(fact, grain), grain, spine)


def named_counts(counts: DataFrame, grain: str, spine: DataFrame | None = None) -> DataFrame:
    """Finish ``period, active, core`` counts as :func:`active_users` returns them."""
    period, all_col, core_col = ACTIVE_COLUMNS[grain]
    if spine is None:
        return counts.select(
            F.col("period").alias(period), F.col("active").alias(all_col), F.col("core").alias(core_col)
        )
    key = spine.columns[0]
    joined = spine.join(counts, spine[key] == counts["period"], "left")
    return joined.select(
        spine[key].alias(period),
        F.coalesce("active", F.lit(0)).cast("long").alias(all_col),
        F.coalesce("core", F.lit(0)).cast("long").alias(core_col),
    )


def dau(fact: DataFrame, spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date | None = None) -> DataFrame:
    """Zero-filled daily active and core members for every date from ``start`` through ``end``."""
    spine = date_spine(spark, start, end or calendar_end())
    return active_users(fact, "day", spine)


def rolling_active_users(
    fact: DataFrame,
    spark: SparkSession,
    start: dt.date = DEFAULT_START,
    end: dt.date | None = None,
    windows: tuple[int, ...] = (1, 7, 28),
) -> DataFrame:
    """Distinct members active over trailing windows ending on each spine date, with stickiness.

    Stickiness is ``active_1d / active_<longest>d``.
    """
    out = trailing_counts(user_days(fact), spark, F.lit(start), F.lit(end or calendar_end()), windows)
    return out.withColumn("stickiness", F.try_divide(F.col("active_1d").cast("double"), F.col(f"active_{max(windows)}d")))


def trailing_counts(days: DataFrame, spark: SparkSession, start: Column, end: Column, windows: tuple[int, ...]) -> DataFrame:
    """``active_<w>d`` for every date from ``start`` to ``end``, from distinct ``(user_id, event_date)`` rows.

    A member with consecutive active days ``a < n`` is in a ``w``-day window
    ending on ``d`` for ``d`` in ``[a, min(n - 1, a + w - 1)]``; these ranges
    never overlap for one member, so each range adds +1 at its first date and
    -1 after its last, and a running sum over the (small) spine gives exact
    distinct counts without exploding member-days.
    """
    days = days.select("user_id", "event_date")
    nxt = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    days = days.withColumn("next_date", nxt)
    edges = []
    for w in windows:
        last = F.date_add("event_date", w - 1)
        last = F.when(F.col("next_date").isNull(), last).otherwise(F.least(last, F.date_sub("next_date", 1)))
        lo = F.greatest(F.col("event_date"), start)
        hi = F.least(last, end)
        step = F.when(lo <= hi, F.lit(1)).otherwise(F.lit(0))
        edges.append(F.struct(F.lit(w).alias("w"), lo.alias("d"), step.alias("v")))
        edges.append(F.struct(F.lit(w).alias("w"), F.date_add(hi, 1).alias("d"), (-step).alias("v")))
    deltas = days.select(F.explode(F.array(*edges)).alias("e")).select("e.*").where(F.col("v") != 0)
    per_day = deltas.groupBy("d").agg(
        *[F.sum(F.when(F.col("w") == w, F.col("v")).otherwise(0)).alias(str(w)) for w in windows]
    )
    spine = date_spine(spark, start, end)
    joined = spine.join(per_day, spine["calendar_date"] == per_day["d"], "left")
    running = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    cols = [
        F.sum(F.coalesce(F.col(str(w)), F.lit(0))).over(running).cast("long").alias(f"active_{w}d")
        for w in windows
    ]
    return joined.select("calendar_date", *cols)


def active_user_anomalies(daily: DataFrame, baseline_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Flag days whose DAU departs from the previous ``baseline_days`` spine days.

    ``daily`` is a zero-filled spine with ``calendar_date`` and ``DAU`` (from
    :func:`dau`).  The baseline is the mean and population standard deviation
    of the previous ``baseline_days`` rows; days without that many earlier rows
    have no output.  The window runs over one row per day, so a single ordered
    partition is small and bounded by the calendar.
    """
    order = Window.orderBy("calendar_date")
    prev = order.rowsBetween(-baseline_days, -1)
    scored = daily.select(
        "calendar_date",
        "DAU",
        F.row_number().over(order).alias("_n"),
        F.avg(F.col("DAU").cast("double")).over(prev).alias("baseline_mean"),
        F.stddev_pop(F.col("DAU").cast("double")).over(prev).alias("baseline_stddev"),
    ).where(F.col("_n") > baseline_days)
    z = F.when(F.col("baseline_stddev") != 0, (F.col("DAU") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return scored.select(
        "calendar_date",
        "DAU",
        "baseline_mean",
        "baseline_stddev",
        z.alias("z_score"),
        F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
    )

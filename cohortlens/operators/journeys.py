"""Members over time: visits, monthly statements and the countries they lived in.

Each job needs a member's events in order.  The busiest account holds a large share of all
events, so events are first put in order within each member's day; only what a day leaves
over is put in order per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start, utc_date
from cohortlens.functions.events import is_primary
from cohortlens.operators.staging import valid_activity
from cohortlens.sources.tables import EVENT_COLUMNS

#: Longest pause within a visit, in microseconds.
PAUSE = 30 * 60 * 1_000_000


def _visits(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge rows of (start, end, ...) that follow each other by ``PAUSE`` at most, within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.unix_micros("start") - F.unix_micros(reach) <= PAUSE, 0).otherwise(1)
    numbered = rows.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"),
        F.sum("primary_actions").alias("primary_actions"), F.min("source").alias("source"), F.min("device").alias("device"),
    )


def user_sessions(raw: DataFrame) -> DataFrame:
    """Each member's visits: runs of events with pauses of 30 minutes at most, also over midnight.

    Repeated events count once.  ``utm_source`` and ``platform`` are the first ones known in
    the visit, the smallest where several are first.
    """
    events = valid_activity(raw).select(*EVENT_COLUMNS).distinct()
    first = lambda name: F.when(F.col(name).isNotNull(), F.struct("event_time", F.col(name).alias("value")))
    times = events.groupBy("user_id", "event_time").agg(
        F.count("*").alias("events"), F.count_if(is_primary("event_type")).alias("primary_actions"),
        F.min(first("utm_source")).alias("source"), F.min(first("platform")).alias("device"),
    )
    moments = times.withColumns({"start": F.col("event_time"), "end": F.col("event_time"), "day": utc_date("event_time")})
    visits = _visits(_visits(moments, ["user_id", "day"]), ["user_id"])
    return visits.select(
        "user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "events", "primary_actions",
        F.col("source")["value"].alias("utm_source"), F.col("device")["value"].alias("platform"),
    )


def member_statements(clean: DataFrame) -> DataFrame:
    """Opening balance, miles earned and redeemed, and closing balance per member and month with either."""
    moved = clean.where(is_primary("event_type"))
    amount = lambda kind: F.coalesce(F.sum(F.when(F.col("event_type") == kind, F.col("miles_amount"))), F.lit(0.0))
    months = moved.groupBy("user_id", month_start(utc_date("event_time")).alias("statement_month")).agg(
        amount("miles_earned").alias("earned_miles"), amount("miles_redeemed").alias("redeemed_miles")
    )
    upto = Window.partitionBy("user_id").orderBy("statement_month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("earned_miles") - F.col("redeemed_miles")).over(upto)
    closed = months.withColumn("closing_balance", closing)
    before = F.lag("closing_balance").over(Window.partitionBy("user_id").orderBy("statement_month"))
    return closed.select("user_id", "statement_month", F.coalesce(before, F.lit(0.0)).alias("opening_balance"), "earned_miles", "redeemed_miles", "closing_balance")


def _changes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose country differs from the one before within ``keys``."""
    before = F.lag("country").over(Window.partitionBy(*keys).orderBy("event_time"))
    return rows.withColumn("before", before).where("before IS NULL OR before <> country").drop("before")


def user_history(clean: DataFrame) -> DataFrame:
    """The periods that each member spent in each country; the last one is current and has no end."""
    places = clean.groupBy("user_id", "event_time").agg(F.min("country").alias("country")).withColumn("day", utc_date("event_time"))
    moves = _changes(_changes(places, ["user_id", "day"]), ["user_id"])
    until = F.lead("event_time").over(Window.partitionBy("user_id").orderBy("event_time"))
    periods = moves.select("user_id", "country", F.col("event_time").alias("valid_from"), until.alias("valid_to"))
    return periods.withColumn("is_current", F.col("valid_to").isNull())

"""Category engagement: monthly reach and miles per category for earns and redeems."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start
from cohortlens.functions.events import PRIMARY_EVENT_TYPES
from cohortlens.operators.staging import DEFAULT_CUTOFF


def category_engagement(fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per month, action and category: members, reach, miles and averages, before ``cutoff``.

    Rows are first reduced to one per month, action, category and member (miles
    and row counts summed), then counted per group; the month's distinct
    members across both actions come from the same rows, which Catalyst prunes
    to a second narrow scan of two columns.  A null category is a group of its
    own.  Miles per event divides by every row, null amounts included.
    """
    rows = fact.where(F.col("event_type").isin(*PRIMARY_EVENT_TYPES) & (F.col("event_date") < F.lit(cutoff)))
    keys = ["event_month", "action_type", "transaction_category"]
    per_member = rows.groupBy(
        month_start("event_date").alias("event_month"), action_of("event_type").alias("action_type"), "transaction_category", "user_id"
    ).agg(F.sum("miles_amount").alias("miles"), F.count(F.lit(1)).alias("events"))
    groups = per_member.groupBy(*keys).agg(
        F.count("user_id").alias("users"),
        F.sum("miles").cast("double").alias("total_miles"),
        F.sum("events").alias("events"),
    )
    monthly = per_member.groupBy("event_month").agg(F.count_distinct("user_id").alias("total_active_users"))
    return engagement_rates(groups, monthly)


def action_of(event_type: str) -> Column:
    """``earned`` or ``redeemed`` for the two primary event types."""
    return F.when(F.col(event_type) == "miles_earned", F.lit("earned")).otherwise(F.lit("redeemed"))


def engagement_rates(groups: DataFrame, monthly: DataFrame) -> DataFrame:
    """Finish users, miles and events per group as :func:`category_engagement` returns them; ``monthly`` has each month's members."""
    out = groups.join(monthly, "event_month", "left")
    return out.select(
        "event_month",
        "action_type",
        "transaction_category",
        "users",
        F.coalesce(F.col("total_active_users"), F.lit(0)).cast("long").alias("total_active_users"),
        F.try_divide(F.col("users").cast("double"), F.col("total_active_users")).alias("engagement_rate"),
        "total_miles",
        F.try_divide(F.col("total_miles"), F.col("users")).alias("avg_miles_per_user"),
        F.try_divide(F.col("total_miles"), F.col("events")).alias("avg_miles_per_event"),
    )


def redemption_latency(fact: DataFrame) -> DataFrame:
    """How soon members redeem after earning, per month of earning.

    For each member-day with a ``miles_earned`` row, the next day on or after
    it with a ``miles_redeemed`` row of the same member (0 days when both fall
    on the same day).  Per month of the earn day: ``earn_days``,
    ``redeemed_days`` (earn days followed by any redeem),
    ``redeemed_within_7`` and ``redeemed_within_30`` (latency of at most 7 or
    30 days) and ``avg_days_to_redeem`` over the redeemed ones.  The look-ahead
    is a window per member over member-days, so its size per member is bounded
    by their active days.
    """
    rows = fact.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    days = rows.groupBy("user_id", "event_date").agg(
        F.max(F.col("event_type") == "miles_earned").alias("earned"),
        F.max(F.col("event_type") == "miles_redeemed").alias("redeemed"),
    )
    ahead = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(0, Window.unboundedFollowing)
    next_redeem = F.min(F.when(F.col("redeemed"), F.col("event_date"))).over(ahead)
    earns = days.withColumn("latency", F.datediff(next_redeem, F.col("event_date")).cast("long")).where("earned")
    lat = F.col("latency")
    return earns.groupBy(month_start("event_date").alias("earn_month")).agg(
        F.count(F.lit(1)).alias("earn_days"),
        F.count(lat).alias("redeemed_days"),
        F.count_if(lat <= 7).alias("redeemed_within_7"),
        F.count_if(lat <= 30).alias("redeemed_within_30"),
        F.avg(lat.cast("double")).alias("avg_days_to_redeem"),
    )


def reward_search_conversion(fact: DataFrame) -> DataFrame:
    """Members searching for rewards, and those who redeem within 7 days, per month and platform.

    A search converts when the same member redeems later than the search and at most 168
    hours after it.  Both kinds of rows are first reduced to their earliest and latest times
    per member and 7-day block.  A redemption in a search's own block converts it when it is
    later; the first one of the next block does when it is near enough; all others are too
    far away.  So the times per block decide exactly, and no account's raw rows meet in one
    task.
    """
    rows = fact.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    block = F.floor(F.unix_date("event_date") / 7)
    searches = (
        rows.where(F.col("event_type") == "reward_search")
        .groupBy("user_id", block.alias("block"), month_start("event_date").alias("search_month"), "platform")
        .agg(F.min("event_time").alias("first_search"), F.max("event_time").alias("last_search"))
    )
    redeemed = (
        rows.where(F.col("event_type") == "miles_redeemed")
        .groupBy("user_id", block.alias("block"))
        .agg(F.min("event_time").alias("first_redeem"), F.max("event_time").alias("last_redeem"))
    )
    none = F.lit(None).cast("timestamp")
    own = F.struct("block", F.col("last_redeem").alias("same_block"), none.alias("next_block"))
    before = F.struct((F.col("block") - 1).alias("block"), none.alias("same_block"), F.col("first_redeem").alias("next_block"))
    reachable = (
        redeemed.select("user_id", F.explode(F.array(own, before)).alias("r"))
        .groupBy("user_id", "r.block")
        .agg(F.max("r.same_block").alias("same_block"), F.min("r.next_block").alias("next_block"))
    )
    converts = (F.col("same_block") > F.col("first_search")) | (F.col("next_block") <= F.col("last_search") + F.expr("INTERVAL 168 HOURS"))
    members = (
        searches.join(reachable, ["user_id", "block"], "left")
        .groupBy("user_id", "search_month", "platform")
        .agg(F.max(F.coalesce(converts, F.lit(False))).alias("converted"))
    )
    counts = members.groupBy("search_month", "platform").agg(F.count("*").alias("searchers"), F.count_if("converted").alias("converted"))
    return counts.withColumn("conversion_rate", F.col("converted") / F.col("searchers"))

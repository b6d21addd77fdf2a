"""What each member did so far, and what it adds to the metric tables.

Metrics count members, so each is a sum over members of small numbers per period, offset or
category (:func:`member_counts`).  A member's numbers follow from a short history: the
active days, the first touch, the first week's earnings and the categories used
(:func:`histories`).  Histories merge (:func:`merged`), so rows that arrive later change
the metrics by what their own members add with them, less what they added before.

Days are kept as sorted sets of day numbers.  They merge like bitmaps, and stay small for the
few badly dated events that would stretch a bitmap over a century.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start, period_start
from cohortlens.functions.events import PRIMARY_EVENT_TYPES, earnings_bucket, is_primary
from cohortlens.operators import activity, engagement, growth, retention, value
from cohortlens.operators.members import TOUCH_COLUMNS
from cohortlens.operators.staging import DEFAULT_CUTOFF, DEFAULT_START, calendar_end, date_spine

#: Days after the first one whose earnings decide a member's value band.
FIRST_DAYS = 7
_TOUCH = [source for source, _ in TOUCH_COLUMNS]


def histories(fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """One row per member of ``fact``: ``user_id`` and the history of its rows.

    Rows without a member make up the history of the null member.  Rows are reduced to
    member-days before the lists are made, so no list is longer than a member's days.
    """
    primary = is_primary("event_type")
    used = F.when(primary & (F.col("event_date") < F.lit(cutoff)), F.struct("event_type", "transaction_category"))
    earned = F.col("event_type") == "miles_earned"
    first = lambda name: F.min(F.when(F.col("event_time").isNotNull(), F.struct("event_time", F.col(name).isNull().alias("missing"), F.col(name).alias("value"))))
    # one step from rows to member-days: few rows of a day are equal in all that is kept of them
    days = fact.groupBy("user_id", "event_date").agg(
        F.max(primary).alias("core"), F.collect_set(used).alias("used"),
        F.sum(F.when(earned, F.col("miles_amount"))).alias("miles"), F.count_if(earned).alias("earns"), *(first(name).alias(name) for name in _TOUCH),
    )
    day = F.unix_date("event_date")
    # as a struct's minimum over days, the first touch needs no window
    return days.groupBy("user_id").agg(
        F.array_sort(F.collect_set(day)).alias("days"),
        F.array_sort(F.collect_set(F.when(F.col("core"), day))).alias("core_days"),
        F.collect_list(F.when((F.col("earns") > 0) & day.isNotNull(), F.struct(day.alias("day"), "miles"))).alias("earned"),
        F.array_distinct(F.flatten(F.collect_list(F.transform("used", lambda u: F.struct(month_start("event_date").alias("month"), u["event_type"].alias("event_type"), u["transaction_category"].alias("category")))))).alias("used"),
        *(F.min(name).alias(name) for name in _TOUCH),
    ).withColumn("earned", _first_week(F.col("earned"), F.col("days")))


def _first_week(earned: Column, days: Column) -> Column:
    # a member's first day only moves to earlier dates, so later earnings never come back in
    return F.filter(earned, lambda e: e["day"] < F.get(days, 0) + FIRST_DAYS)


def merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """The histories of all members of either side."""
    both = old.alias("a").join(new.alias("b"), F.col("a.user_id").eqNullSafe(F.col("b.user_id")), "full")
    lists = {name: lambda x, y: F.array_sort(F.array_union(x, y)) for name in ("days", "core_days")} | {"earned": F.concat, "used": F.array_union}

    def joined(name: str, of) -> Column:
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(of(a, b)).alias(name)

    out = both.select(
        F.coalesce("a.user_id", "b.user_id").alias("user_id"), *(joined(name, of) for name, of in lists.items()), *(joined(name, F.least) for name in _TOUCH)
    )
    return out.withColumn("earned", _first_week(F.col("earned"), F.col("days")))


def _entry(measure: str | Column, at: Column, label: Column | None = None) -> Column:
    name = F.lit(measure) if isinstance(measure, str) else measure
    text = F.lit(None) if label is None else label
    return F.struct(name.alias("measure"), text.cast("string").alias("label"), at.cast("int").alias("at"))


def _where(condition: Column, entries: Column) -> Column:
    return F.when(condition, entries).otherwise(F.array().cast("array<struct<measure:string,label:string,at:int>>"))


def _periods(days: str, grain: str) -> Column:
    """The first days of the periods that sorted ``days`` fall into."""
    return F.array_distinct(F.transform(days, lambda day: F.unix_date(period_start(F.date_from_unix_date(day), grain))))


def _period_entries(grain: str, known: Column) -> list[Column]:
    """The periods in which a member was active, and its status in those with a primary action."""
    periods, core = F.col(f"{grain}_periods"), F.col(f"core_{grain}_periods")
    # each period beside the one before it
    earlier = F.slice(F.concat(F.array(F.lit(None).cast("int")), core), 1, F.size(core))

    def status(period: Column, before: Column) -> Column:
        following = before + {"day": 1, "week": 7}[grain] if grain != "month" else F.unix_date(F.add_months(F.date_from_unix_date(before), 1))
        name = F.when(before.isNull(), f"{grain}:new").when(period == following, f"{grain}:retained").otherwise(f"{grain}:resurrected")
        return _entry(name, period)

    return [
        # a period whose rows all lack a member still has a line in the metric
        F.transform(periods, lambda p: _entry(f"{grain}:rows", p)),
        _where(known, F.transform(periods, lambda p: _entry(f"{grain}:active", p))),
        _where(known, F.zip_with(core, earlier, status)),
    ]


def _segment_entries(name: str, first: Column, counts: Column, known: Column) -> list[Column]:
    """The days since the first one on which a member was active, by its first touch."""
    label = F.col(name)["value"]
    has = known & label.isNotNull()
    return [
        _where(has & counts, F.transform("days", lambda day: _entry(f"{name}:retained", day - first, label))),
        _where(has & first.isNotNull(), F.array(_entry(f"{name}:size", F.lit(0), label))),
    ]


def member_counts(members: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """(measure, label, at, n, miles): what ``members`` add to the metrics.

    ``at`` is the first day of a period, or the days since a member's first one.  The word
    before the colon in ``measure`` names the metric.
    """
    known, first = F.col("user_id").isNotNull(), F.get("days", 0)
    amounts = F.filter(F.transform("earned", lambda e: e["miles"]), lambda m: m.isNotNull())
    earnings = F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0.0), lambda total, m: total + m))
    band, has_band = F.col("band"), known & (F.size("earned") > 0)
    counted = F.filter("days", lambda day: F.date_from_unix_date(day) < F.lit(cutoff))
    months = F.array_distinct(F.transform("used", lambda u: F.unix_date(u["month"])))
    parts = [part for grain in ("day", "week", "month") for part in _period_entries(grain, known)]
    parts += [part for name in _TOUCH for part in _segment_entries(name, first, F.date_from_unix_date(first) < F.lit(cutoff), known)]
    parts += [
        _where(known, F.transform("days", lambda day: _entry("overall:retained", day - first))),
        _where(has_band, F.transform(counted, lambda day: _entry("band:retained", day - first, band))),
        _where(has_band, F.array(_entry("band:size", F.lit(0), band))),
        _where(known, F.transform("used", lambda u: _entry(F.concat(F.lit("category:"), u["event_type"]), F.unix_date(u["month"]), u["category"]))),
        _where(known, F.transform(months, lambda month: _entry("month:spenders", month))),
    ]
    # columns of their own, or they would be computed again for each day of a member
    prepared = {f"{kind}{grain}_periods": _periods(f"{kind}days", grain) for kind in ("", "core_") for grain in ("day", "week", "month")}
    lists = F.explode(F.array(*parts)).alias("entries")
    counts = members.withColumns(prepared | {"band": earnings_bucket(earnings)}).select(lists).select(F.explode("entries").alias("entry")).select("entry.*")
    return counts.groupBy("measure", "label", "at").agg(F.count("*").alias("n")).withColumn("miles", F.lit(None).cast("double"))


def category_totals(fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Events, amounts and miles of each month and category, as rows of :func:`member_counts`."""
    rows = fact.where(F.col("event_type").isin(*PRIMARY_EVENT_TYPES) & (F.col("event_date") < F.lit(cutoff)))
    totals = rows.groupBy("event_type", F.col("transaction_category").alias("label"), F.unix_date(month_start("event_date")).alias("at")).agg(
        F.count("*").alias("events"), F.count("miles_amount").alias("amounts"), F.sum("miles_amount").alias("miles")
    )
    name = lambda kind: F.concat(F.lit(f"{kind}:"), "event_type").alias("measure")
    events = totals.select(name("events"), "label", "at", F.col("events").alias("n"), F.lit(None).cast("double").alias("miles"))
    return events.union(totals.select(name("amounts"), "label", "at", "amounts", "miles"))


def added_up(*counts: DataFrame) -> DataFrame:
    """The sum of several tables of counts."""
    total = counts[0]
    for more in counts[1:]:
        total = total.unionByName(more)
    return total.groupBy("measure", "label", "at").agg(F.sum("n").alias("n"), F.sum("miles").alias("miles")).filter("n != 0")


def metric_tables(spark: SparkSession, counts: DataFrame, start: dt.date = DEFAULT_START) -> dict[str, DataFrame]:
    """The twelve metric tables by name, from the counts of all members."""

    def wide(keys: dict[str, str], measures: dict[str, str]) -> DataFrame:
        """One row per key with a column for each of ``measures``."""
        rows = counts.filter(F.col("measure").isin(*measures))
        sums = [F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).alias(c) for m, c in measures.items()]
        return rows.groupBy(*(F.col(c).alias(name) for c, name in keys.items())).agg(*sums)

    date = F.date_from_unix_date("at")
    tables = {}
    for grain, name in (("day", "dau"), ("week", "wau"), ("month", "mau")):
        statuses = {f"{grain}:{s}": f"{s}_users" for s in ("new", "retained", "resurrected")}
        seen = wide({"at": "at"}, {f"{grain}:rows": "rows", f"{grain}:active": "active"} | statuses)
        core = F.col("new_users") + F.col("retained_users") + F.col("resurrected_users")
        seen = seen.withColumns({"period": date, "core": core})
        spine = date_spine(spark, start, calendar_end()) if grain == "day" else None
        tables[name] = activity.named_counts(seen, grain, spine)
        period = growth.GROWTH_COLUMNS[grain][0]
        tables[{"day": "growth_daily", "week": "growth_weekly", "month": "growth_monthly"}[grain]] = growth.churn_and_ratio(
            seen.filter("core > 0").select(F.col("period").alias(period), *statuses.values(), F.col("core").alias("active")), grain
        )
    since = F.col("at").cast("long")
    everyone = counts.filter("measure = 'overall:retained'").select(since.alias("days_since_cohort"), F.col("n").alias("retained_users"))
    tables["retention_overall"] = retention.overall_rates(everyone)
    for name, column in (("retention_country", "country"), ("retention_platform", "platform"), ("retention_utm", "utm_source")):
        per = wide({"at": "at", "label": column}, {f"{column}:retained": "retained_users", f"{column}:size": "_z"})
        tables[name] = retention.segment_rates(per.withColumn("days_since_cohort", since), column)
    bands = wide({"at": "at", "label": "earnings_bucket"}, {"band:retained": "retained_users", "band:size": "_z"})
    tables["triangle_retention"] = value.band_rates(bands.withColumn("days_since_first_event", since))

    kinds = F.split("measure", ":")
    of_category = counts.filter(F.split("measure", ":")[0].isin("category", "events", "amounts"))
    groups = of_category.groupBy(F.date_from_unix_date("at").alias("event_month"), kinds[1].alias("event_type"), F.col("label").alias("transaction_category")).agg(
        *(F.coalesce(F.sum(F.when(kinds[0] == kind, F.col("n"))), F.lit(0)).alias(c) for kind, c in (("category", "users"), ("events", "events"), ("amounts", "amounts"))),
        F.sum("miles").alias("total_miles"),
    )
    groups = groups.withColumns({"action_type": engagement.action_of("event_type"), "total_miles": F.when(F.col("amounts") > 0, F.col("total_miles"))})
    monthly = counts.filter("measure = 'month:spenders'").select(date.alias("event_month"), F.col("n").alias("total_active_users"))
    tables["category_engagement"] = engagement.engagement_rates(groups, monthly)
    return tables
